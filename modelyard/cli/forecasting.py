"""Commands for preparing time series and training forecasters."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from modelyard.cli.options import (
    CYCLE_OPTION,
    OUTPUT_OPTION,
    command,
    option,
    read_input,
)
from modelyard.jobs import frames, retraining
from modelyard.operators.regression import BASELINE, TOLERANCE, Scores
from modelyard.operators.series import SeriesLayout
from modelyard.plans.catalog import EXCLUDED_MEASURE
from modelyard.sources.tables import without_columns

SERIES_OPTIONS = (
    option("--source", "the table of readings"),
    option(
        "--exclude", "columns to leave unread", nargs="*", default=[EXCLUDED_MEASURE]
    ),
    option("--time", "the time column", default="dt"),
    option(
        "--keys",
        "the columns that tell series apart; none for a single series",
        nargs="*",
        default=[],
    ),
    option("--row-id", "a column that orders readings with equal times", default=None),
)
THRESHOLD_OPTIONS = (
    option(
        "--baseline",
        "RMSE, R-squared and MAE to hold a series to",
        nargs=3,
        type=float,
        default=BASELINE,
    ),
    option(
        "--tolerance",
        "by how much each may be missed",
        nargs=3,
        type=float,
        default=TOLERANCE,
    ),
)


@command(
    *SERIES_OPTIONS,
    option(
        "--arrival", "an arrival time column: merge only new readings", default=None
    ),
    OUTPUT_OPTION
)
def prepare_frame(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the supervised learning frame for a table of readings."""
    readings, layout = _load_series(spark, args)
    if args.arrival:
        return frames.refresh_frame(readings, layout, args.output, args.arrival)
    return frames.write_frame(readings, layout, args.output)


@command(
    *SERIES_OPTIONS,
    option("--strict", "fail on non-finite values", action="store_true", default=False)
)
def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the series that are unsuitable for training."""
    return frames.audit_readings(*_load_series(spark, args), args.strict)


@command(*SERIES_OPTIONS, *THRESHOLD_OPTIONS, OUTPUT_OPTION, CYCLE_OPTION)
def train_forecasters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a forecaster per series, retrain those that underperform and log the runs."""
    return retraining.train_and_retrain(
        read_input(spark, args.source),
        args.output,
        args.cycle,
        exclude=args.exclude,
        time=args.time,
        keys=args.keys,
        row_id=args.row_id,
        baseline=Scores(*args.baseline),
        tolerance=Scores(*args.tolerance),
    )


@command(
    *SERIES_OPTIONS,
    option("--forecasts", "the log of issued forecasts"),
    *THRESHOLD_OPTIONS,
    OUTPUT_OPTION,
    CYCLE_OPTION
)
def check_forecasters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate production forecasts and retrain the models of degraded series."""
    readings, layout = _load_series(spark, args)
    thresholds = {
        "baseline": Scores(*args.baseline),
        "tolerance": Scores(*args.tolerance),
    }
    forecasts = read_input(spark, args.forecasts)
    return retraining.evaluate_and_retrain(
        readings, forecasts, layout, args.output, args.cycle, **thresholds
    )


def _load_series(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, SeriesLayout]:
    readings = without_columns(read_input(spark, args.source), args.exclude)
    return readings, SeriesLayout.discover(readings, args.time, args.keys, args.row_id)
