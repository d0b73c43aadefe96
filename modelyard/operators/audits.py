"""Data quality checks for readings and training frames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from modelyard.functions.columns import quoted
from modelyard.functions.numeric import all_finite
from modelyard.functions.times import epoch_hour, hours, month_start
from modelyard.operators.framing import prepare_frame
from modelyard.operators.series import SeriesLayout
from modelyard.operators.splitting import TRAIN_ROWS

# Quantile rank error is at most 1 / accuracy; distinct count error is about 0.6%.
PROFILE_QUANTILE_ACCURACY = 2_000
PROFILE_SKETCH_BITS = 15


class NonFiniteError(ValueError):
    """Raised when a frame contains non-finite values that cannot be used for training or scoring."""


def audit_finite_values(
    frame: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    series: DataFrame | None = None,
) -> DataFrame:
    """Count the rows with a non-finite feature or target in each series and assign a ``verdict``.

    The verdict is the first match among 'empty', 'bad_features', 'bad_target' and 'ok'. Series
    listed in ``series`` are reported even if they have no frame rows.
    """
    flagged_df = frame.withColumns(
        {"bad_features": ~all_finite(features), "bad_target": ~all_finite(["target"])}
    )
    audit_df = flagged_df.groupBy(*keys).agg(
        count("*").alias("frame_rows"),
        count_if("bad_features").alias("bad_feature_rows"),
        count_if("bad_target").alias("bad_target_rows"),
        expr(
            "min(hour_start) FILTER (WHERE bad_features OR bad_target) AS first_bad_hour"
        ),
    )
    if series is not None and keys:
        audit_df = series.select(*keys).distinct().join(audit_df, list(keys), "left")
    return audit_df.fillna(
        0, ["frame_rows", "bad_feature_rows", "bad_target_rows"]
    ).selectExpr(
        "*",
        """CASE WHEN frame_rows = 0 THEN 'empty'
                WHEN bad_feature_rows > 0 THEN 'bad_features'
                WHEN bad_target_rows > 0 THEN 'bad_target'
                ELSE 'ok' END AS verdict""",
    )


def require_finite(audit_df: DataFrame) -> None:
    """Raise ``NonFiniteError`` if ``audit_finite_values`` found invalid rows, checking features before the target."""
    bad_feature_rows, bad_target_rows = audit_df.agg(
        F.sum("bad_feature_rows"), F.sum("bad_target_rows")
    ).first()
    if bad_feature_rows:
        raise NonFiniteError(
            f"The features of {bad_feature_rows} rows hold NaN or infinite values."
        )
    if bad_target_rows:
        raise NonFiniteError(
            f"The target of {bad_target_rows} rows is NaN or infinite."
        )


def series_coverage(
    readings: DataFrame,
    layout: SeriesLayout,
    arrival: str,
    train_rows: int = TRAIN_ROWS,
) -> DataFrame:
    """Count the readings received, data quality issues and resulting frame rows for each series.

    A reading is late if its ``arrival`` is more than an hour after its event time.
    """
    keys, event_time = layout.keys, col(layout.time)
    counts_by_time = readings.groupBy(*keys, event_time).agg(
        count("*").alias("readings"),
        count_if(col(arrival) > event_time + hours(1)).alias("late"),
    )
    reading_stats = (
        counts_by_time.withColumn("hour_no", epoch_hour(event_time))
        .groupBy(*keys)
        .agg(
            expr("sum(readings) AS readings"),
            expr("sum(readings) FILTER (WHERE hour_no IS NULL) AS undated"),
            expr("sum(readings - 1) FILTER (WHERE hour_no IS NOT NULL) AS repeated"),
            expr("sum(late) AS late"),
            expr("max(hour_no) - min(hour_no) + 1 AS span_hours"),
            expr(
                "max(hour_no) - min(hour_no) + 1 - count(DISTINCT hour_no) AS empty_hours"
            ),
        )
    )
    frame_counts = (
        prepare_frame(readings, layout)
        .groupBy(*keys)
        .agg(count("*").alias("frame_rows"))
    )
    combined_df = reading_stats.unionByName(frame_counts, allowMissingColumns=True)
    agg_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in combined_df.columns
        if name not in keys
    ]
    return (
        combined_df.groupBy(*keys)
        .agg(*agg_exprs)
        .withColumn("full_split", col("frame_rows") > train_rows)
    )


def monthly_measure_profile(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Profile each measure by month, with exact counts of valid and invalid values and sketches of the valid ones.

    ``series`` is the approximate number of series with a finite value; p01, p50 and p99 are approximate quantiles.
    """
    series_hash = xxhash64(lit(0), *layout.keys)

    def profile_measure(name: str) -> Column:
        finite = all_finite([name])
        value = when(finite, col(quoted(name)))
        return struct(
            lit(name).alias("measure"),
            count(value).alias("finite_values"),
            (count("*") - count(value)).alias("bad_values"),
            hll_sketch_estimate(
                hll_sketch_agg(when(finite, series_hash), PROFILE_SKETCH_BITS)
            ).alias("series"),
            percentile_approx(
                value, [0.01, 0.5, 0.99], PROFILE_QUANTILE_ACCURACY
            ).alias("quantiles"),
        )

    by_month = layout.dated(readings).groupBy(
        month_start(layout.time).alias("month_start")
    )
    return (
        by_month.agg(array(*map(profile_measure, layout.measures)).alias("profiles"))
        .select("month_start", inline("profiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p01",
            "quantiles[1] AS p50",
            "quantiles[2] AS p99",
        )
    )
