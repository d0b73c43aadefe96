"""Jobs that evaluate forecasters against their baselines, retrain degraded models and log the results.

A ``cycle_id``, such as the scheduler's run date, identifies one execution. Reuse it to resume an interrupted job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from modelyard.functions.columns import stable_id
from modelyard.jobs.cycle import Cycle
from modelyard.operators import linear, networks
from modelyard.operators.audits import audit_finite_values
from modelyard.operators.forecast_errors import latest_forecasts
from modelyard.operators.framing import feature_names, prepare_frame
from modelyard.operators.networks import Training
from modelyard.operators.regression import (
    BASELINE,
    LOGGED_NAMES,
    TOLERANCE,
    Scores,
    metrics_from_totals,
    regression_metrics,
)
from modelyard.operators.series import SeriesLayout
from modelyard.operators.splitting import split_by_time
from modelyard.sources.tables import without_columns
from modelyard.storage.run_log import (
    build_run_records,
    build_metric_points,
    metric_points,
)

EXPERIMENT = "Forecast retraining"


def train_and_retrain(
    source: DataFrame,
    output: str,
    cycle_id: str,
    *,
    exclude: Sequence[str] = (),
    time: str = "dt",
    keys: Sequence[str] = (),
    row_id: str | None = None,
    baseline: Scores = BASELINE,
    tolerance: Scores = TOLERANCE,
    training: Training = Training(),
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Train and log a neural network per series from raw readings, retraining any that fail the baseline check.

    The measures are the non-excluded numeric columns of ``source``; the first is the forecast target.
    Each series with training rows gets an ``outcome``: 'rejected' for non-finite values, 'kept'
    or 'retrained'. A retrained model and its metrics replace the initial ones even if they are worse.
    """
    readings = without_columns(source, exclude)
    readings, layout = SeriesLayout.discover(readings, time, keys, row_id).keyed(
        readings
    )
    keys, features = list(layout.keys), feature_names(layout)
    cycle = Cycle(source.sparkSession, output, f"train-{cycle_id}", keys, experiment)
    frame, rejected_df = _prepare_frame(cycle, readings, layout)

    def fit_and_score(
        step_name: str, df: DataFrame, training_config: Training
    ) -> tuple[DataFrame, DataFrame]:
        fitted_df = cycle.step(
            step_name, networks.fit_per_series(df, keys, features, training_config)
        )
        return fitted_df.drop("test_errors"), metrics_from_totals(
            fitted_df.select(*keys, "test_errors.*"), keys
        )

    initial_models_df, scores_df = fit_and_score(
        "initial_model", frame.join(rejected_df, keys, "left_anti"), training
    )
    checks_df = cycle.check(scores_df, baseline, tolerance)
    degraded_df = frame.join(checks_df.where("degraded"), keys, "left_semi")
    retrained_models_df, new_scores_df = fit_and_score(
        "retrained_model", degraded_df, training._replace(seed=training.seed + 1)
    )

    outcomes_df = cycle.step(
        "outcomes", _training_outcomes(frame, checks_df, new_scores_df, keys)
    )
    _record_training(
        cycle, outcomes_df, initial_models_df, retrained_models_df, features, training
    )
    return outcomes_df


def evaluate_and_retrain(
    readings: DataFrame,
    forecasts: DataFrame,
    layout: SeriesLayout,
    output: str,
    cycle_id: str,
    *,
    baseline: Scores = BASELINE,
    tolerance: Scores = TOLERANCE,
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Evaluate the latest forecasts on each series' test split and fit new linear models for degraded series only.

    Returns each evaluated series' metrics, a ``retrained`` flag and its resulting baseline.
    """
    (forecasts, _), (readings, layout) = layout.keyed(forecasts), layout.keyed(readings)
    keys = list(layout.keys)
    cycle = Cycle(readings.sparkSession, output, f"check-{cycle_id}", keys, experiment)
    frame, rejected_df = _prepare_frame(cycle, readings, layout)
    test_df = frame.where("split = 'test' AND train_rows > 0").join(
        rejected_df, keys, "left_anti"
    )

    forecast_pairs_df = test_df.join(
        latest_forecasts(forecasts, keys), [*keys, "hour_start"]
    )
    checks_df = cycle.check(
        regression_metrics(forecast_pairs_df, keys), baseline, tolerance
    )
    degraded_train_df = frame.where("split = 'train'").join(
        checks_df.where("degraded"), keys, "left_semi"
    )
    linear_models_df = cycle.step(
        "retrained_model", linear.fit_lines(degraded_train_df, keys)
    )
    new_scores_df = regression_metrics(
        linear.apply_lines(test_df, linear_models_df, keys), keys
    ).select(*keys, *_rename_scores("", "new_"))
    outcomes_df = cycle.step("outcomes", checks_df.join(new_scores_df, keys, "left"))

    run_id = cycle.run_id("check")
    params = {"pairs": col("pairs")}
    points = [
        _to_metric_points("", "current_"),
        _to_metric_points("new_", "new_", when="degraded"),
    ]
    cycle.record(
        build_run_records(
            outcomes_df,
            run_id,
            "Check forecaster",
            keep=keys,
            params=params,
            metrics=points,
        ),
        new_baselines=outcomes_df.where("degraded").select(
            *keys, *_rename_scores("new_", ""), run_id.alias("source_run_id")
        ),
        models=cycle.describe_models(
            linear_models_df,
            "check",
            "retrained_model",
            [linear.LAST_VALUE],
            ["intercept", "slope"],
        ),
    )
    baseline_cols = [
        expr(f"IF(degraded, new_{name}, baseline_{name}) AS baseline_{name}")
        for name in Scores._fields
    ]
    return outcomes_df.select(
        *keys, *Scores._fields, col("degraded").alias("retrained"), *baseline_cols
    )


def record_evaluations(
    forecast_pairs_df: DataFrame,
    keys: Sequence[str],
    output: str,
    cycle_id: str,
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Log each model's metrics as a child run under a parent run for its series.

    ``forecast_pairs_df`` holds forecasts paired with actuals, as produced by ``join_forecasts_to_actuals``.
    Returns the parameters, tags and metrics of the child runs, read back from the run log.
    """
    cycle = Cycle(
        forecast_pairs_df.sparkSession, output, f"evaluate-{cycle_id}", keys, experiment
    )
    scores_df = cycle.step(
        "scores", regression_metrics(forecast_pairs_df, [*keys, "model_id"])
    )
    parent_run_id = cycle.run_id("series")
    parent_runs_df = build_run_records(
        scores_df.select(*keys).distinct(),
        parent_run_id,
        "Evaluate forecasters",
        keep=keys,
    )
    child_runs_df = build_run_records(
        scores_df,
        stable_id(parent_run_id, "model_id"),
        concat(lit("Evaluate "), "model_id"),
        parent_run_id=parent_run_id,
        keep=[*keys, "model_id"],
        params={"pairs": col("pairs")},
        metrics=[_to_metric_points("", "")],
    )
    cycle.record(parent_runs_df.unionByName(child_runs_df, allowMissingColumns=True))
    logged_runs_df = cycle.log.runs.read().where(col("parent_run_id") == parent_run_id)
    return logged_runs_df.join(cycle.log.entries(), "run_id").select(
        *keys,
        "model_id",
        "run_id",
        "parent_run_id",
        "kind",
        "entry_key",
        "text_value",
        "metric_value",
    )


def _prepare_frame(
    cycle: Cycle, readings: DataFrame, layout: SeriesLayout
) -> tuple[DataFrame, DataFrame]:
    """Return the train/test split frame and the series quarantined for non-finite values, with their ``verdict``."""
    frame = cycle.step(
        "frame", split_by_time(prepare_frame(readings, layout), layout.keys)
    )
    audit_df = audit_finite_values(frame, layout.keys, feature_names(layout))
    return frame, cycle.step("quarantine", audit_df.where("verdict <> 'ok'"))


def _training_outcomes(
    frame: DataFrame, checks_df: DataFrame, new_scores_df: DataFrame, keys: list[str]
) -> DataFrame:
    row_counts = [
        expr(f"count_if(split = '{split}') AS {split}_rows")
        for split in ("train", "test")
    ]
    outcome = expr(
        "CASE degraded WHEN true THEN 'retrained' WHEN false THEN 'kept' ELSE 'rejected' END AS outcome"
    )
    metric_cols = [
        phase + name for phase in ("initial_", "final_") for name in Scores._fields
    ]
    return (
        frame.groupBy(keys)
        .agg(*row_counts)
        .where("train_rows > 0")
        .join(
            checks_df.select(*keys, "degraded", *_rename_scores("", "initial_")),
            keys,
            "left",
        )
        .join(new_scores_df.select(*keys, *_rename_scores("", "final_")), keys, "left")
        .select(*keys, "train_rows", "test_rows", outcome, *metric_cols)
    )


def _record_training(
    cycle: Cycle,
    outcomes_df: DataFrame,
    initial_models_df: DataFrame,
    retrained_models_df: DataFrame,
    features: list[str],
    training_config: Training,
) -> None:
    """For each trained series, log a parent run with the initial model and a child check run with any retrained model."""
    keys = cycle.keys
    was_retrained = "outcome = 'retrained'"
    train_run_id = cycle.run_id("train")
    check_run_id = cycle.run_id("check")
    trained_df = outcomes_df.where("outcome <> 'rejected'")
    loss_curve = build_metric_points("val_loss", "val_losses")
    training_stats = {
        name: col(name) for name in ("train_rows", "test_rows", "best_iteration")
    }
    parent_runs_df = build_run_records(
        trained_df.join(initial_models_df, keys),
        train_run_id,
        "Train forecaster",
        keep=keys,
        params={
            "features": ",".join(features),
            "target": "target",
            **training_config._asdict(),
            **training_stats,
        },
        metrics=[
            _to_metric_points("initial_", "initial_"),
            _to_metric_points("final_", "final_", when=was_retrained),
            loss_curve,
        ],
    )
    child_runs_df = build_run_records(
        trained_df.join(retrained_models_df, keys, "left"),
        check_run_id,
        "Check forecaster",
        parent_run_id=train_run_id,
        keep=keys,
        params={"outcome": col("outcome")},
        metrics=[_to_metric_points("final_", "new_", when=was_retrained), loss_curve],
    )
    initial_records_df = cycle.describe_models(
        initial_models_df, "train", "initial_model", features, ["layers", "head"]
    )
    retrained_records_df = cycle.describe_models(
        retrained_models_df, "check", "retrained_model", features, ["layers", "head"]
    )
    baselines_df = trained_df.where(was_retrained).select(
        *keys, *_rename_scores("final_", ""), check_run_id.alias("source_run_id")
    )
    cycle.record(
        parent_runs_df.unionByName(child_runs_df),
        baselines_df,
        models=initial_records_df.unionByName(retrained_records_df),
    )


def _rename_scores(prefix: str, new_prefix: str) -> list[Column]:
    """Return the three score columns with ``prefix`` replaced by ``new_prefix``."""
    return [expr(f"{prefix}{name} AS {new_prefix}{name}") for name in Scores._fields]


def _to_metric_points(
    column_prefix: str, metric_prefix: str, when: str = "true"
) -> Column:
    """Convert the three score columns starting with ``column_prefix`` to metric points named with ``metric_prefix``."""
    return metric_points(
        {
            metric_prefix + logged_name: column_prefix + name
            for name, logged_name in LOGGED_NAMES.items()
        },
        when,
    )
