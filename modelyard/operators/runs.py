"""Queries over training run history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    inline,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from modelyard.functions.numeric import finite_or_null
from modelyard.functions.tracking import (
    RUN_NAME_TAG,
    follows_naming_scheme,
    is_active,
    is_completed,
    last_value_for_key,
    newest_first,
    latest_run_value,
    parse_version,
    versioned_name,
)
from modelyard.operators.joins import skew_safe_join
from modelyard.operators.logged_metrics import POINT_ORDER, pivot_latest_metrics
from modelyard.operators.ordering import top_n_per_group, with_row_number
from modelyard.operators.regression import LOGGED_NAMES

# Default number of recent runs per experiment, and the placeholder for a missing run name.
RECENT_RUNS = 100
UNNAMED = "[Unnamed]"


def with_run_name(runs: DataFrame) -> DataFrame:
    """Add ``run_name`` from the tags, unless the column already exists."""
    return (
        runs
        if "run_name" in runs.columns
        else runs.withColumn("run_name", last_value_for_key("tags", RUN_NAME_TAG))
    )


def list_runs(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the active runs of each given experiment, ranked newest first in ``place``."""
    active_runs = _join_experiments(runs.where(is_active()), experiments).fillna(
        {"run_name": UNNAMED}
    )
    return with_row_number(active_runs, ["experiment_id"], newest_first())


def recent_runs(
    runs: DataFrame,
    metric_points: DataFrame,
    metric: str = "accuracy",
    limit: int = RECENT_RUNS,
) -> DataFrame:
    """Return each experiment's most recent active runs, with their metric names and latest ``metric`` value."""
    active_runs = runs.where(is_active()).select(
        "experiment_id", "run_id", "status", "start_time"
    )
    latest_value = F.max(when(col("metric") == metric, struct(*POINT_ORDER)))[
        "metric_value"
    ]
    run_metrics = metric_points.groupBy("run_id").agg(
        array_sort(collect_set("metric")).alias("metric_names"),
        finite_or_null(latest_value).alias(metric),
    )
    metric_names = coalesce("metric_names", array()).alias("metric_names")
    return (
        top_n_per_group(active_runs, ["experiment_id"], newest_first(), limit)
        .join(run_metrics, "run_id", "left")
        .select(
            "experiment_id",
            "place",
            "run_id",
            "status",
            "start_time",
            metric_names,
            metric,
        )
    )


def run_versions(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return runs named '<experiment name>... v...', with the parsed ``version_no`` (null if malformed)."""
    versioned_runs = _join_experiments(runs, experiments).where(
        follows_naming_scheme("run_name", "experiment_name")
    )
    return versioned_runs.withColumn("version_no", parse_version("run_name"))


def next_versions(
    runs: DataFrame, experiments: DataFrame, lookback: int = RECENT_RUNS
) -> DataFrame:
    """Compute each experiment's next version and run name from its ``lookback`` most recent active runs.

    This can miss a higher version on an older run; ``next_version_all`` considers all active runs.
    """
    version = when(
        follows_naming_scheme("run_name", "experiment_name"), parse_version("run_name")
    )
    active_runs = _join_experiments(runs.where(is_active()), experiments).select(
        "experiment_id", "run_id", "start_time", version.alias("version_no")
    )
    latest_runs = top_n_per_group(
        active_runs, ["experiment_id"], newest_first(), lookback
    )
    max_versions = (
        latest_runs.selectExpr("experiment_id", "version_no", "version_no AS recent_no")
        .unionByName(
            active_runs.select("experiment_id", "version_no"), allowMissingColumns=True
        )
        .groupBy("experiment_id")
        .agg(F.max("recent_no").alias("recent"), F.max("version_no").alias("overall"))
    )
    next_version = expr("greatest(recent, 0) + 1")
    return experiments.join(max_versions, "experiment_id", "left").select(
        "experiment_id",
        next_version.alias("next_version"),
        versioned_name("experiment_name", next_version).alias("next_run_name"),
        expr("greatest(overall, 0) + 1 AS next_version_all"),
    )


def version_collisions(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Find duplicate version numbers among each experiment's active runs, listing the run IDs oldest first."""
    sorted_runs = sort_array(
        collect_list(struct(col("start_time").isNull(), "start_time", "run_id"))
    )
    return (
        run_versions(runs.where(is_active()), experiments)
        .where("version_no IS NOT NULL")
        .groupBy("experiment_id", "version_no")
        .agg(count("*").alias("run_count"), sorted_runs["run_id"].alias("run_ids"))
        .where("run_count > 1")
    )


def leaderboard(
    runs: DataFrame,
    metric_points: DataFrame,
    metrics: Mapping[str, str],
    params: Sequence[str] = (),
    limit: int = 10,
) -> DataFrame:
    """Return each experiment's top completed runs, ranked by the first entry in ``metrics`` (``{column: metric}``)."""
    rank_column = next(iter(metrics))
    param_columns = [last_value_for_key("params", name).alias(name) for name in params]
    scored_runs = (
        with_run_name(runs.where(is_completed()))
        .select("experiment_id", "run_id", "start_time", "run_name", *param_columns)
        .join(
            pivot_latest_metrics(metric_points, metrics).dropna(subset=[rank_column]),
            "run_id",
        )
    )
    top_runs = top_n_per_group(
        scored_runs, ["experiment_id"], [desc(rank_column), *newest_first()], limit
    )
    return top_runs.select(
        "experiment_id", "place", "run_id", "run_name", *params, *metrics
    )


def param_effects(
    runs: DataFrame, metric_points: DataFrame, metric: str = "accuracy"
) -> DataFrame:
    """Compute the mean and maximum ``metric`` of completed runs per experiment and parameter value."""
    param_entries = transform(
        array_distinct("params.key"),
        lambda key: struct(
            key.alias("param_key"),
            last_value_for_key("params", key).alias("param_value"),
        ),
    )
    return (
        runs.where(is_completed())
        .join(pivot_latest_metrics(metric_points, {"score": metric}).dropna(), "run_id")
        .select("experiment_id", "score", inline(param_entries))
        .dropna(subset=["param_key", "param_value"])
        .groupBy("experiment_id", "param_key", "param_value")
        .agg(
            count("*").alias("run_count"),
            avg("score").alias(f"mean_{metric}"),
            F.max("score").alias(f"best_{metric}"),
        )
    )


def retrain_outcomes(
    runs: DataFrame, metric_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the checks per series, how many triggered retraining and how many of those increased RMSE."""
    rmse_metrics = pivot_latest_metrics(
        metric_points, {"initial_rmse": "initial_rmse", "new_rmse": "new_rmse"}
    )
    scored_runs = runs.where(is_active()).join(rmse_metrics, "run_id")
    retrainings = (
        scored_runs.dropna(subset=["new_rmse", "parent_run_id"])
        .groupBy("parent_run_id")
        .agg(latest_run_value(col("new_rmse")))
        .toDF("run_id", "new_rmse")
    )
    aggregates = (
        "count(*) AS checks",
        "count(new_rmse) AS retrained",
        "count_if(new_rmse > initial_rmse) AS worse",
        "avg(initial_rmse) FILTER (WHERE new_rmse IS NOT NULL) AS mean_initial_rmse",
        "avg(new_rmse) AS mean_new_rmse",
    )
    checks = scored_runs.select(*keys, "run_id", "initial_rmse").dropna()
    return (
        checks.join(retrainings, "run_id", "left")
        .groupBy(*keys)
        .agg(*map(expr, aggregates))
    )


def latest_retrainings(
    runs: DataFrame, metric_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``retrainings`` count and latest retraining metrics (null if none) for each series with runs."""
    new_scores = pivot_latest_metrics(
        metric_points, {name: f"new_{metric}" for name, metric in LOGGED_NAMES.items()}
    ).dropna()
    series_runs = runs.dropna(subset=list(keys))
    latest_metrics = latest_run_value(
        struct(*LOGGED_NAMES, col("run_id").alias("source_run_id"))
    )
    retraining_stats = (
        series_runs.where(is_completed())
        .join(new_scores, "run_id")
        .groupBy(*keys)
        .agg(latest_metrics.alias("newest"), count("*").alias("retrainings"))
    )
    all_series = (
        series_runs.select(*keys).distinct().join(retraining_stats, list(keys), "left")
    )
    return all_series.select(
        *keys, "newest.*", zeroifnull("retrainings").alias("retrainings")
    )


def _join_experiments(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Inner join runs to their experiments, adding ``run_name`` and ``experiment_name``."""
    named_runs = with_run_name(runs).select(
        "run_id", "experiment_id", "run_name", "start_time"
    )
    experiment_names = experiments.select("experiment_id", "experiment_name")
    joined = skew_safe_join(
        named_runs, experiment_names, ["experiment_id"], ["run_id"], "inner"
    )
    return joined.select(
        "run_id", "experiment_id", "experiment_name", "run_name", "start_time"
    )
