"""Model registry operators for versions, stage transitions and lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from modelyard.functions.tracking import MODEL_READY, RUN_FINISHED, STAGES
from modelyard.operators.joins import skew_safe_join
from modelyard.operators.logged_metrics import pivot_latest_metrics
from modelyard.operators.ordering import (
    running_max,
    with_row_number,
    with_running_aggregates,
)

VERSION_KEY = ["registered_name", "version_no"]


def search_versions(versions: DataFrame, models: DataFrame, name: str) -> DataFrame:
    """Return the versions whose registered name equals ``name``, with each model's ``artifact_location``."""
    matching_versions = versions.where(col("registered_name") == name)
    joined = skew_safe_join(
        matching_versions,
        models.select("model_id", "artifact_location"),
        ["model_id"],
        VERSION_KEY,
    )
    return joined.select(*versions.columns, "artifact_location")


def validate_transitions(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Deduplicate transition requests, normalize their stage names and set ``reason`` on invalid ones."""
    transitions = (
        requests.where("kind = 'transition'")
        .selectExpr(
            "request_id",
            "target_name AS registered_name",
            "version_no",
            "stage",
            "requested_at",
        )
        .distinct()
    )
    normalized_stage = coalesce(
        *[when(col("stage").rlike(rf"(?i)\A{stage}\z"), stage) for stage in STAGES]
    )
    reason = when(col("known").isNull(), "unknown_version").when(
        normalized_stage.isNull(), "unknown_stage"
    )
    joined = skew_safe_join(
        transitions,
        versions.selectExpr(*VERSION_KEY, "true AS known"),
        VERSION_KEY,
        ["request_id"],
    )
    return joined.withColumns(
        {"stage": coalesce(normalized_stage, "stage"), "reason": reason}
    ).drop("known")


def validate_registrations(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Deduplicate registration requests, add each model's ``run_id`` and set ``reason`` on invalid ones."""
    registrations = (
        requests.where("kind = 'register'")
        .selectExpr(
            "request_id", "target_name AS registered_name", "model_id", "requested_at"
        )
        .distinct()
    )
    reason = f"""
        CASE WHEN coalesce(registered_name, '') = '' THEN 'no_name'
             WHEN status IS NULL THEN 'unknown_model'
             WHEN status <> {MODEL_READY} THEN 'model_not_ready' END"""
    joined = skew_safe_join(
        registrations,
        models.select("model_id", "run_id", "status"),
        ["model_id"],
        ["request_id"],
    )
    return joined.withColumn("reason", expr(reason)).drop("status")


def assign_version_numbers(registrations: DataFrame, versions: DataFrame) -> DataFrame:
    """Build registry rows for valid registrations, numbered in request order after each name's highest version."""
    max_versions = versions.groupBy("registered_name").agg(
        F.max("version_no").alias("highest")
    )
    joined = skew_safe_join(
        registrations, max_versions, ["registered_name"], ["request_id"]
    )
    return with_row_number(
        joined, ["registered_name"], ["requested_at", "request_id"]
    ).selectExpr(
        "registered_name",
        "coalesce(highest, 0) + place AS version_no",
        "model_id",
        "run_id",
        "'None' AS stage",
        "'READY' AS status",
        "CAST(array() AS array<string>) AS aliases",
        "requested_at AS created_at",
        "requested_at AS updated_at",
        "request_id AS registered_by",
    )


def stage_history(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Build each version's stage history (SCD Type 2) from the registry and its valid transitions."""
    initial_stages = versions.selectExpr(
        *VERSION_KEY,
        "false AS requested",
        "updated_at AS valid_from",
        "0L AS id",
        "stage",
    )
    valid_transitions = validate_transitions(requests, versions).where("reason IS NULL")
    events = initial_stages.union(
        valid_transitions.selectExpr(
            *VERSION_KEY, "true", "requested_at", "request_id", "stage"
        )
    )

    order_by = ["requested", "valid_from", "id"]
    with_previous = with_running_aggregates(
        events, VERSION_KEY, order_by, previous=running_max(struct(*order_by, "stage"))
    )
    periods = with_row_number(
        with_previous.where("NOT (previous.stage <=> stage)").drop("previous"),
        VERSION_KEY,
        order_by,
    )
    period_ends = periods.selectExpr(
        *VERSION_KEY, "place - 1 AS place", "valid_from AS valid_to"
    )
    return periods.join(period_ends, [*VERSION_KEY, "place"], "left").selectExpr(
        *VERSION_KEY, "int(place) AS period_no", "stage", "valid_from", "valid_to"
    )


def production_lineage(
    versions: DataFrame, models: DataFrame, runs: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Trace each Production version to its model, run and experiment; ``finding`` is the first failed check."""
    production = versions.where("stage = 'Production'").select(*VERSION_KEY, "model_id")
    version_counts = production.groupBy("registered_name").agg(
        count("*").alias("production_versions")
    )
    # skew_safe_join scans its left side twice but its right side once, so nest the joins on the right.
    runs = runs.selectExpr(
        "run_id", "experiment_id", "lifecycle_stage", "status AS run_status"
    )
    runs = skew_safe_join(
        runs,
        experiments.select("experiment_id", "experiment_name"),
        ["experiment_id"],
        ["run_id"],
    )
    models = skew_safe_join(
        models.selectExpr("model_id", "run_id", "status AS model_status"),
        runs,
        ["run_id"],
        ["model_id"],
    )
    with_counts = skew_safe_join(
        production.select(VERSION_KEY), version_counts, ["registered_name"], VERSION_KEY
    )
    lineage = skew_safe_join(production, models, ["model_id"], VERSION_KEY).join(
        with_counts, VERSION_KEY
    )
    finding = f"""
        CASE WHEN model_status IS NULL THEN 'model_missing'
             WHEN model_status <> {MODEL_READY} THEN 'model_not_ready'
             WHEN run_status IS NULL THEN 'run_missing'
             WHEN lifecycle_stage = 'deleted' THEN 'run_deleted'
             WHEN run_status <> {RUN_FINISHED} THEN 'run_unfinished'
             ELSE 'ok' END AS finding"""
    return lineage.selectExpr(
        *VERSION_KEY,
        "model_id",
        "run_id",
        "experiment_name",
        finding,
        "production_versions",
    )


def promotion_candidates(
    versions: DataFrame, metric_points: DataFrame, metric: str = "accuracy"
) -> DataFrame:
    """Compare each registered name's best ready version awaiting promotion with its best one in Production."""
    scores = pivot_latest_metrics(metric_points, {"score": metric}).dropna()
    scored_versions = skew_safe_join(
        versions.where("status = 'READY'"), scores, ["run_id"], VERSION_KEY, "inner"
    )
    best_versions = scored_versions.groupBy("registered_name").agg(
        expr(
            "max(struct(score, version_no)) FILTER (WHERE stage IN ('None', 'Staging')) AS candidate"
        ),
        expr(
            "max(struct(score, version_no)) FILTER (WHERE stage = 'Production') AS incumbent"
        ),
    )
    return best_versions.where("candidate IS NOT NULL").select(
        "registered_name",
        col("candidate.version_no").alias("candidate_version"),
        col("candidate.score").alias(f"candidate_{metric}"),
        col("incumbent.version_no").alias("incumbent_version"),
        col("incumbent.score").alias(f"incumbent_{metric}"),
        expr("incumbent IS NULL OR candidate.score > incumbent.score AS promote"),
    )


def select_champion_and_challengers(
    versions: DataFrame, models: DataFrame, name: str
) -> DataFrame:
    """Return the highest Production version of ``name`` and any higher versions awaiting promotion.

    Only ready versions with a ready forest model are eligible.
    """
    forests = models.where(f"status = {MODEL_READY} AND array_size(forest) > 0").select(
        "model_id"
    )
    ready = versions.where(col("registered_name") == name).where("status = 'READY'")
    eligible = skew_safe_join(
        ready.select("version_no", "model_id", "stage"),
        forests,
        ["model_id"],
        ["version_no"],
        "inner",
    )
    champion_version = (
        eligible.where("stage = 'Production'").agg(F.max("version_no")).first()[0]
    )
    is_challenger = col("stage").isin("None", "Staging") & coalesce(
        col("version_no") > champion_version, lit(True)
    )
    return eligible.where(is_challenger | (col("version_no") == champion_version))
