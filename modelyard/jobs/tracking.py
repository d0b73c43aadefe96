"""Jobs that apply changes to the persisted experiment, run, registry and baseline tables.

The first call initializes the table in the output directory from the input; later calls update that table.
Each job writes only what has changed, so reruns and restarts are idempotent.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from modelyard.jobs.cycle import baseline_table
from modelyard.operators import registry
from modelyard.operators.experiments import requested_experiments
from modelyard.operators.ordering import max_row_per_group
from modelyard.operators.registry import VERSION_KEY
from modelyard.operators.regression import BASELINE, Scores
from modelyard.operators.runs import latest_retrainings, list_runs
from modelyard.sources.records import create_tracking_request
from modelyard.storage.table import Table

logger = logging.getLogger(__name__)


def list_experiment_runs(
    runs: DataFrame, experiments: DataFrame, name: str | None = None
) -> DataFrame:
    """List runs, optionally filtered by exact experiment name. Logs a warning if the name is unknown."""
    if name is not None:
        experiments = experiments.where(col("experiment_name") == name)
        experiment = experiments.select("experiment_id").first()
        if not experiment:
            logger.warning("There is no experiment named %r.", name)
        runs = runs.where(
            col("experiment_id")
            == (experiment["experiment_id"] if experiment else None)
        )
    return list_runs(runs, experiments)


def ensure_experiments(
    experiments: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Insert requested experiments missing from ``<output_dir>/experiments``, leaving existing rows unchanged.

    Returns the updated table; ``created`` flags the experiments that were created from requests.
    """
    table = Table(
        experiments.sparkSession, f"{output_dir}/experiments", key=["experiment_name"]
    )
    existing = table.read_or_create(experiments)
    missing = requested_experiments(requests).join(
        existing, "experiment_name", "left_anti"
    )
    table.append(missing.withColumn("created", lit(True)))
    return table.read().fillna({"created": False})


def apply_transitions(
    versions: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Transition each version in ``<output_dir>/registry`` to the stage of its latest valid request.

    Promotion does not archive other versions, so a model can have several versions in Production. Invalid
    requests are quarantined in ``<output_dir>/rejected_transitions``. Returns the registry, where
    ``moved_by`` is the ID of the last applied request and ``moved_from`` is the previous stage.
    """
    table, existing = _get_or_create_registry(versions, output_dir)
    validated = registry.validate_transitions(requests, existing)
    latest = max_row_per_group(
        validated.where("reason IS NULL"),
        VERSION_KEY,
        ["requested_at", "request_id"],
        ["stage"],
    )
    updates = (
        existing.drop("moved_from")
        .withColumnRenamed("stage", "moved_from")
        .join(latest, VERSION_KEY)
        .where(
            "moved_by IS NULL OR (requested_at, request_id) > (updated_at, moved_by)"
        )
        .withColumns({"updated_at": col("requested_at"), "moved_by": col("request_id")})
    )
    _quarantine_and_write(
        table.upsert,
        updates.select(existing.columns),
        validated,
        f"{output_dir}/rejected_transitions",
    )
    return table.read()


def transition_version(
    versions: DataFrame, name: str, version_no: int, stage: str, output_dir: str
) -> DataFrame:
    """Transition one version immediately and return its registry row. Raises ``ValueError`` for an invalid request."""
    request = create_tracking_request(
        versions.sparkSession, "transition", name, version_no, stage
    )
    updated = apply_transitions(versions, request, output_dir).where(
        col("moved_by") == request.first()["request_id"]
    )
    if updated.isEmpty():
        raise ValueError(
            f"Version {version_no} of {name!r} cannot be moved to stage {stage!r}."
        )
    return updated


def register_versions(
    versions: DataFrame, requests: DataFrame, models: DataFrame, output_dir: str
) -> DataFrame:
    """Append a version to ``<output_dir>/registry`` for each valid request that has not been processed yet.

    Invalid requests are quarantined in ``<output_dir>/rejected_registrations``. Returns the registry,
    where ``registered_by`` is the ID of the request that created the version.
    """
    table, existing = _get_or_create_registry(versions, output_dir)
    validated = registry.validate_registrations(requests, models)
    processed_ids = existing.where("registered_by IS NOT NULL").selectExpr(
        "registered_by AS request_id"
    )
    pending = validated.where("reason IS NULL").join(
        processed_ids, "request_id", "left_anti"
    )
    _quarantine_and_write(
        table.append,
        registry.assign_version_numbers(pending, existing),
        validated,
        f"{output_dir}/rejected_registrations",
    )
    return table.read()


def update_baselines(
    runs: DataFrame,
    metric_points: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    default: Scores = BASELINE,
) -> DataFrame:
    """Upsert the metrics of each series' latest retraining into ``<output_dir>/baselines``.

    A series with no retraining keeps its existing row, or gets the default if it has none.
    """
    table = baseline_table(runs.sparkSession, output_dir, keys)
    latest = latest_retrainings(runs, metric_points, keys).fillna(default._asdict())
    if table.exists():
        existing = table.read().select(*keys, struct("source_run_id").alias("known"))
        is_new_or_changed = "known IS NULL OR (retrainings > 0 AND NOT source_run_id <=> known.source_run_id)"
        latest = (
            latest.join(existing, list(keys), "left")
            .where(is_new_or_changed)
            .drop("known")
        )
    table.upsert(latest)
    return table.read()


def read_registry(versions: DataFrame, output_dir: str) -> DataFrame:
    """Read ``<output_dir>/registry``, initializing it from ``versions`` if it does not exist."""
    return _get_or_create_registry(versions, output_dir)[1]


def _get_or_create_registry(
    versions: DataFrame, output_dir: str
) -> tuple[Table, DataFrame]:
    table = Table(versions.sparkSession, f"{output_dir}/registry", key=VERSION_KEY)
    audit_columns = (
        "bigint(NULL) AS registered_by",
        "bigint(NULL) AS moved_by",
        "string(NULL) AS moved_from",
    )
    return table, table.read_or_create(versions.selectExpr("*", *audit_columns))


def _quarantine_and_write(
    write_fn: Callable[[DataFrame], None],
    changes: DataFrame,
    validated: DataFrame,
    quarantine_path: str,
) -> None:
    """Quarantine requests with a rejection ``reason``, then write the changes, which may overwrite the source of both."""
    Table(changes.sparkSession, quarantine_path, key=["request_id"]).upsert(
        validated.where("reason IS NOT NULL")
    )
    write_fn(changes)
