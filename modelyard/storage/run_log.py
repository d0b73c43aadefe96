"""Batch logging of runs and their parameters, tags, metrics and models."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, create_map, explode, inline, lit
from pyspark.sql.types import StructType

from modelyard.functions.columns import stable_id
from modelyard.functions.signatures import build_signature
from modelyard.functions.times import utc_now
from modelyard.functions.tracking import MODEL_READY, RUN_FINISHED, RUN_NAME_TAG
from modelyard.operators.experiments import requested_experiments
from modelyard.runtime.files import is_writable
from modelyard.runtime.parallel import run_concurrently
from modelyard.runtime.scratch import materialize
from modelyard.sources.records import create_tracking_request
from modelyard.storage.table import Table

logger = logging.getLogger(__name__)

_RUN_LISTING_SCHEMA = "run_id string, experiment_id string, run_name string, lifecycle_stage string, start_time timestamp_ntz"
_METRIC_POINTS_TYPE = (
    "array<struct<metric: string, step: bigint, metric_value: double>>"
)


def metric_points(metric_exprs: Mapping[str, str], condition: str = "true") -> Column:
    """Build an array of metric points at step 0; ``metric_exprs`` values and ``condition`` are SQL expressions."""
    points_sql = ", ".join(
        f"struct('{metric}', 0, double({expr}) AS value)"
        for metric, expr in metric_exprs.items()
    )
    return F.expr(f"IF({condition}, array({points_sql}), array())").cast(
        _METRIC_POINTS_TYPE
    )


def build_metric_points(metric: str, values_col: str) -> Column:
    """Build one metric point per step from a nullable array column."""
    return F.expr(
        f"transform(coalesce({values_col}, array()), (value, i) -> struct('{metric}', i, value))"
    ).cast(_METRIC_POINTS_TYPE)


def build_run_records(
    df: DataFrame,
    run_id: Column,
    run_name: Column | str,
    parent_run_id: Column | None = None,
    keep: Sequence[str] = (),
    params: Mapping[str, object] | None = None,
    metrics: Sequence[Column] = (),
    tags: Mapping[str, object] | None = None,
) -> DataFrame:
    """Build one run record per row for ``RunLog.record``; ``keep`` lists extra columns to store with the run."""
    return df.select(
        run_id.alias("run_id"),
        lit(parent_run_id).cast("string").alias("parent_run_id"),
        lit(run_name).alias("run_name"),
        *keep,
        _to_string_map(params or {}).alias("params"),
        _to_string_map({**(tags or {}), RUN_NAME_TAG: run_name}).alias("tags"),
        concat(array().cast(_METRIC_POINTS_TYPE), *metrics).alias("metrics"),
    )


def describe_models(
    df: DataFrame,
    run_id: Column,
    model_name: str,
    location: str,
    feature_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one model record per row, marked ready, with the columns used to resolve ``runs:/<run_id>/<model_name>``."""
    return df.select(
        concat(lit("m-"), stable_id(run_id, lit(model_name))).alias("model_id"),
        run_id.alias("run_id"),
        lit(model_name).alias("model_name"),
        lit(location).alias("artifact_location"),
        lit(MODEL_READY).alias("status"),
        utc_now().alias("created_at"),
        lit(build_signature(feature_cols)).alias("signature"),
        *keep,
    )


class RunLog:
    """A directory of tracking tables: ``experiments``, ``runs``, ``params``, ``tags``, ``metrics`` and others.

    The log is append-only. A run's row in ``runs`` is written last and acts as its commit marker:
    every row carries the ``attempt_id`` of its write, and rows from attempts that were
    interrupted before writing to ``runs`` are filtered out on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.runs = self._table("runs")
        self.experiments = Table(
            spark, f"{folder}/experiments", key=["experiment_name"]
        )
        self._opened_at = utc_now()

    def read(self, table_name: str) -> DataFrame:
        """Read a table such as ``metrics``, keeping only rows from committed runs."""
        return self._recorded(self._table(table_name).read())

    def listed_runs(self) -> DataFrame:
        """Return the columns used to list and number committed runs, or an empty DataFrame if there are none."""
        if not self.runs.exists():
            return self.spark.createDataFrame([], _RUN_LISTING_SCHEMA).limit(0)
        return self.runs.read().select(StructType.fromDDL(_RUN_LISTING_SCHEMA).names)

    def has_run(self, run_id: str) -> bool:
        return not self.listed_runs().where(F.col("run_id") == run_id).isEmpty()

    def entries(self) -> DataFrame:
        """Union the parameters, tags and metrics of all committed runs, with ``kind`` as the discriminator."""
        text_exprs = (
            "key AS entry_key",
            "value AS text_value",
            "double(NULL) AS metric_value",
        )
        params_df = self.read("params").selectExpr(
            "run_id", "'param' AS kind", *text_exprs
        )
        tags_df = self.read("tags").selectExpr("run_id", "'tag' AS kind", *text_exprs)
        metrics_df = self.read("metrics").selectExpr(
            "run_id", "'metric'", "metric", "NULL", "metric_value"
        )
        return params_df.union(tags_df).union(metrics_df)

    def ensure_experiment(self, name: str, artifact_location: str | None = None) -> str:
        """Return the ID of the experiment with this exact name, creating it if it does not exist."""
        if not name:
            raise ValueError("An experiment needs a name.")
        if self.experiments.exists():
            experiment = (
                self.experiments.read().where(F.col("experiment_name") == name).first()
            )
            if experiment:
                return experiment["experiment_id"]
        request_df = create_tracking_request(
            self.spark, "create_experiment", name, artifact_location=artifact_location
        )
        self.experiments.append(requested_experiments(request_df))
        return self.ensure_experiment(name)

    def artifact_folder(self, experiment_id: str) -> str:
        """Return the experiment's artifact location, falling back to ``<folder>/artifacts`` if unset or not writable."""
        location = (
            self.experiments.read()
            .where(F.col("experiment_id") == experiment_id)
            .first()["artifact_location"]
        )
        if location and is_writable(self.spark, location):
            return location
        if location:
            logger.warning(
                "Cannot write to %s; models are saved next to the run log instead.",
                location,
            )
        return f"{self.folder}/artifacts"

    def record(
        self, experiment_id: str, runs: DataFrame, **child_tables: DataFrame
    ) -> None:
        """Log runs from ``build_run_records`` as finished, skipping any that are already committed.

        ``child_tables`` are additional tables with a ``run_id`` column, such as ``models``. Each run's
        start time is the time this log was opened.
        """
        if self.runs.exists():
            existing_ids_df = self.runs.read().select("run_id")
            runs = runs.join(existing_ids_df, "run_id", "left_anti")
            child_tables = {
                name: df.join(existing_ids_df, "run_id", "left_anti")
                for name, df in child_tables.items()
            }
        runs = materialize(runs)
        now = utc_now()
        attempt_cols = {"attempt_id": lit(uuid.uuid4().hex)}
        child_tables["params"] = runs.select("run_id", explode("params"))
        child_tables["tags"] = runs.select("run_id", explode("tags"))
        child_tables["metrics"] = runs.select(
            "run_id", now.alias("logged_at"), inline("metrics")
        )
        append_tasks = [
            partial(self._table(name).append, df.withColumns(attempt_cols))
            for name, df in child_tables.items()
        ]
        run_concurrently(self.spark, *append_tasks)
        metadata_cols = {
            **attempt_cols,
            "experiment_id": lit(experiment_id),
            "status": lit(RUN_FINISHED),
            "lifecycle_stage": lit("active"),
            "start_time": self._opened_at,
            "end_time": now,
        }
        self.runs.append(
            runs.drop("params", "tags", "metrics").withColumns(metadata_cols)
        )

    def _recorded(self, df: DataFrame) -> DataFrame:
        runs_df = self.runs.read()
        # Imported runs were not written by this log and have no attempt_id.
        attempt_expr = (
            "attempt_id"
            if "attempt_id" in runs_df.columns
            else "string(NULL) AS attempt_id"
        )
        committed_df = runs_df.selectExpr(attempt_expr, "run_id")
        return df.join(committed_df, ["attempt_id", "run_id"], "left_semi").drop(
            "attempt_id"
        )

    def _table(self, table_name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{table_name}")


def _to_string_map(values: Mapping[str, object]) -> Column:
    key_value_cols = [
        col
        for key, value in values.items()
        for col in (lit(key), lit(value).cast("string"))
    ]
    return create_map(*key_value_cols).cast("map<string, string>")
