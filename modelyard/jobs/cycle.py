"""Checkpointing and run logging for a single execution of a multi-series job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.functions.columns import stable_id
from modelyard.operators.regression import Scores, check_against_baselines
from modelyard.runtime.parallel import run_concurrently
from modelyard.storage.run_log import RunLog, describe_models
from modelyard.storage.table import Table


def baseline_table(spark: SparkSession, output: str, keys: Sequence[str]) -> Table:
    """Return the table of per-series baselines: ``rmse``, ``r2``, ``mae`` and their ``source_run_id``."""
    return Table(spark, f"{output}/baselines", key=keys)


class Cycle:
    """A restartable job execution identified by ``name``.

    Each step is checkpointed in ``<output>/cycles/<name>`` and run IDs are derived from the
    name, so a restart resumes after the last completed step without logging duplicate runs.
    The run log and the baselines in ``output`` are shared by all cycles.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        keys: Sequence[str],
        experiment: str,
    ):
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.experiment = experiment
        self.folder = f"{output}/cycles/{name}"
        self.log = RunLog(spark, output)
        self.baselines = baseline_table(spark, output, keys)

    def step(self, name: str, df: DataFrame) -> DataFrame:
        """Return a step's checkpointed result, computing and writing ``df`` only if no checkpoint exists."""
        return Table(self.spark, f"{self.folder}/{name}").read_or_create(df)

    def run_id(self, role: str) -> Column:
        """Return a deterministic run ID derived from the cycle name, ``role`` and the series keys."""
        return stable_id(lit(self.name), lit(role), *self.keys)

    def check(
        self, scores: DataFrame, default_baseline: Scores, tolerance: Scores
    ) -> DataFrame:
        """Compare scores with earlier cycles' baselines, falling back to the default, and checkpoint the result."""
        baselines_df = self.baselines.read() if self.baselines.exists() else None
        return self.step(
            "checks",
            check_against_baselines(
                scores, baselines_df, self.keys, default_baseline, tolerance
            ),
        )

    def describe_models(
        self,
        models: DataFrame,
        role: str,
        step_name: str,
        features: Sequence[str],
        weight_cols: Sequence[str],
    ) -> DataFrame:
        """Build run log records for the models saved by a step, using the step name as the model name."""
        return describe_models(
            models,
            self.run_id(role),
            step_name,
            f"{self.folder}/{step_name}",
            features,
            weight_cols,
        )

    def record(
        self,
        runs: DataFrame,
        new_baselines: DataFrame | None = None,
        **details: DataFrame,
    ) -> None:
        """Log the runs and upsert the new baselines."""
        write_tasks = [
            lambda: self.log.record(
                self.log.ensure_experiment(self.experiment), runs, **details
            )
        ]
        # Rerunning an old cycle must not overwrite baselines set by a later one.
        if new_baselines is not None and self.name not in self.baselines.notes:
            write_tasks.append(
                lambda: self.baselines.upsert(new_baselines, {self.name: "merged"})
            )
        run_concurrently(self.spark, *write_tasks)
