"""Build experiment records from creation requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from modelyard.functions.columns import stable_id


def requested_experiments(requests: DataFrame) -> DataFrame:
    """Return one experiment per requested name, built from its earliest 'create_experiment' request."""
    earliest_requests = (
        requests.where("kind = 'create_experiment' AND target_name <> ''")
        .groupBy("target_name")
        .agg(
            F.min(struct("requested_at", "request_id", "artifact_location")).alias(
                "request"
            )
        )
    )
    return earliest_requests.select(
        stable_id("target_name", col("request.request_id")).alias("experiment_id"),
        col("target_name").alias("experiment_name"),
        "request.artifact_location",
        lit("active").alias("lifecycle_stage"),
        col("request.requested_at").alias("created_at"),
        col("request.requested_at").alias("updated_at"),
    )
