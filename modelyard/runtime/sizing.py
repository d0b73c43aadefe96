"""Broadcast and repartitioning decisions based on the optimizer's size estimates."""

from pyspark.sql import DataFrame

# Minimum split size that Spark uses for file scans.
MIN_SPLIT_BYTES = 4 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _fits_size_limit(
        df,
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if _fits_size_limit(df, parallelism * MIN_SPLIT_BYTES)
        else df
    )


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= max_bytes
    )
