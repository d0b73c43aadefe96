"""Ranks and running aggregates for groups that may be too large for one task.

A standard window sends an entire group to one task. Here the rows are range-partitioned into
roughly equal partitions, regardless of group skew. The window runs within each partition, and
groups that span partitions combine the result with the aggregates of the preceding partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from modelyard.functions.columns import as_column
from modelyard.runtime.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results over two row ranges can be combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum that is 0 for an empty window."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over the rows strictly preceding each row in its group. ``order_by`` must have no ties."""
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs = [
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    ]
    prefix_aggs = [
        agg.aggregate(name).over(preceding_partitions).alias(name)
        for name, agg in aggregates.items()
    ]
    prefix_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*partial_aggs)
        .select(
            struct(*keys, "_slice").alias("_stretch"),
            struct(*prefix_aggs).alias("_carried"),
            count("*").over(preceding_partitions).alias("_earlier"),
        )
        .where("_earlier > 0")
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    joined_df = partitioned_df.join(
        broadcast(prefix_df), struct(*keys, "_slice") == col("_stretch"), "left"
    )

    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_cols = [
        agg.combine(
            col("_carried")[name], agg.aggregate(agg.value).over(preceding_rows)
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    return joined_df.select(*df.columns, *result_cols)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the 1-based row number within each group as ``place``."""
    return with_running_aggregates(
        df, keys, order_by, place=running_sum(lit(1))
    ).withColumn("place", col("place") + 1)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number as ``place``.

    Spark also applies a ``row_number`` limit before the shuffle, so a hot group shuffles
    at most ``n`` rows per input task. That optimization only applies up to a threshold;
    larger limits use range-partitioned ranking instead.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_row_number(df, keys, order_by).where(col("place") <= n)
        return ranked_df.withColumn("place", col("place").cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def max_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the ``order_by`` and ``carry`` columns of the row with the highest ``order_by`` in each group.

    Partial aggregation reduces hot groups and duplicates to one row before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by, *carry)).alias("_row"))
        .select(*keys, "_row.*")
    )


def cluster_by_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance and sort within partitions by ``columns`` to cluster equal and similar rows.

    Spark splits any partition that becomes too large because of skew.
    """
    cluster_cols = [as_column(name) for name in columns]
    return df.hint("rebalance", *cluster_cols).sortWithinPartitions(*cluster_cols)
