"""Tests that skew-safe operators match their standard Spark equivalents while spreading hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    spark_partition_id,
    zeroifnull,
)

from modelyard.operators.framing import prepare_frame
from modelyard.operators.joins import skew_safe_join
from modelyard.operators.ordering import (
    top_n_per_group,
    running_max,
    running_min,
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from modelyard.runtime.sizing import fits_broadcast
from tests.readings import LAYOUT, SCHEMA, generate_messy_readings
from tests.support import LARGE_DATA_CONF, assert_same_rows, make_table, settings


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows have key 0, some keys are null, and values have many ties and nulls."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 = 0 THEN NULL ELSE id % 100 END AS key"
    )
    with settings(spark, LARGE_DATA_CONF):
        yield spark.range(4000).selectExpr(
            "id", key_expr, "nullif(id * 37 % 11, 3) AS value"
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    lookup = spark.range(60).selectExpr("id AS key", "id * 2 AS found")
    assert not fits_broadcast(lookup)
    assert_same_rows(
        skew_safe_join(skewed, lookup, ["key"], ["id"], how),
        skewed.join(lookup, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    joined = skew_safe_join(skewed, spark.range(100).toDF("key"), ["key"], ["id"])
    partition_sizes = joined.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 4000 / 3


def test_only_small_tables_fit_broadcast(spark):
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    order_by = [desc_nulls_last("value"), "id"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select(
        "*",
        zeroifnull(F.sum("value").over(preceding_window)),
        F.min("value").over(preceding_window),
        F.max("id").over(preceding_window),
    )
    actual = with_running_aggregates(
        skewed,
        keys,
        order_by,
        total=running_sum("value"),
        least=running_min("value"),
        most=running_max("id"),
    )
    assert_same_rows(actual, expected)


def test_row_number_spreads_hot_key_across_partitions(skewed):
    ranked_rows = (
        with_row_number(skewed, ["key"], ["id"])
        .withColumn("task", spark_partition_id())
        .where("key = 0")
        .collect()
    )
    assert sorted(row.place for row in ranked_rows) == list(range(1, 2001))
    assert len({row.task for row in ranked_rows}) > 1


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_handles_small_and_large_n(skewed, count):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    expected = skewed.withColumn("place", row_number).where(col("place") <= count)
    assert_same_rows(top_n_per_group(skewed, ["key"], [desc("id")], count), expected)


def test_results_are_unchanged_after_shuffle_output_loss(spark, skewed):
    readings = make_table(spark, SCHEMA, generate_messy_readings(seed=0))
    for result in (
        with_row_number(skewed, ["key"], ["id"]),
        prepare_frame(readings, LAYOUT),
    ):
        expected = result.collect()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(result.collect(), expected)
