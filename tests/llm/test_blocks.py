from modelyard.llm.blocks import KeyLayout, RepeatedKeys, partition_into_blocks
from modelyard.runtime.scratch import Scratch
from tests.support import get_executed_plan


def test_heavily_duplicated_row_is_distributed_across_blocks(spark):
    docs = spark.range(6000, numPartitions=40).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'same text' AS text"
    )
    with Scratch(spark) as scratch:
        table = partition_into_blocks(docs, scratch, block_bytes=50_000).table
        block_sizes = [size for _, size in table.groupBy("block").count().collect()]
        assert sum(block_sizes) == table.select("row").distinct().count() == 6000
    assert max(block_sizes) < 800


def test_finds_most_frequent_keys_without_exploding_arrays(spark, monkeypatch):
    block_keys = spark.range(50).selectExpr(
        "id AS block", "sequence(1L, 2000L) AS keys", "sequence(2L, 2001L) AS counts"
    )
    repeated_keys = RepeatedKeys(block_keys, KeyLayout(1, 5))
    plans = []
    to_arrow = type(block_keys).toArrow
    monkeypatch.setattr(
        type(block_keys),
        "toArrow",
        lambda df: plans.append(get_executed_plan(df)) or to_arrow(df),
    )
    assert repeated_keys.most_frequent(10, 1999).tolist() == [2000, 1999, 1998]
    assert repeated_keys.most_frequent(2, 1000).tolist() == [2000, 1999]
    assert repeated_keys.most_frequent(2, 5000).tolist() == []
    assert plans and not any("Generate" in plan for plan in plans)
