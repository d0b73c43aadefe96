"""Tests for time-based and random train/test splits."""

import math
from collections import Counter

import pytest

from modelyard.operators import splitting
from tests.support import at, make_table, collect_sorted_tuples


def test_time_split_uses_fixed_length_for_long_series_and_fraction_for_short(spark):
    lengths = {1: 1, 2: 10, 3: 90, 4: 100, 5: 101}
    rows = [
        (meter, at(3 * hour))
        for meter, length in lengths.items()
        for hour in range(length)
    ]
    split = splitting.split_by_time(
        make_table(spark, "meter bigint, hour_start timestamp_ntz", rows),
        ["meter"],
        100,
    )
    train_rows = collect_sorted_tuples(
        split.where("split = 'train'"), "meter", "hour_start"
    )
    expected = {2: 7, 3: 63, 4: 70, 5: 100}
    assert train_rows == [
        (meter, at(3 * hour))
        for meter, length in expected.items()
        for hour in range(length)
    ]


@pytest.mark.parametrize("count", [0, 1, 10, 11, 200_003])
def test_random_split_has_exact_test_fraction(spark, count):
    split = splitting.split_at_random(spark.range(count), "id")
    assert split.where("split = 'test'").count() == math.ceil(3 * count / 10)


def test_random_split_depends_on_seed_but_not_partitioning_or_pass_count(
    spark, monkeypatch
):
    df = spark.range(3000)
    split = collect_sorted_tuples(splitting.split_at_random(df, "id"))
    assert collect_sorted_tuples(splitting.split_at_random(df, "id", seed=7)) != split
    monkeypatch.setattr(splitting, "HASH_BITS_PER_PASS", 2)
    assert (
        collect_sorted_tuples(splitting.split_at_random(df.repartition(5), "id"))
        == split
    )


def test_random_split_is_independent_of_id_order(spark):
    test_rows = collect_sorted_tuples(
        splitting.split_at_random(spark.range(20_000), "id").where("split = 'test'"),
        "id",
    )
    for get_bucket in (lambda row_id: row_id // 1000, lambda row_id: row_id % 20):
        counts = Counter(get_bucket(row_id) for (row_id,) in test_rows)
        assert all(
            abs(counts[bucket] - 300) <= 1 + 2.5 * math.sqrt(1000)
            for bucket in range(20)
        )


@pytest.mark.parametrize(
    ("count", "sizes"),
    [(1, {1: 1}), (100, {1: 34, 2: 33, 3: 33}), (101, {1: 34, 2: 34, 3: 33})],
)
def test_fold_sizes_differ_by_at_most_one_row(spark, count, sizes):
    assert (
        dict(
            collect_sorted_tuples(
                splitting.assign_folds(spark.range(count), "id", 3)
                .groupBy("fold")
                .count()
            )
        )
        == sizes
    )
