"""Chronological and random train/test splits."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from modelyard.functions.columns import over
from modelyard.operators.ordering import with_row_number

# Time splits train on 500 days of hourly rows, or TRAIN_SHARE of a shorter series. Random splits hold out TEST_SHARE.
TRAIN_ROWS = 500 * 24
TRAIN_SHARE = 0.7
TEST_SHARE = 0.3
SEED = 42

# Leading hash bits examined per pass when searching for a random split boundary. This limits each
# collect to 1,024 buckets. A trillion rows need four or five passes over their IDs.
HASH_BITS_PER_PASS = 10


def split_by_time(
    frame: DataFrame,
    keys: Sequence[str],
    train_rows: int = TRAIN_ROWS,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Add ``row_no``, ``train_rows`` and ``split`` to an hourly DataFrame.

    A series longer than ``train_rows`` uses its first ``train_rows`` rows for training; otherwise it uses
    the first ``train_share`` fraction, rounded down. The remaining rows form the test set.
    """
    if keys:
        row_no = f"row_number() {over(keys, 'hour_start')}"
        length = f"count(*) {over(keys, 'hour_start', whole=True)}"
        numbered = frame.selectExpr(
            "*", f"bigint({row_no}) AS row_no", f"{length} AS _length"
        )
    else:
        ranked = with_row_number(frame, keys, ["hour_start"]).withColumnRenamed(
            "place", "row_no"
        )
        numbered = ranked.selectExpr("*", f"{ranked.count()}L AS _length")
    fraction = Fraction(str(train_share))
    cutoff = f"IF(_length > {train_rows}, {train_rows}, _length * {fraction.numerator} DIV {fraction.denominator})"
    split = f"IF(row_no <= {cutoff}, 'train', 'test') AS split"
    return numbered.selectExpr("* EXCEPT (_length)", f"{cutoff} AS train_rows", split)


def split_at_random(
    rows: DataFrame, row_id: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``, which is 'test' for exactly ``test_share`` of the rows, rounded up.

    The assignment depends only on the seed and the unique ``row_id``, not on row order or partitioning.
    """
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    split_index = _random_split_index(
        rows, row_id, seed, lambda count: [math.ceil(count * Fraction(str(test_share)))]
    )
    return rows.withColumn("split", when(split_index == 0, "test").otherwise("train"))


def assign_folds(
    rows: DataFrame, row_id: str, folds: int, seed: int = SEED
) -> DataFrame:
    """Add a random ``fold`` from 1 to ``folds``; sizes differ by at most one, larger folds first."""
    fold_index = _random_split_index(
        rows,
        row_id,
        seed,
        lambda count: [(count + folds - k) // folds for k in range(1, folds)],
    )
    return rows.withColumn("fold", fold_index + 1)


def _random_split_index(
    rows: DataFrame, row_id: str, seed: int, get_split_sizes: Callable[[int], list[int]]
) -> Column:
    """Return each row's zero-based split index.

    ``get_split_sizes`` maps the row count to the sizes of all splits except the last. Splits are
    ranges of a seeded hash. Their boundaries are computed from histograms of the hash, so the
    rows themselves are neither sorted nor shuffled.
    """
    row_hash = xxhash64(lit(seed), col(row_id))
    top_shift = 64 - HASH_BITS_PER_PASS

    def collect_histogram(
        candidates: DataFrame, shift: int
    ) -> list[tuple[int, int, int]]:
        """Return the minimum hash, maximum hash and row count of each bucket, in ascending order."""
        buckets = candidates.groupBy(shiftright(row_hash, shift)).agg(
            F.min(row_hash), F.max(row_hash), F.count("*")
        )
        return sorted(tuple(bucket[1:]) for bucket in buckets.collect())

    def find_hash_at_rank(
        rank: int, buckets: list[tuple[int, int, int]], shift: int
    ) -> int:
        for min_hash, max_hash, count in buckets:
            if rank <= count:
                break
            rank -= count
        if rank == count or min_hash == max_hash:
            return max_hash
        if rank == 1:
            return min_hash
        next_shift = max(shift - HASH_BITS_PER_PASS, 0)
        return find_hash_at_rank(
            rank,
            collect_histogram(
                rows.where(row_hash.between(min_hash, max_hash)), next_shift
            ),
            next_shift,
        )

    top_buckets = collect_histogram(rows, top_shift)
    boundary_ranks = accumulate(
        get_split_sizes(sum(count for _, _, count in top_buckets))
    )
    boundary_checks = [
        (
            row_hash > find_hash_at_rank(rank, top_buckets, top_shift)
            if rank
            else lit(True)
        )
        for rank in boundary_ranks
    ]
    return sum(
        (exceeds_boundary.cast("int") for exceeds_boundary in boundary_checks), lit(0)
    )
