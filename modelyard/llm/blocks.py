"""Count hash keys across the corpus and join the counts back to the documents that contain them.

Documents are partitioned into blocks of bounded size and stored in a bucketed table, so their text is
shuffled only once regardless of the number of passes. Each counting pass pre-aggregates keys per block,
shuffles them in packed form to their buckets, and returns only the keys that occur more than once. Even a
hot key covering a third of the corpus costs one entry per block, and no positions or IDs are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    shiftleft,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from modelyard.llm.arrays import Ragged, run_bounds
from modelyard.llm.texts import ROW_BYTES, iter_text_slices
from modelyard.runtime.scratch import Scratch, release_shuffles

BLOCK_BYTES = 2**23
KEYS_PER_BUCKET = 2**20
# Maximum tasks per stage. Above this, each task processes several blocks or buckets sequentially.
MAX_TASKS = 100_000
# Bytes shuffled per key when a hash collision only adds a false positive; about one key in a million collides.
FILTER_WIDTH = 5
EXACT_WIDTH = 8
# Low bits of a row ID reserved for the row number within its block; the high bits hold the block ID.
ROW_BITS = 32

CountLookup = Callable[[np.ndarray], np.ndarray]


class Blocks(NamedTuple):
    """Materialized documents with their ``block`` and a unique ``row`` ID."""

    table: DataFrame
    documents: int
    text_bytes: int


class KeyLayout(NamedTuple):
    """Bit layout of a key: the leading bits select its bucket and the next ``width`` bytes identify it within the bucket."""

    bucket_bits: int
    width: int

    @property
    def bits(self) -> int:
        return min(64, self.bucket_bits + 8 * self.width)

    def shorten(self, keys: np.ndarray) -> np.ndarray:
        return keys >> (64 - self.bits)

    def bucket_of(self, truncated_keys: np.ndarray) -> np.ndarray:
        return (truncated_keys >> (self.bits - self.bucket_bits)).view(np.int64)

    def pack(self, truncated_keys: Ragged) -> pa.Array:
        low_bytes = truncated_keys.values.view(np.uint8).reshape(-1, 8)[:, : self.width]
        return Ragged(low_bytes.ravel(), truncated_keys.bounds * self.width).to_binary()

    def unpack(self, packed: pa.ChunkedArray, bucket: int) -> Ragged:
        data, bounds = Ragged.from_bytes(packed)
        padded = np.zeros((len(data) // self.width, 8), np.uint8)
        padded[:, : self.width] = data.reshape(-1, self.width)
        return Ragged(
            padded.view(np.uint64).ravel() | bucket << (self.bits - self.bucket_bits),
            bounds // self.width,
        )


class RepeatedKeys(NamedTuple):
    """Lists of truncated ``keys`` that occur more than once in the corpus, and their ``counts``, for each ``block``."""

    table: DataFrame
    layout: KeyLayout

    def most_frequent(self, limit: int, min_count: int) -> np.ndarray:
        """Return up to ``limit`` of the most frequent truncated keys with a count of at least ``min_count``."""

        # A key appears once per block that contains it, so filter and deduplicate before exploding the lists into rows.
        def deduplicate_frequent_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, counts = (
                    Ragged.from_lists(batch[name]).values for name in ("keys", "counts")
                )
                frequent_indices = np.flatnonzero(counts >= min_count)
                distinct_keys, first_indices = np.unique(
                    keys[frequent_indices], return_index=True
                )
                yield pa.record_batch(
                    {
                        "keys": distinct_keys,
                        "counts": counts[frequent_indices[first_indices]],
                    }
                )

        key_lists = self.table.where(array_max("counts") >= min_count).select(
            "keys", "counts"
        )
        frequent_keys = key_lists.mapInArrow(
            deduplicate_frequent_keys, "keys bigint, counts bigint"
        ).distinct()
        return (
            frequent_keys.orderBy(desc("counts"), "keys")
            .limit(limit)
            .toArrow()["keys"]
            .to_numpy()
            .view(np.uint64)
        )


def choose_partition_count(
    df: DataFrame, total_size: int, max_partition_size: int
) -> int:
    """Choose a partition count that respects ``max_partition_size``, using smaller partitions to keep all cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(total_size / max_partition_size),
        min(2 * cores, math.ceil(16 * total_size / max_partition_size)),
    )


def assign_partition(num_partitions: int, *columns: str) -> Column:
    """Return a zero-based partition ID by hashing ``columns``, salted with the input partition ID to spread duplicates.

    Salting with the row's position in its partition would spread them further, but is not stable across task retries.
    """
    return pmod(xxhash64(*columns, spark_partition_id()), lit(num_partitions))


def partition_into_blocks(
    docs: DataFrame, scratch: Scratch, block_bytes: int = BLOCK_BYTES
) -> Blocks:
    """Partition rows with a ``doc_id`` and non-null ``text`` into even blocks, regardless of source skew or duplicates."""
    num_docs, text_bytes = docs.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    num_blocks = choose_partition_count(
        docs, text_bytes + ROW_BYTES * num_docs, block_bytes
    )
    num_files = min(num_blocks, MAX_TASKS)
    row_number = F.row_number().over(Window.partitionBy("block").orderBy("doc_id"))
    partitioned = (
        docs.withColumn("block", assign_partition(num_blocks, "doc_id", "text"))
        .repartition(num_files, "block")
        .withColumn("row", shiftleft("block", ROW_BITS) + row_number)
    )
    table = scratch.store_bucketed(partitioned, "block", num_files)
    release_shuffles(docs.sparkSession)
    return Blocks(table, num_docs, text_bytes)


def find_repeated_keys(
    blocks: Blocks,
    extract_keys: Callable[[pa.Array, CountLookup], np.ndarray],
    scratch: Scratch,
    expected_keys: int,
    width: int,
    previous_counts: RepeatedKeys | None = None,
) -> RepeatedKeys:
    """Count the uniformly distributed 64-bit keys that ``extract_keys`` derives from texts and ``previous_counts``."""
    num_buckets = choose_partition_count(blocks.table, expected_keys, KEYS_PER_BUCKET)
    layout = KeyLayout(max(1, (num_buckets - 1).bit_length()), width)

    def count_block_keys(documents: pa.Table, count_of: CountLookup) -> pa.Table:
        raw_keys = np.concatenate(
            [
                extract_keys(texts, count_of)
                for _, texts in iter_text_slices(documents["text"])
            ]
        )
        keys, counts = np.unique(layout.shorten(raw_keys), return_counts=True)
        bucket_ids = layout.bucket_of(keys)
        bounds = run_bounds(bucket_ids)
        return pa.table(
            {
                "bucket": bucket_ids[bounds[:-1]],
                "block": pa.repeat(documents["block"][0], len(bounds) - 1),
                "keys": layout.pack(Ragged(keys, bounds)),
                "counts": Ragged(counts.astype(np.uint32), bounds).to_binary(),
            }
        )

    def merge_bucket_counts(partial_counts: pa.Table) -> pa.Table:
        keys = layout.unpack(
            partial_counts["keys"], partial_counts["bucket"][0].as_py()
        )
        codes, _ = pd.factorize(keys.values)
        totals = np.bincount(
            codes, Ragged.from_bytes(partial_counts["counts"]).values.view(np.uint32)
        )[codes]
        repeated = keys.where(totals > 1)
        columns = {
            "block": partial_counts["block"],
            "keys": Ragged(repeated.values.view(np.int64), repeated.bounds).to_lists(),
            "counts": Ragged(
                totals[totals > 1].astype(np.int64), repeated.bounds
            ).to_lists(),
        }
        return pa.table(columns).filter(repeated.lengths > 0)

    texts = blocks.table.select("block", "text")
    partial_counts = map_blocks(
        texts,
        previous_counts,
        count_block_keys,
        "bucket bigint, block bigint, keys binary, counts binary",
    )
    by_bucket = partial_counts.repartition(
        min(num_buckets, MAX_TASKS), "bucket"
    ).groupBy("bucket")
    totals = by_bucket.applyInArrow(
        merge_bucket_counts, "block bigint, keys array<bigint>, counts array<bigint>"
    )
    table = scratch.store(totals)
    release_shuffles(scratch.spark)
    return RepeatedKeys(table, layout)


def map_blocks(
    table: DataFrame,
    repeated: RepeatedKeys | None,
    block_fn: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``block_fn`` with each block and a lookup function for the corpus-wide counts of its keys."""
    if repeated is None:
        return table.groupBy("block").applyInArrow(
            lambda documents: block_fn(documents, np.ones_like), schema
        )
    layout = repeated.layout

    def apply_with_counts(documents: pa.Table, key_counts: pa.Table) -> pa.Table:
        index = pd.Index(Ragged.from_lists(key_counts["keys"]).values.view(np.uint64))
        # Missing keys get index -1, which selects the appended default count of 1.
        counts = np.append(Ragged.from_lists(key_counts["counts"]).values, 1)
        return block_fn(
            documents, lambda keys: counts[index.get_indexer(layout.shorten(keys))]
        )

    return (
        table.groupBy("block")
        .cogroup(repeated.table.groupBy("block"))
        .applyInArrow(apply_with_counts, schema)
    )
