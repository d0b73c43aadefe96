"""Exact substring deduplication against earlier documents, using suffix arrays.

1. Every substring of the target length has an anchor (minimizer): the smallest fingerprint among its
   fixed-length substrings. If no other document has that anchor, the substring cannot repeat there, so only
   the *regions* of the remaining substrings are indexed. This prefilter neither misses nor confirms a match.
2. Regions are split into size-bounded *shards*, with copies co-located and indexed once. A shard's suffix
   array and longest common prefixes group equal substrings; all but the earliest document's are marked.
3. Each shard's suffix array, reduced to one entry per distinct substring, is partitioned into *runs* by
   anchor. Equal substrings have equal anchors, so runs are merged only within a bucket, by binary
   search on the raw bytes. Adjacent substrings usually share an anchor and are shuffled as a single
   excerpt. Substrings with a hot anchor are partitioned by their own fingerprint to avoid skew,
   and those whose anchor has all its documents in a single shard skip the shuffle.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    octet_length,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.functions.columns import as_column
from modelyard.llm.anchors import (
    ANCHOR_BYTES,
    REGIONS_SCHEMA,
    distinct_anchors,
    regions_of_block,
)
from modelyard.llm.arrays import Ragged, covered_spans, uncovered_mask, span_lists
from modelyard.llm.blocks import (
    BLOCK_BYTES,
    FILTER_WIDTH,
    MAX_TASKS,
    ROW_BITS,
    Blocks,
    partition_into_blocks,
    find_repeated_keys,
    map_blocks,
    choose_partition_count,
)
from modelyard.llm.shards import (
    DUPLICATE_RANGES_SCHEMA,
    RANGES_AND_RUNS_SCHEMA,
    RUNS_SCHEMA,
    BucketPartitioner,
    index_shards,
    duplicate_start_mask,
    merge_runs,
)
from modelyard.llm.texts import select_id_and_text, iter_text_slices
from modelyard.runtime.scratch import Scratch, release_shuffles

SHARD_BYTES = 2**20
SHARDS_PER_TASK = 4
# Treat up to HOT_ANCHORS anchors, each in at least HOT_DOCUMENTS documents, as hot keys.
HOT_ANCHORS, HOT_DOCUMENTS = 2**16, 1000

# Derives output columns from texts and the start and end offsets of their duplicate spans.
DeriveColumns = Callable[[Ragged, np.ndarray, np.ndarray], pa.Table]


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller ID.

    Returns, per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based,
    end-exclusive) and the ``kept`` bytes, which may end mid-character. Matching is exact.
    Null text is treated as empty, and null IDs sort last. Rows with the same ID, including duplicate
    rows, are not deduplicated against each other. Texts are not truncated; empty input returns no rows.
    """

    def build_result(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        kept_bytes = texts.where(
            uncovered_mask(len(texts.values), starts, ends)
        ).to_binary()
        return pa.table(
            {
                "n_bytes": texts.lengths,
                "spans": span_lists(starts, ends, texts),
                "kept": kept_bytes,
            }
        )

    columns = (
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return _map_repeats(
        select_id_and_text(docs),
        build_result,
        columns,
        length,
        shard_bytes,
        block_bytes,
    )


def strip_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by ``remove_repeated_bytes`` from ``text``, preserving all other columns.

    A character is removed only if all its bytes are, so texts remain valid UTF-8. Documents reduced to
    whitespace are dropped; documents with nothing removed are kept unchanged, even if null or empty.
    """

    def strip_spans(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        char_offsets = np.append(
            np.flatnonzero(texts.values & 0xC0 != 0x80), len(texts.values)
        )
        starts = char_offsets[np.searchsorted(char_offsets, starts)]
        ends = char_offsets[np.searchsorted(char_offsets, ends, "right") - 1]
        kept_bytes = texts.where(uncovered_mask(len(texts.values), starts, ends))
        return pa.table(
            {
                "kept": kept_bytes.to_binary().view(pa.string()),
                "whole": kept_bytes.lengths == texts.lengths,
            }
        )

    aliases = {
        name: f"other{i}" for i, name in enumerate(docs.columns) if name != "text"
    }
    passthrough_cols = [as_column(name).alias(alias) for name, alias in aliases.items()]
    rows = select_id_and_text(
        docs, isnotnull("text").alias("has_text"), *passthrough_cols
    )
    deduplicated = _map_repeats(
        rows,
        strip_spans,
        "kept string, whole boolean",
        length,
        shard_bytes,
        block_bytes,
    )
    filtered = deduplicated.where(col("whole") | col("kept").rlike(r"\S"))
    filtered = filtered.withColumn("text", when(col("has_text"), col("kept")))
    return filtered.select(
        *[col(aliases.get(name, name)).alias(name) for name in docs.columns]
    )


def _map_repeats(
    rows: DataFrame,
    derive_columns: DeriveColumns,
    columns: str,
    length: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Find duplicate spans and replace ``text`` with the ``columns`` returned by ``derive_columns``."""
    if not 8 <= length <= shard_bytes // 4 <= SHARD_BYTES // 4:
        raise ValueError(
            f"A string has 8 bytes or more, and a shard from four strings to {SHARD_BYTES} bytes."
        )
    output = Scratch(rows.sparkSession)
    blocks = partition_into_blocks(rows, output, block_bytes)
    duplicate_ranges = _find_duplicate_ranges(
        blocks, length, shard_bytes, output
    ).withColumn("block", shiftright("row", ROW_BITS))

    def apply_to_block(documents: pa.Table, block_ranges: pa.Table) -> pa.Table:
        documents = documents.sort_by("row")
        block = Ragged.from_bytes(documents["text"])
        is_duplicate_start = duplicate_start_mask(
            block, documents["row"].to_numpy(), block_ranges
        )
        results = []
        for row_slice, batch in iter_text_slices(documents["text"]):
            texts = Ragged.from_bytes(batch)
            starts = np.flatnonzero(
                is_duplicate_start[
                    block.bounds[row_slice.start] : block.bounds[row_slice.stop]
                ]
            )
            results.append(derive_columns(texts, *covered_spans(starts, length, texts)))
        passthrough = documents.drop_columns(["text", "block", "row"])
        derived = pa.concat_tables(results)
        return pa.table(
            passthrough.columns + derived.columns,
            passthrough.column_names + derived.column_names,
        )

    schema = f"{blocks.table.drop('text', 'block', 'row').schema.toDDL()}, {columns}"
    return (
        blocks.table.groupBy("block")
        .cogroup(duplicate_ranges.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )


def _find_duplicate_ranges(
    blocks: Blocks, length: int, shard_bytes: int, output: Scratch
) -> DataFrame:
    spark = output.spark
    with Scratch(spark) as scratch:
        indexed, num_partitions = _index_regions(blocks, length, shard_bytes, scratch)
        release_shuffles(spark)
        runs = (
            indexed.where("bucket IS NOT NULL")
            .select(RUNS_SCHEMA.names)
            .repartition(num_partitions, "bucket")
        )
        merged = runs.groupBy("bucket").applyInArrow(
            lambda bucket_runs: merge_runs(length, bucket_runs),
            from_arrow_schema(DUPLICATE_RANGES_SCHEMA),
        )
        duplicate_ranges = output.store(
            indexed.where("bucket IS NULL")
            .select(DUPLICATE_RANGES_SCHEMA.names)
            .unionByName(merged)
        )
    release_shuffles(spark)
    return duplicate_ranges


def _index_regions(
    blocks: Blocks, length: int, shard_bytes: int, output: Scratch
) -> tuple[DataFrame, int]:
    """Return the duplicate ranges and runs of all shards, and a partition count suited to their size."""
    with Scratch(output.spark) as scratch:
        estimated_anchors = 2 * blocks.text_bytes // (max(length - ANCHOR_BYTES, 0) + 2)
        anchors = find_repeated_keys(
            blocks,
            partial(distinct_anchors, length),
            scratch,
            estimated_anchors,
            FILTER_WIDTH,
        )
        texts = blocks.table.select("block", "row", "doc_id", "text")
        extract_regions = partial(regions_of_block, length, shard_bytes // 2)
        regions = scratch.store(
            map_blocks(texts, anchors, extract_regions, REGIONS_SCHEMA)
        )

        region_bytes = regions.agg(zeroifnull(F.sum(octet_length("data")))).first()[0]
        num_partitions = min(
            choose_partition_count(
                regions, region_bytes, SHARDS_PER_TASK * SHARD_BYTES
            ),
            MAX_TASKS,
        )
        num_buckets = max(num_partitions, math.ceil(region_bytes / shard_bytes))
        partitioner = BucketPartitioner(
            num_buckets,
            anchors.layout,
            anchors.most_frequent(HOT_ANCHORS, HOT_DOCUMENTS),
        )
        sorted_regions = regions.repartitionByRange(
            num_partitions, "likeness", "row"
        ).sortWithinPartitions("likeness", "row")
        index_partition = partial(index_shards, length, shard_bytes, partitioner)
        return (
            output.store(
                sorted_regions.mapInArrow(
                    index_partition, from_arrow_schema(RANGES_AND_RUNS_SCHEMA)
                )
            ),
            num_partitions,
        )
