"""Detect documents that contain exact or approximate matches of benchmark passages."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from modelyard.functions.columns import as_column
from modelyard.llm.arrays import Ragged, extract_spans, single_chunk
from modelyard.llm.qgram_search import Matching, PassageIndex, split_into_passages
from modelyard.llm.texts import (
    select_id_and_text,
    rebatch_by_size,
    iter_text_slices,
    text_or_empty,
)
from modelyard.runtime.scratch import Scratch
from modelyard.runtime.sizing import repartition_if_small

# An index of this many characters uses about 70 MB per task.
BROADCAST_CHARS = 10**6
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: Matching = Matching(),
    broadcast_chars: int = BROADCAST_CHARS,
) -> DataFrame:
    """Return each input row's ``doc_id`` and its ``matches`` against the (``item_id``, ``text``) rows of ``benchmark``.

    Matching ignores case and normalizes whitespace. Each matched passage is listed once, with its
    ``item_id``, the ``start`` and ``end`` of its best match in code points, and the edit distance (``edits``);
    ties go to the earliest match. A partially matched passage is listed with the best window that starts
    in it; see ``Matching``. The benchmark is broadcast to avoid shuffling the corpus. If it exceeds
    ``broadcast_chars``, it is split into shards of about that size, with one corpus scan per shard.

    Null or empty text on either side never matches. IDs are only passed through, and benchmark items are
    deduplicated. Texts are not truncated. Empty ``docs`` yields no rows; an empty benchmark yields no matches.
    """
    matched = _with_matches(
        select_id_and_text(docs), benchmark, config, broadcast_chars
    )
    return matched.select("row.doc_id", array_sort("matches").alias("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: Matching = Matching(),
    broadcast_chars: int = BROADCAST_CHARS,
) -> DataFrame:
    """Drop rows in which ``find_benchmark_passages`` finds a match, preserving all columns."""
    return (
        _with_matches(docs, benchmark, config, broadcast_chars)
        .where("size(matches) = 0")
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: Matching, broadcast_chars: int
) -> DataFrame:
    if not (
        1 <= config.q <= config.min_chars <= config.passage_chars <= 300
        and 0 <= config.error_rate < 0.5
    ):
        raise ValueError(
            "Matching needs q <= min_chars <= passage_chars <= 300 and an error rate under 0.5."
        )
    spark = docs.sparkSession
    passages = _passages(benchmark, config)
    total_chars = passages.agg(
        zeroifnull(F.sum(octet_length("characters") / 4))
    ).first()[0]
    num_shards = max(1, math.ceil(total_chars / broadcast_chars))
    row = struct(*map(as_column, docs.columns)).alias("row")
    result = repartition_if_small(docs).select(
        row, array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    scratch = Scratch(spark)
    for shard in range(num_shards):
        if shard:
            # Delete the previous pass's table once the next one is materialized.
            with scratch:
                scratch = Scratch(spark)
                result = scratch.store(result)
        shard_passages = passages.where(
            pmod(xxhash64("item_id", "characters"), lit(num_shards)) == shard
        )
        shard_matches = _match_passages(
            spark.sparkContext.broadcast(shard_passages.toArrow()), config
        )
        result = result.withColumn("matches", concat("matches", shard_matches))
    return result


def _passages(benchmark: DataFrame, config: Matching) -> DataFrame:
    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            item_indices, passages, extended_passages = split_into_passages(
                pc.utf8_trim_whitespace(batch["text"]), config
            )
            item_ids = batch["item_id"].take(item_indices)
            yield pa.record_batch(
                {
                    "item_id": item_ids,
                    "characters": extended_passages.to_binary(),
                    "own": passages.lengths,
                }
            )

    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    return items.mapInArrow(
        split_items, "item_id bigint, characters binary, own bigint"
    )


def _match_passages(passages: Broadcast, config: Matching) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packed = Ragged.from_bytes(passages.value["characters"])
        item_ids = single_chunk(passages.value["item_id"])
        extended_passages = Ragged(packed.values.view(np.uint32), packed.bounds // 4)
        starts = extended_passages.bounds[:-1]
        lengths = passages.value["own"].to_numpy()
        index = PassageIndex(
            extract_spans(extended_passages.values, starts, starts + lengths),
            config,
            extended_passages,
        )
        for texts in batches:
            for _, text_slice in iter_text_slices(texts):
                hits = index.search(text_slice)
                spans = hits.select(["start", "end", "edits"])
                matches = spans.add_column(
                    0, "item_id", item_ids.take(hits["passage"])
                ).to_struct_array()
                yield Ragged(
                    matches,
                    np.searchsorted(hits["text"], np.arange(len(text_slice) + 1)),
                ).to_lists()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return search.asNondeterministic()(text_or_empty("row.text"))
