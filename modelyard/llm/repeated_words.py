"""Remove repeated word sequences, found by doubling the window length with Apriori-style pruning.

A window can repeat only if both of its halves do. The first level counts all short windows, and
each later level doubles the length and counts only windows whose halves both repeat.
The search stops when no candidates remain or the target length is reached: every word in a longer
repeat is already covered by a repeated window of that length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from modelyard.llm.arrays import (
    Ragged,
    covered_spans,
    extract_spans,
    uncovered_mask,
    span_lists,
    hash_windows,
)
from modelyard.llm.blocks import (
    BLOCK_BYTES,
    EXACT_WIDTH,
    FILTER_WIDTH,
    Blocks,
    CountLookup,
    RepeatedKeys,
    partition_into_blocks,
    find_repeated_keys,
    map_blocks,
)
from modelyard.llm.texts import (
    BYTES_PER_WORD,
    select_id_and_text,
    iter_text_slices,
    split_words,
)
from modelyard.runtime.scratch import Scratch

_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    spans array<struct<start: bigint, end: bigint>>, kept_text string"""


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    shortest_level: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and not normalized. All occurrences are removed, and repeats within
    a document count, even if they overlap. Windows are compared by 64-bit fingerprints.

    Returns, per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word
    offsets (zero-based, end-exclusive) and ``kept_text``, the remaining words joined by single spaces.
    Null text is treated as empty. IDs are only passed through, so they may be null, and duplicate rows
    count as repeats. Texts are not truncated; empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    blocks = partition_into_blocks(
        select_id_and_text(docs), Scratch(docs.sparkSession), block_bytes
    )
    repeated = _find_repeated_windows(blocks, level_lengths(window, shortest_level))
    return map_blocks(
        blocks.table.drop("row"),
        repeated,
        partial(_deduplicate_block, window),
        _RESULT_SCHEMA,
    )


def level_lengths(window: int, min_length: int) -> list[int]:
    """Return the window length per level, doubling up to ``window``. Halves of an odd length overlap by one word."""
    half = (window + 1) // 2
    return (
        [*level_lengths(half, min_length), window]
        if min_length <= half < window
        else [window]
    )


def _find_repeated_windows(blocks: Blocks, lengths: list[int]) -> RepeatedKeys:
    """Find repeated windows of the final length. Each level's table is deleted once the next is stored."""
    spark = blocks.table.sparkSession
    repeated = None
    scratch = Scratch(spark)
    num_candidates = blocks.text_bytes // BYTES_PER_WORD
    for half, length in zip([None, *lengths], lengths):
        width = EXACT_WIDTH if length == lengths[-1] else FILTER_WIDTH
        with scratch:
            scratch = Scratch(spark)
            extract_keys = partial(_candidate_windows, length, half)
            repeated = find_repeated_keys(
                blocks, extract_keys, scratch, num_candidates, width, repeated
            )
        num_candidates = repeated.table.agg(F.sum(size("counts"))).first()[0]
        if not num_candidates:
            break
    return repeated


def _candidate_windows(
    length: int, half: int | None, texts: pa.Array, count_of: CountLookup
) -> np.ndarray:
    word_keys = split_words(texts).keys
    if half is None:
        return hash_windows(word_keys.values, length)[word_keys.fits(length)]
    half_hashes = hash_windows(word_keys.values, half)
    is_repeated = count_of(half_hashes) > 1
    return hash_windows(half_hashes, length, half)[
        word_keys.fits(length) & is_repeated & np.roll(is_repeated, half - length)
    ]


def _deduplicate_block(
    window: int, documents: pa.Table, count_of: CountLookup
) -> pa.Table:
    results = pa.concat_tables(
        _deduplicate_texts(window, texts, count_of)
        for _, texts in iter_text_slices(documents["text"])
    )
    return results.add_column(0, "doc_id", documents["doc_id"])


def _deduplicate_texts(window: int, texts: pa.Array, count_of: CountLookup) -> pa.Table:
    words = split_words(texts)
    is_repeated = words.keys.fits(window) & (
        count_of(hash_windows(words.keys.values, window)) > 1
    )
    spans = covered_spans(np.flatnonzero(is_repeated), window, words.keys)
    keep_mask = uncovered_mask(len(words.starts), *spans)
    kept_words = (
        extract_spans(words.data, words.starts[keep_mask], words.ends[keep_mask])
        .to_binary()
        .view(pa.string())
    )
    kept_words_by_doc = Ragged(kept_words, words.keys.where(keep_mask).bounds)
    return pa.table(
        {
            "n_words": words.keys.lengths,
            "n_removed": words.keys.lengths - kept_words_by_doc.lengths,
            "spans": span_lists(*spans, words.keys),
            "kept_text": pc.binary_join(kept_words_by_doc.to_lists(), " "),
        }
    )
