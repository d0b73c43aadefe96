"""Convert text columns to flat arrays of words or characters, one slice of rows at a time."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from modelyard.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_offsets,
    mix64,
    sliding_uint64,
    chunk_by_size,
    ranges,
    single_chunk,
)
from modelyard.validation import require_columns

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 2**18
# Per-row overhead added to the text size, so that slices and blocks of empty texts are bounded too.
ROW_BYTES = 128
# Estimate used only to size partitions before word-level processing.
BYTES_PER_WORD = 6
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words split on ASCII whitespace: their byte offsets in ``data`` and their hashes, grouped by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: Ragged


def text_or_empty(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that operators expect, plus any ``extra_columns``."""
    require_columns(docs, ["doc_id", "text"])
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_columns
    )


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive (row slice, texts) pairs of about ``target_bytes`` each, without splitting any text."""
    for rows in chunk_by_size(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, target_bytes
    ):
        yield rows, single_chunk(texts[rows])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows, _ in iter_text_slices(batch["text"], target_bytes)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF, producing one value per text."""

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    # Mark the expensive UDF nondeterministic so the optimizer neither duplicates it nor pushes it below a repartition.
    return apply_to_slices.asNondeterministic()(text_or_empty(column))


def split_words(texts: pa.Array) -> Words:
    data, bounds = Ragged.from_bytes(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(
        data,
        starts,
        ends,
        Ragged(_hash_words(data, starts, ends), np.searchsorted(starts, bounds)),
    )


def lower_case_code_points(texts: pa.Array) -> Ragged:
    """Return the lowercased code points of each text, one per input code point."""
    lowered = pc.utf8_lower(texts)
    joined = Ragged.from_bytes(lowered).values.tobytes().decode()
    return Ragged(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        lengths_to_offsets(pc.utf8_length(lowered).to_numpy()),
    )


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Add a leading and trailing space to each text so that words cannot span adjacent texts."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    return pc.binary_join_element_wise(space, texts, space, separator)


def letter_mask(code_points: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(_alphabet_for(code_points)).take(code_points)


def whitespace_mask(code_points: np.ndarray) -> np.ndarray:
    return np.strings.isspace(_alphabet_for(code_points)).take(code_points)


def extract_letters(texts: pa.Array) -> Ragged:
    """Return each text's lowercased runs of letters, with a single 0 before, between and after them."""
    code_points, bounds = lower_case_code_points(pad_with_spaces(texts))
    is_letter = letter_mask(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[bounds[:-1]] = True
    return Ragged(code_points * is_letter, bounds).where(keep_mask)


def _alphabet_for(code_points: np.ndarray) -> np.ndarray:
    return np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the hashes of each word's eight-byte chunks, salting each chunk with its distance from the word's end."""
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    remaining = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = sliding_uint64(data)[chunk_starts] & _LOW_BYTE_MASKS.take(
        remaining, mode="clip"
    )
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )
