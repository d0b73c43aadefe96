"""Find candidate regions that may share a substring of a given length with another document.

A window's anchor (minimizer) is the minimum hash of its substrings of ``ANCHOR_BYTES`` bytes. Identical
windows have the same anchor, as do most adjacent windows, so there are ten times fewer anchors to count
than 50-byte windows.
"""

import numpy as np
import pyarrow as pa

from modelyard.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    consecutive_runs,
    extract_spans,
    mix64,
    sliding_uint64,
    ranges,
    run_bounds,
    run_start_mask,
)
from modelyard.llm.blocks import CountLookup
from modelyard.llm.texts import iter_text_slices

ANCHOR_BYTES = 32
REGIONS_SCHEMA = "row bigint, doc_id bigint, start bigint, data binary, holders array<bigint>, likeness bigint"


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a fast hash of the ``length`` bytes at each position. Only the high bits are uniformly distributed."""
    words = sliding_uint64(data)[:-1].copy()
    words *= GOLDEN_RATIO_64
    words ^= words >> 32
    hashes = words * GOLDEN_RATIO_64
    for offset in range(8, length, 8):
        offset = min(offset, length - 8)
        hashes[:-offset] += words[offset:]
        hashes *= GOLDEN_RATIO_64
    return hashes


def find_anchor_spans(
    texts: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, size and key of each span of consecutive windows with the same anchor."""
    anchors = _compute_anchors(texts.values, length)
    window_fits = texts.fits(length)
    bounds = run_bounds(anchors, window_fits)
    is_valid = window_fits[bounds[:-1]]
    starts = bounds[:-1][is_valid]
    return starts, np.diff(bounds)[is_valid], mix64(anchors[starts])


def distinct_anchors(length: int, part: pa.Array, _: CountLookup) -> np.ndarray:
    texts = Ragged.from_bytes(part)
    starts, _, keys = find_anchor_spans(texts, length)
    return Ragged(keys, np.searchsorted(starts, texts.bounds)).tally()[0].values


def regions_of_block(
    length: int, most_strings: int, documents: pa.Table, count_of: CountLookup
) -> pa.Table:
    """Return the regions around shared anchors, with the anchor's document frequency for each span in a region.

    ``likeness`` is the document's minimum shared anchor, which is usually the same for near-duplicates.
    """
    regions = []
    for row_slice, part in iter_text_slices(documents["text"]):
        texts = Ragged.from_bytes(part)
        span_starts, sizes, keys = find_anchor_spans(texts, length)
        doc_counts = count_of(keys)
        shared = np.flatnonzero(doc_counts > 1)
        min_shared_anchors = np.full(texts.rows, np.iinfo(np.int64).max)
        np.minimum.at(
            min_shared_anchors,
            texts.owners_of(span_starts[shared]),
            keys[shared].view(np.int64),
        )
        positions = ranges(span_starts[shared], sizes[shared])
        bounds = consecutive_runs(positions, positions // most_strings)
        starts = positions[bounds[:-1]]
        ends = positions[bounds[1:] - 1] + length
        doc_indices = texts.owners_of(starts)
        span_indices = np.repeat(shared, sizes[shared])
        region_spans = Ragged(span_indices, bounds).where(
            run_start_mask(span_indices, positions // most_strings)
        )
        columns = {
            "row": documents["row"][row_slice].take(doc_indices),
            "doc_id": documents["doc_id"][row_slice]
            .take(doc_indices)
            .fill_null(np.iinfo(np.int64).max),
            "start": starts - texts.bounds[doc_indices],
            "data": extract_spans(texts.values, starts, ends).to_binary(),
            "holders": Ragged(
                doc_counts[region_spans.values], region_spans.bounds
            ).to_lists(),
            "likeness": min_shared_anchors[doc_indices],
        }
        regions.append(pa.table(columns))
    return pa.concat_tables(regions)


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor of the window starting at each position."""
    min_hashes = rolling_hashes(data, min(length, ANCHOR_BYTES))
    buffer = min_hashes.copy()
    num_substrings = length - ANCHOR_BYTES + 1
    covered = 1
    while covered < num_substrings:
        step = min(covered, num_substrings - covered)
        np.minimum(min_hashes[:-step], min_hashes[step:], out=buffer[:-step])
        min_hashes, buffer, covered = buffer, min_hashes, covered + step
    return min_hashes
