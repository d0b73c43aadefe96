"""Approximate substring search within an edit distance limit, using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of ``m`` characters that matches with ``k`` edits shares at least
``m - q + 1 - k * q`` q-grams with the match, and they lie on ``k + 1`` adjacent diagonals.
Diagonal bands overlap by at least ``k``, so one band contains all of these hits and the filter
has no false negatives. Only bands that reach this lower bound are aligned.

An item's sliding windows overlap, so they reuse the hits of the passage they start in. If a band
has enough hits for a window, the lemma is applied again to each window, with shorter q-grams.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from modelyard.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    extract_spans,
    chunk_by_size,
    ranges,
    run_bounds,
    run_start_mask,
)
from modelyard.llm.texts import whitespace_mask, lower_case_code_points

HITS_PER_STEP, BANDS_PER_STEP = 2**19, 1024
# Outside the Unicode range, so it never matches a character.
_SENTINEL_CODE_POINT = 0x110000
# A hit key packs the passage index in the high bits and the diagonal, offset to be positive, in the low bits.
_DIAGONAL_BITS, _DIAGONAL_SHIFT = 36, 2**24
# An alignment cell packs the edit count in the high bits and its path's starting diagonal in the low bits.
_EDIT_COST = 2**12
_MULTIPLIER = np.uint32(0x9E3779B1)


class Matching(NamedTuple):
    """Parameters that define a match for a benchmark item.

    An item is split into equal passages of at least ``passage_chars`` and less than twice that. It
    matches wherever one of them does, with at most ``error_rate`` edits per character. If the whole item
    matches at that rate, so does one of its passages. Any sliding window of ``passage_chars`` also
    counts at the same rate, so an excerpt of that length is detected at any offset.
    A short passage's edit limit is lowered so that at least one q-gram stays intact. Items shorter than
    ``min_chars`` are skipped because contamination cannot be distinguished from a chance match.
    """

    error_rate: float = 0.1
    q: int = 8
    passage_chars: int = 100
    min_chars: int = 20


def fold(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Lowercase texts and collapse whitespace, returning the code points and their original offsets."""
    code_points = lower_case_code_points(texts)
    is_space = whitespace_mask(code_points.values)
    keep_mask = ~(is_space & np.roll(is_space, 1))
    keep_mask[code_points.bounds[:-1][code_points.lengths > 0]] = True
    normalized = Ragged(
        np.where(is_space, np.uint32(ord(" ")), code_points.values), code_points.bounds
    ).where(keep_mask)
    return normalized, np.flatnonzero(keep_mask) - np.repeat(
        code_points.bounds[:-1], normalized.lengths
    )


def split_into_passages(
    items: pa.Array, config: Matching
) -> tuple[np.ndarray, Ragged, Ragged]:
    """Return each passage's item index, its normalized text, and that text extended to the end of its last window."""
    normalized, _ = fold(items)
    counts = np.maximum(normalized.lengths // config.passage_chars, 1) * (
        normalized.lengths >= config.min_chars
    )
    item_idx = np.repeat(np.arange(normalized.rows), counts)
    passage_idx = ranges(np.zeros_like(counts), counts)
    starts, ends = (
        normalized.bounds[item_idx]
        + normalized.lengths[item_idx] * i // counts[item_idx]
        for i in (passage_idx, passage_idx + 1)
    )
    window_ends = np.minimum(
        ends + config.passage_chars - 1, normalized.bounds[item_idx + 1]
    )
    return (
        item_idx,
        extract_spans(normalized.values, starts, ends),
        extract_spans(normalized.values, starts, window_ends),
    )


class PassageIndex:
    """Inverted index of hashed passage q-grams. Hash collisions can only add candidate bands to align.

    If ``extended_passages`` is given, all of their sliding windows are searched for as well.
    """

    def __init__(
        self,
        passages: Ragged,
        config: Matching,
        extended_passages: Ragged | None = None,
    ):
        self._q = config.q
        self._window = config.passage_chars
        self._error_rate = config.error_rate
        self._lengths = passages.lengths
        self._passages = passages = extended_passages or passages
        self._has_windows = (passages.lengths > self._window) & (
            extended_passages is not None
        )
        passage_bound = self._bound(self._lengths, self._q)
        window_bound = self._bound(self._window, self._q)
        self._least_hits = np.where(
            self._has_windows, np.minimum(passage_bound, window_bound), passage_bound
        )
        # A band spans two adjacent diagonal bins; an alignment may drift past either side by its edit limit.
        self._slack = int(self._budget(self._lengths).max(initial=1))
        self._bin_bits = (self._slack - 1).bit_length()
        self._width = 2 * 2**self._bin_bits + 2 * self._slack

        self._slot_bits = len(passages.values).bit_length() + 3
        positions = np.flatnonzero(passages.fits(self._q))
        slots = self._slots(passages.values)[positions]
        passage_ids = passages.owners_of(positions)
        entries = (
            (passage_ids << _DIAGONAL_BITS)
            + _DIAGONAL_SHIFT
            - (positions - passages.bounds[passage_ids])
        )
        self._entries = entries[np.argsort(slots)]
        self._slot_bounds = lengths_to_offsets(
            np.bincount(slots, minlength=2**self._slot_bits)
        ).astype(np.int32)

    def search(self, texts: pa.Array) -> pa.RecordBatch:
        """Return ``start``, ``end`` and ``edits`` of the best match per (``text``, ``passage``) index pair.

        If the full passage does not match, fall back to the best match of a window that starts in it.
        """
        normalized, source_offsets = fold(texts)
        # Pad between texts so that no band spans two of them.
        padding = self._width + int(self._passages.lengths.max(initial=0))
        text_starts = normalized.bounds[:-1] + padding * np.arange(
            1, normalized.rows + 1
        )
        positions = ranges(text_starts, normalized.lengths)
        padded = np.full(
            len(positions) + padding * (normalized.rows + 2),
            _SENTINEL_CODE_POINT,
            np.uint32,
        )
        padded[positions] = normalized.values

        def encode_pairs(passage_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
            return passage_ids * normalized.rows + normalized.owners_of(
                np.searchsorted(positions, starts)
            )

        passage_ids, diagonals = np.divmod(
            self._bands_meeting_the_bound(normalized, positions), 2**_DIAGONAL_BITS
        )
        band_starts = diagonals - _DIAGONAL_SHIFT - self._slack
        bands = np.stack(
            [
                passage_ids,
                band_starts,
                np.zeros_like(passage_ids),
                self._lengths[passage_ids],
            ]
        )
        matches = [
            np.concatenate(
                [self._align(padded, batch) for batch in _batch_bands(bands)], axis=1
            )
        ]
        unmatched = self._has_windows[passage_ids] & ~np.isin(
            encode_pairs(passage_ids, band_starts), encode_pairs(*matches[0][:2])
        )
        for batch in _batch_bands(bands[:2, unmatched]):
            windows = self._windows_meeting_the_bound(padded, *batch)
            matches += [
                self._align(padded, window_batch)
                for window_batch in _batch_bands(windows)
            ]
        passage_idx, start, end, edits = np.concatenate(matches, axis=1)
        start = np.searchsorted(positions, start)
        last = np.searchsorted(positions, end) - 1
        text_idx = normalized.owners_of(start)
        order = np.lexsort((last, start, edits, passage_idx, text_idx))
        best = order[run_start_mask(text_idx[order], passage_idx[order])]
        columns = {
            "text": text_idx,
            "passage": passage_idx,
            "start": source_offsets[start],
            "end": source_offsets[last] + 1,
            "edits": edits,
        }
        return pa.record_batch(columns).take(best)

    def _budget(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(lengths * self._error_rate + 1e-9).astype(np.int64),
            lengths // self._q - 1,
        )

    def _bound(self, lengths: np.ndarray | int, q: int) -> np.ndarray:
        return lengths - q + 1 - q * self._budget(lengths)

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(characters), np.uint32)
        for offset in range(min(self._q, len(characters))):
            hashes[: len(characters) - offset] += characters[offset:]
            hashes *= _MULTIPLIER
        return (hashes >> (32 - self._slot_bits)).astype(np.int64)

    def _bands_meeting_the_bound(
        self, normalized: Ragged, positions: np.ndarray
    ) -> np.ndarray:
        """Return the hit key (passage index and first diagonal) of each band with enough q-gram hits."""
        slots = self._slots(normalized.values)
        entry_starts = self._slot_bounds.take(slots)
        counts = self._slot_bounds[1:].take(slots) - entry_starts
        matched_idx = np.flatnonzero((counts > 0) & normalized.fits(self._q))
        entry_starts = entry_starts[matched_idx]
        counts = counts[matched_idx]
        positions = positions[matched_idx]
        band_length = self._width + self._passages.lengths.max(initial=0)
        candidates = [np.empty(0, np.int64)]
        for chunk in chunk_by_size(counts, HITS_PER_STEP):
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + band_length),
            )
            hits = self._entries.take(
                ranges(entry_starts[chunk], counts[chunk])
            ) + np.repeat(positions[chunk], counts[chunk])
            hits = np.sort(hits >> self._bin_bits)
            bounds = run_bounds(hits)
            bins = hits[bounds[:-1]]
            bin_counts = np.diff(bounds)
            band_counts = bin_counts + np.roll(bin_counts, -1) * (
                np.roll(bins, -1) == bins + 1
            )
            candidates.append(
                bins[
                    band_counts
                    >= self._least_hits.take(bins >> (_DIAGONAL_BITS - self._bin_bits))
                ]
            )
        return np.unique(np.concatenate(candidates)) << self._bin_bits

    def _windows_meeting_the_bound(
        self, text: np.ndarray, passage_ids: np.ndarray, band_starts: np.ndarray
    ) -> np.ndarray:
        """Return a band for each window with enough half-length q-gram hits within its passage's band."""
        if not len(passage_ids):
            return np.empty((4, 0), np.int64)
        lengths = self._passages.lengths[passage_ids]
        q = (self._q + 1) // 2
        positions = np.arange(lengths.max())[:, None]
        passage_chars = self._passages.values.take(
            self._passages.bounds[passage_ids] + positions, mode="clip"
        )
        text_chars = text[
            band_starts + np.arange(len(positions) + self._width)[:, None]
        ]
        hit_mask = np.zeros((len(positions) - q + 1, len(passage_ids)), bool)
        for diagonal in range(self._width):
            is_equal = passage_chars == text_chars[diagonal : diagonal + len(positions)]
            hit_mask |= reduce(
                np.logical_and, (is_equal[i : i + len(hit_mask)] for i in range(q))
            )
        prefix_sums = np.pad(hit_mask.cumsum(axis=0, dtype=np.int16), ((1, 0), (0, 0)))
        num_qgrams = self._window - q + 1
        meets_bound = prefix_sums[num_qgrams:] - prefix_sums[
            :-num_qgrams
        ] >= self._bound(self._window, q)
        offsets, band_idx = np.nonzero(
            meets_bound & (positions[: len(meets_bound)] + self._window <= lengths)
        )
        return np.stack(
            [
                passage_ids[band_idx],
                band_starts[band_idx] + offsets,
                offsets,
                np.full_like(offsets, self._window),
            ]
        )

    def _align(self, text: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Compute edit distance in all bands at once, one passage character per step, pruning those over the edit limit.

        Each column of ``bands`` holds a passage index, a start in ``text``, and the offset and length of the part to align.
        """
        passage_ids, band_starts, offsets, lengths = bands
        pattern_starts = self._passages.bounds[passage_ids] + offsets
        max_edits = self._budget(lengths)
        windows = sliding_window_view(text, self._width)
        diagonals = np.arange(self._width, dtype=np.int32)[:, None]
        cells = np.repeat(diagonals, len(passage_ids), axis=1)
        matches, step = [np.empty((4, 0), np.int64)], 0
        while len(passage_ids):
            passage_chars = self._passages.values[pattern_starts + step]
            next_cells = cells + (
                windows[band_starts + step].T != passage_chars
            ) * np.int32(_EDIT_COST)
            np.minimum(next_cells[:-1], cells[1:] + _EDIT_COST, out=next_cells[:-1])
            for shift in (2**power for power in range(self._slack.bit_length())):
                np.minimum(
                    next_cells[shift:],
                    next_cells[:-shift] + shift * _EDIT_COST,
                    out=next_cells[shift:],
                )
            cells, step = next_cells, step + 1
            edits, start_diagonals = np.divmod(cells.min(axis=0), _EDIT_COST)
            within_limit = edits <= max_edits
            is_complete = lengths == step
            if (within_limit & is_complete).any():
                ends = band_starts + step + cells.argmin(axis=0)
                matches.append(
                    np.stack([passage_ids, band_starts + start_diagonals, ends, edits])[
                        :, within_limit & is_complete
                    ]
                )
            if not (active := within_limit & ~is_complete).all():
                passage_ids = passage_ids[active]
                band_starts = band_starts[active]
                cells = cells.compress(active, axis=1)
                pattern_starts = pattern_starts[active]
                lengths = lengths[active]
                max_edits = max_edits[active]
        return np.concatenate(matches, axis=1)


def _batch_bands(bands: np.ndarray) -> list[np.ndarray]:
    return np.split(
        bands, range(BANDS_PER_STEP, bands.shape[1], BANDS_PER_STEP), axis=1
    )
