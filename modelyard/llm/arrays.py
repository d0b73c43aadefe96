"""Vectorized NumPy helpers for ragged arrays and hashing."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        lists = single_chunk(lists)
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from string or binary values. Nulls become empty rows."""
        strings = single_chunk(strings.cast(pa.large_binary())).fill_null(b"")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each row as the raw bytes of its values."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), self.rows, buffers)

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.rows), self.lengths)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``length`` values fits within its row."""
        tail_lengths = np.minimum(self.lengths, length - 1)
        mask = np.ones(len(self.values), bool)
        mask[ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = False
        return mask

    def where(self, mask: np.ndarray) -> "Ragged":
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.bounds))

    def take(self, indices: np.ndarray) -> "Ragged":
        return extract_spans(
            self.values, self.bounds[indices], self.bounds[indices + 1]
        )

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within the row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = run_start_mask(values)
        is_first[self.bounds[:-1][self.lengths > 0]] = True
        return Ragged(values, self.bounds).where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(values)
        )


def single_chunk(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def extract_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return a ragged array with one row for each ``values[start:end]``."""
    return Ragged(
        values[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def consecutive_runs(positions: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which ``positions`` increase by one and all columns are constant."""
    return run_bounds(positions - np.arange(len(positions)), *columns)


def covered_spans(
    starts: np.ndarray, length: int, rows: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows in each row into span starts and ends. ``starts`` must be sorted."""
    is_span_start = run_start_mask(rows.owners_of(starts))
    is_span_start[1:] |= np.diff(starts) > length
    return starts[is_span_start], starts[np.roll(is_span_start, -1)] + length


def uncovered_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside the spans, which must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))


def span_lists(starts: np.ndarray, ends: np.ndarray, rows: Ragged) -> pa.ListArray:
    """Group sorted spans into one list of (start, end) per row, with offsets relative to the start of the row."""
    row_offsets = rows.bounds[rows.owners_of(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, ends - row_offsets], ["start", "end"]
    )
    return Ragged(spans, np.searchsorted(starts, rows.bounds)).to_lists()


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of items. A slice's total size may exceed ``limit``, but by less than its last item."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset from 0 through ``len(data)``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_windows(hashes: np.ndarray, length: int, base_length: int = 1) -> np.ndarray:
    """Hash the window of ``length`` items at each position, given ``hashes`` for windows of ``base_length``.

    Each step combines two windows into one of up to twice the length. Hashes of windows that extend
    past the end of their row are invalid; use ``Ragged.fits`` to select the valid ones.
    """
    if length <= base_length:
        return hashes
    half_length = max((length + 1) // 2, base_length)
    half_hashes = hash_windows(hashes, half_length, base_length)
    combined = half_hashes * GOLDEN_RATIO_64
    combined[: half_length - length] += half_hashes[length - half_length :]
    return mix64(combined)
