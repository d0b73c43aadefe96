"""Build suffix and LCP arrays for a shard of bytes, and merge sorted runs of suffixes."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from modelyard.llm.arrays import Ragged, sliding_uint64, run_bounds, run_start_mask

# Three fields of this width are packed into one 64-bit sort key.
_BITS = 21
MAX_SHARD_BYTES = 2**_BITS - 1
_INITIAL_DEPTH = 5
_RUN_NUMBER = np.dtype(">u4")


def suffix_array(data: np.ndarray, max_depth: int | None = None) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes with the same sorted prefix form a group, ranked by its position in the array. Each pass
    sorts the unsorted groups by the rank of the suffix following that prefix, doubling the prefix
    length. Fully sorted groups are skipped. If ``max_depth`` is set, sorting stops once the suffixes
    are ordered by at least that many bytes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.uint32)
    unsorted_slots = suffixes = np.arange(size)
    keys = (
        sliding_uint64(data)[:size].byteswap() >> (64 - 8 * _INITIAL_DEPTH) << 3
        | _INITIAL_DEPTH
    )
    # Encode the length to distinguish a short suffix from one that continues with zero bytes.
    keys[-_INITIAL_DEPTH:] -= np.arange(_INITIAL_DEPTH, dtype=np.uint64)[
        _INITIAL_DEPTH - min(size, _INITIAL_DEPTH) :
    ]
    sorted_depth = _INITIAL_DEPTH
    while len(unsorted_slots):
        keys <<= _BITS
        keys |= suffixes.view(np.uint64)
        keys.sort()
        order[unsorted_slots] = suffixes = keys.view(np.int64) & MAX_SHARD_BYTES
        if max_depth is not None and sorted_depth >= max_depth:
            break
        keys >>= _BITS
        is_group_start = run_start_mask(keys)
        ranks[suffixes] = new_ranks = (
            np.maximum.accumulate(unsorted_slots.astype(np.uint32) * is_group_start) + 1
        )
        tied_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        unsorted_slots = unsorted_slots.take(tied_idx)
        suffixes = suffixes.take(tied_idx)
        keys = np.left_shift(new_ranks.take(tied_idx), _BITS, dtype=np.uint64)
        keys |= ranks[min(sorted_depth, size) :].take(suffixes, mode="clip")
        sorted_depth *= 2
    return order


def lcp_array(
    data: np.ndarray, order: np.ndarray, max_depth: int | None = None
) -> np.ndarray:
    """Return the common prefix length of each suffix in ``order`` and its predecessor, capped at ``max_depth``.

    Uses Kasai's algorithm, which relies on the LCP dropping by at most one between consecutive text
    positions. The scan is vectorized across chunks of the text and compares eight bytes at a time.
    """
    size, words = len(data), sliding_uint64(data)
    max_depth = size if max_depth is None else max_depth
    steps = max(1, math.isqrt(size) // 16)
    predecessors = np.full(math.ceil(size / steps) * steps, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    predecessors = np.ascontiguousarray(predecessors.reshape(-1, steps).T)
    positions = (
        np.arange(0, size, steps, dtype=np.int32)
        + np.arange(steps, dtype=np.int32)[:, None]
    )
    limits = np.clip(size - np.maximum(positions, predecessors), 0, max_depth)
    # The order is arbitrary beyond ``max_depth``, so there the bound holds only if the predecessor also advances by one.
    continues_match = predecessors == np.roll(predecessors, 1, axis=0) + 1
    lcp = np.empty_like(predecessors)
    match_len = np.zeros(predecessors.shape[1], np.int32)
    for step, (starts, predecessor_starts, limit) in enumerate(
        zip(positions, predecessors, limits)
    ):
        match_len = (match_len - 1) * (
            (match_len > 0) & ((match_len < max_depth) | continues_match[step])
        )
        active = np.flatnonzero(match_len < limit)
        while len(active):
            offsets = match_len[active].astype(np.int64)
            diff_bits = (
                words[starts[active] + offsets]
                ^ words[predecessor_starts[active] + offsets]
            )
            match_len[active] = offsets = offsets + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            active = active[(diff_bits == 0) & (offsets < limit[active])]
        lcp[step] = match_len = np.minimum(match_len, limit)
    return lcp.T.ravel().take(order)


def find_duplicate_suffixes(
    data: np.ndarray, runs: Ragged, length: int, ranks: np.ndarray
) -> np.ndarray:
    """Merge sorted runs and return the suffixes that share their first ``length`` bytes with one of lower rank.

    Each run holds one or more positions in ``data``, in suffix order. Runs are merged pairwise, with
    all pairs processed at once: the suffixes of the right run are binary-searched in the left run,
    and any that are found are represented by their match in later rounds.
    """
    width = _RUN_NUMBER.itemsize + length
    padded = np.concatenate([np.zeros(_RUN_NUMBER.itemsize, np.uint8), data])
    keys = sliding_window_view(padded, width)[runs.values].view(f"S{width}").ravel()
    entries = np.arange(len(keys))
    run_ids = runs.owners()
    matches = []
    while run_ids.any():
        is_right, run_ids = run_ids % 2 == 1, run_ids // 2
        # Prefix each key with its merged run id so that one search handles all pairs independently.
        np.ndarray(len(keys), _RUN_NUMBER, keys, strides=(width,))[:] = run_ids
        left_idx = np.flatnonzero(~is_right)
        right_idx = np.flatnonzero(is_right)
        left_keys = keys.take(left_idx)
        right_keys = keys.take(right_idx)
        insert_idx = np.searchsorted(left_keys, right_keys)
        is_match = left_keys.take(insert_idx, mode="clip") == right_keys
        matches.append(
            (entries[right_idx[is_match]], entries[left_idx[insert_idx[is_match]]])
        )
        merged_idx = np.insert(left_idx, insert_idx[~is_match], right_idx[~is_match])
        keys = keys.take(merged_idx)
        entries = entries[merged_idx]
        run_ids = run_ids[merged_idx]

    representative = np.empty(len(runs.values), np.int64)
    group_bounds = run_bounds(keys)
    representative[entries] = np.repeat(
        entries[group_bounds[:-1]], np.diff(group_bounds)
    )
    for right_entries, left_entries in reversed(matches):
        representative[right_entries] = representative[left_entries]
    min_ranks = ranks.copy()
    np.minimum.at(min_ranks, representative, ranks)
    return runs.values[ranks > min_ranks[representative]]
