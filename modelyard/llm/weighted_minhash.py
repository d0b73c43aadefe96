"""Weighted MinHash signatures using Ioffe's Improved Consistent Weighted Sampling (ICWS)."""

import numpy as np
import pandas as pd

from modelyard.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    lengths_to_offsets,
    mix64,
    ranges,
)

_RANDOM_TABLE_SIZE = 2**16


class WeightedSampler:
    """ICWS sampler whose collision probability for two sets equals their weighted Jaccard similarity.

    The three random variates required per element and sample are derived from the element's hash,
    with the two Gamma(2, 1) variates read from lookup tables. No vocabulary is required.
    """

    def __init__(self, samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self._steps = rng.gamma(2, size=_RANDOM_TABLE_SIZE).astype(np.float32)
        self._log_scales = np.log(rng.gamma(2, size=_RANDOM_TABLE_SIZE)).astype(
            np.float32
        )
        self._salts = rng.integers(2**64, size=samples, dtype=np.uint64)

    def signatures(self, sets: Ragged, weights: np.ndarray) -> np.ndarray:
        """Return one row of hashed samples per set.

        Sets must be non-empty and contain 64-bit elements with positive weights.
        """
        starts = sets.bounds[:-1]
        lengths = sets.lengths
        log_weights = np.log(weights, dtype=np.float32)
        samples = np.empty((len(self._salts), sets.rows), np.uint64)
        for sample, salt in zip(samples, self._salts):
            hashes = mix64(sets.values ^ salt)
            draws = hashes.view(np.uint16).reshape(-1, 4)
            step = self._steps.take(draws[:, 0])
            shift = draws[:, 1] * np.float32(1 / _RANDOM_TABLE_SIZE)
            level = np.floor(log_weights / step + shift)
            cost = self._log_scales.take(draws[:, 2]) - step * (level - shift + 1)
            min_indices = np.flatnonzero(
                cost == np.repeat(np.minimum.reduceat(cost, starts), lengths)
            )
            selected = min_indices[np.searchsorted(min_indices, starts)]
            sample[:] = (
                hashes[selected]
                + level[selected].astype(np.int64).view(np.uint64) * GOLDEN_RATIO_64
            )
        return mix64(samples.T)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band of each signature. Samples are salted, so keys differ across bands."""
    return signatures.reshape(len(signatures), num_bands, -1).sum(
        axis=2, dtype=np.uint64
    )


class WeightedSets:
    """Non-empty sets indexed for exact comparison. An element's weight is its count times its ``idf`` (default 1)."""

    def __init__(self, sets: Ragged, counts: np.ndarray, idf: np.ndarray | float = 1.0):
        codes, uniques = pd.factorize(sets.values)
        self._sets = Ragged(codes, sets.bounds)
        self._counts = Ragged(counts.astype(float), sets.bounds)
        self._idf = np.empty(len(uniques))
        self._idf[codes] = idf

    def shared_and_private(
        self, distinct_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's total counts of shared and unshared elements.

        An element is shared if it occurs in more than one of the sets at ``distinct_indices``.
        """
        doc_freq = np.bincount(
            self._sets.take(distinct_indices).values, minlength=len(self._idf)
        )
        shared_counts = self._counts.values * (doc_freq[self._sets.values] > 1)
        starts = self._sets.bounds[:-1]
        return np.add.reduceat(shared_counts, starts), np.add.reduceat(
            self._counts.values - shared_counts, starts
        )

    def similarities(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity (intersection over union) of the query set to each candidate.

        Outside the intersection, the IDF is capped at the mean IDF of the intersection.
        """
        query_counts = np.zeros(len(self._idf))
        query_counts[self._sets.row(query_index)] = self._counts.row(query_index)
        lengths = self._sets.lengths[candidates]
        indices = ranges(self._sets.bounds[candidates], lengths)
        starts = lengths_to_offsets(lengths)[:-1]
        elements = self._sets.values[indices]
        counts = self._counts.values[indices]
        overlap = np.minimum(query_counts[elements], counts)
        idf = self._idf[elements]
        overlap_weights = np.add.reduceat(overlap * idf, starts)
        overlap_sizes = np.add.reduceat(overlap, starts)
        idf_caps = np.divide(
            overlap_weights,
            overlap_sizes,
            out=np.ones(len(candidates)),
            where=overlap_sizes > 0,
        )
        remainder = np.add.reduceat(
            (counts - 2 * overlap) * np.minimum(idf, np.repeat(idf_caps, lengths)),
            starts,
        )
        return overlap_weights / (
            overlap_weights + self._limited_totals(query_index, idf_caps) + remainder
        )

    def _limited_totals(self, set_index: int, idf_caps: np.ndarray) -> np.ndarray:
        """Return the total weight of one set under each IDF cap."""
        idf = self._idf[self._sets.row(set_index)]
        order = np.argsort(idf)
        idf = idf[order]
        counts = self._counts.row(set_index)[order]
        cutoffs = np.searchsorted(idf, idf_caps)
        cum_weights = np.append(0, np.cumsum(counts * idf))
        cum_counts = np.append(0, np.cumsum(counts))
        return cum_weights[cutoffs] + idf_caps * (cum_counts[-1] - cum_counts[cutoffs])
