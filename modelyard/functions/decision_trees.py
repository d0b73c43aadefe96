"""NumPy routines for decision trees: class histograms, split selection and prediction.

During training, the root is node 1 and the children of node ``n`` are ``2n`` and ``2n + 1``. A node's candidate
features depend only on its id and the tree, so any task can build any subtree.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

LEAF = -1
# Factorize keys with a dense lookup table as long as it needs at most this many entries per input key.
TABLE_ENTRIES_PER_KEY = 64


class BinnedSamples(NamedTuple):
    """Weighted samples with binned features, each with its label and current node."""

    node: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray


class Nodes(NamedTuple):
    """Nodes sorted by id, with their per-class ``weights``. Bins up to and including ``last_bin`` go left."""

    node: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray
    weights: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["Nodes"]) -> "Nodes":
        nodes = cls(*map(np.concatenate, zip(*parts)))
        order = np.argsort(nodes.node, kind="stable")
        return cls(*(column.take(order, axis=0) for column in nodes))

    def route(
        self, bins: np.ndarray, row_idx: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route rows ``row_idx`` of ``bins`` from the root, yielding each unbuilt node reached and its row indices."""
        splits = dict(zip(self.node.tolist(), zip(self.feature, self.last_bin)))
        stack = [(1, row_idx)]
        while stack:
            node, row_idx = stack.pop()
            if len(row_idx) and node not in splits:
                yield node, row_idx
            elif len(row_idx) and splits[node][0] != LEAF:
                feature, last_bin = splits[node]
                goes_right = bins[:, feature][row_idx] > last_bin
                stack += [
                    (2 * node, row_idx.compress(~goes_right)),
                    (2 * node + 1, row_idx.compress(goes_right)),
                ]

    def pruned(self) -> "Nodes":
        """Collapse each subtree whose leaves all predict the same class into one leaf. Votes are unaffected."""
        feature = self.feature.copy()
        keep_mask = np.ones(len(self.node), bool)
        label = self.weights.argmax(axis=1)
        internal = np.flatnonzero(feature != LEAF)
        left = np.searchsorted(self.node, 2 * self.node[internal])
        while (
            prunable := (feature[left] == LEAF)
            & (feature[left + 1] == LEAF)
            & (label[left] == label[left + 1])
        ).any():
            feature[internal[prunable]] = LEAF
            keep_mask[left[prunable]] = keep_mask[left[prunable] + 1] = False
            internal = internal[~prunable]
            left = left[~prunable]
        return Nodes(*(column[keep_mask] for column in self._replace(feature=feature)))


class Splitter(NamedTuple):
    """Finds splits over ``width`` features of up to ``bins`` bins, sampling ``tried`` candidate features per node."""

    width: int
    bins: int
    classes: int
    tried: int
    criterion: str
    max_depth: int
    min_samples_leaf: int
    seed: int

    def locate(
        self, tree: int, nodes: np.ndarray, node_idx: np.ndarray, bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (node index, feature, bin) histogram keys and each sample's key index per candidate feature."""
        salts = np.random.default_rng([self.seed, tree]).integers(
            2**63, size=self.width
        )
        hashes = pd.util.hash_array((nodes[:, None] ^ salts).ravel()).reshape(
            -1, self.width
        )
        keys = np.empty((self.tried, len(node_idx)), np.int64)
        row_offsets = np.arange(0, bins.size, self.width)
        for row, feature in zip(keys, hashes.argsort(axis=1).T):
            key_offsets = (np.arange(len(nodes)) * self.width + feature) * self.bins
            np.add(
                key_offsets.take(node_idx),
                bins.ravel().take(feature.take(node_idx) + row_offsets),
                out=row,
            )
        return _factorize(keys, len(nodes) * self.width * self.bins)

    def tally(
        self, size: int, key_idx: np.ndarray, label: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Build a weighted histogram per class over ``size`` keys, using the key indices from ``locate``."""
        class_offsets = label.astype(np.intp) * size
        return sum(
            np.bincount(class_offsets + row, weight, self.classes * size)
            for row in key_idx
        ).reshape(-1, size)

    def choose(
        self, nodes: np.ndarray, keys: np.ndarray, weights: np.ndarray
    ) -> tuple[Nodes, np.ndarray]:
        """Return the split with the largest impurity decrease for each node, and its left child's class weights.

        A node without such a split is a leaf.
        """
        segment_ids = keys // self.bins
        segment_bounds = np.flatnonzero(
            np.diff(segment_ids, prepend=-1, append=-1) != 0
        )
        totals = np.add.reduceat(weights, segment_bounds[:-1], axis=1)
        increments = weights.copy()
        increments[:, segment_bounds[1:-1]] -= totals[:, :-1]
        left = increments.cumsum(axis=1)
        right = np.repeat(totals, np.diff(segment_bounds), axis=1) - left
        bounds = segment_bounds[:: self.tried]
        candidates = self._contenders(left, right, bounds)
        left = left.take(candidates, axis=1)
        right = right.take(candidates, axis=1)
        bounds = np.searchsorted(candidates, bounds)
        parent = left + right
        gain = (
            self._impurity(parent) - self._impurity(left) - self._impurity(right)
        ) / parent.sum(axis=0)
        gain[
            np.minimum(left.sum(axis=0), right.sum(axis=0)) < self.min_samples_leaf
        ] = 0
        best = np.flatnonzero(gain == _segment_max(gain, bounds))
        best = best[np.searchsorted(best, bounds[:-1])]
        should_split = (gain[best] > 1e-14) & (nodes < 2**self.max_depth)
        split_idx = candidates[best]
        feature = np.where(should_split, segment_ids[split_idx] % self.width, LEAF)
        # Place the threshold halfway between the non-empty bins on either side.
        last_bin = (
            (keys[split_idx] + keys.take(split_idx + 1, mode="clip") - 1)
            // 2
            % self.bins
        )
        return (
            Nodes(nodes, feature, last_bin * should_split, parent[:, best].T),
            left[:, best].T,
        )

    def grow(self, tree: int, cells: BinnedSamples) -> Nodes:
        """Build a node's full subtree from all the samples that reach it."""
        levels = []
        nodes = cells.node[:1]
        node_idx = np.zeros(len(cells.node), np.intp)
        _, bins, label, weight = cells
        while len(nodes):
            keys, key_idx = self.locate(tree, nodes, node_idx, bins)
            level, left_weights = self.choose(
                nodes, keys, self.tally(len(keys), key_idx, label, weight)
            )
            children = (2 * nodes[:, None] + [0, 1]).ravel()
            child_exists = (level.feature != LEAF).repeat(2)
            weights = np.hstack([left_weights, level.weights - left_weights]).reshape(
                -1, self.classes
            )
            # A child that is pure or at the maximum depth is always a leaf, so it needs no histogram.
            splittable = (
                child_exists
                & (np.count_nonzero(weights, axis=1) > 1)
                & (children < 2**self.max_depth)
            )
            leaf_idx = np.flatnonzero(child_exists & ~splittable)
            levels += [
                level,
                Nodes(
                    children[leaf_idx],
                    np.full_like(leaf_idx, LEAF),
                    np.zeros_like(leaf_idx),
                    weights[leaf_idx],
                ),
            ]
            values = bins.ravel().take(
                level.feature.take(node_idx) + np.arange(0, bins.size, self.width)
            )
            child_idx = 2 * node_idx + (values > level.last_bin.take(node_idx))
            active = np.flatnonzero(splittable.take(child_idx))
            if len(active) < len(child_idx):
                child_idx, bins, label, weight = (
                    column.take(active, axis=0)
                    for column in (child_idx, bins, label, weight)
                )
            nodes = children[splittable]
            node_idx = (splittable.cumsum() - 1).take(child_idx)
        return Nodes.joined(levels).pruned()

    def _contenders(
        self, left: np.ndarray, right: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return candidate indices for each node's best split. Gini impurity falls as squared class weights rise."""
        if self.criterion != "gini":
            return np.arange(left.shape[1])
        sizes = left.sum(axis=0), right.sum(axis=0)
        purity = sum(
            np.einsum("ij,ij->j", side, side) / np.maximum(size, 1)
            for side, size in zip((left, right), sizes)
        )
        purity *= np.minimum(*sizes) >= self.min_samples_leaf
        return np.flatnonzero(purity >= _segment_max(purity, bounds) * (1 - 1e-9))

    def _impurity(self, weights: np.ndarray) -> np.ndarray:
        """Return the impurity of each column of class weights, scaled by the column's total weight."""
        probs = weights / np.maximum(weights.sum(axis=0), 1)
        losses = (
            1 - probs
            if self.criterion == "gini"
            else -np.log2(np.where(probs > 0, probs, 1))
        )
        return (weights * losses).sum(axis=0)


class Tree(NamedTuple):
    """A fitted tree, stored root first. A sample goes to ``lo`` if its ``feature`` <= ``threshold``, else to ``hi``.

    For a leaf, ``lo`` indexes the row of ``shares`` that holds its class probabilities.
    """

    feature: np.ndarray
    threshold: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Tree":
        tree = cls(*(row[name].values.to_numpy() for name in cls._fields))
        return tree._replace(shares=tree.shares.reshape(-1, row["classes"].as_py()))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the class probabilities of the leaf that each sample reaches."""
        nodes = np.zeros(len(samples), np.intp)
        values = samples.ravel()
        active = np.flatnonzero(self.feature[nodes] != LEAF)
        while len(active):
            node_idx = nodes[active]
            goes_left = (
                values[active * samples.shape[1] + self.feature[node_idx]]
                <= self.threshold[node_idx]
            )
            nodes[active] = node_idx = np.where(
                goes_left, self.lo[node_idx], self.hi[node_idx]
            ).astype(np.intp)
            active = active[self.feature[node_idx] != LEAF]
        return self.shares.take(self.lo[nodes], axis=0)

    def predict(self, sample: Sequence[float]) -> int:
        return int(self.probabilities(np.array([list(sample)], float)).argmax())


def _factorize(keys: np.ndarray, key_space_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and their inverse indices. All keys must be less than ``key_space_size``."""
    if key_space_size > TABLE_ENTRIES_PER_KEY * keys.size:
        return np.unique(keys, return_inverse=True)
    present = np.zeros(key_space_size, bool)
    lookup = np.empty(key_space_size, np.int32)
    present[keys.ravel()] = True
    unique_keys = np.flatnonzero(present)
    lookup[unique_keys] = np.arange(len(unique_keys))
    return unique_keys, lookup.take(keys)


def _segment_max(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return, for each value, the maximum of its segment. Segments are delimited by ``bounds``."""
    return np.repeat(np.maximum.reduceat(values, bounds[:-1]), np.diff(bounds))
