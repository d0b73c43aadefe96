"""Majority-vote inference for a stored forest, vectorized over rows and trees.

A forest is a list of trees, and a tree is a list of nodes with the root first. A node with a ``label`` is a leaf.
An internal node routes a sample to node ``lo`` if its ``feature`` <= ``threshold``, else to ``hi``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from modelyard.functions.decision_trees import LEAF, Tree
from modelyard.functions.gated_network import as_matrix

# Trees are traversed in batches of roughly this many (row, tree) pairs.
WALKS_PER_STEP = 2**16
# Levels to descend before filtering out finished traversals, since filtering costs more than descending a level.
LEVELS_PER_STEP = 4


class TreeTopology:
    """Child pointers for trees of the given ``sizes``, with nodes indexed globally. A leaf points to itself."""

    def __init__(
        self,
        sizes: np.ndarray,
        is_leaf: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        lo: np.ndarray,
        hi: np.ndarray,
    ):
        self._roots = np.cumsum(sizes) - sizes
        self._inner = ~is_leaf
        self._features = np.where(is_leaf, 0, feature)
        self._thresholds = threshold
        children = np.column_stack([hi, lo])
        children += np.repeat(self._roots, sizes)[:, None]
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        self._children = children.ravel()

    def leaves(self, samples: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf indices of shape (trees, rows), in batches of trees whose nodes fit in the CPU cache."""
        values = samples.T.ravel()
        count = np.intp(len(samples))
        trees_per_batch = max(WALKS_PER_STEP // max(count, 1), 1)
        for roots in np.split(
            self._roots, range(trees_per_batch, len(self._roots), trees_per_batch)
        ):
            rows = np.tile(np.arange(count), len(roots))
            node_idx = np.repeat(roots, count)
            yield self._walk(values, count, rows, node_idx).reshape(len(roots), count)

    def leaves_among(
        self, samples: np.ndarray, first_tree: np.ndarray, trees: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, leaf) index pairs, where row ``i`` traverses ``trees[i]`` trees starting at ``first_tree[i]``."""
        rows = np.repeat(np.arange(len(samples)), trees)
        tree_idx = (
            np.arange(len(rows)) + (first_tree - (np.cumsum(trees) - trees))[rows]
        )
        leaves = self._walk(
            samples.T.ravel(), np.intp(len(samples)), rows, self._roots[tree_idx]
        )
        bounds = np.append(self._roots, len(self._inner))
        if np.any(
            (leaves < bounds[first_tree][rows])
            | (leaves >= bounds[first_tree + trees][rows])
        ):
            raise IndexError("A tree leads to a node outside its forest.")
        return rows, leaves

    def _walk(
        self, values: np.ndarray, count: np.intp, rows: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        """Return the leaf each of ``rows`` reaches from ``node_idx``. ``values`` is column-major with ``count`` rows."""
        leaves = node_idx.copy()
        output_idx = np.arange(len(node_idx))
        while len(active := np.flatnonzero(self._inner.take(node_idx))):
            rows = rows.take(active)
            node_idx = node_idx.take(active)
            output_idx = output_idx.take(active)
            for _ in range(LEVELS_PER_STEP):
                goes_left = values.take(
                    self._features.take(node_idx) * count + rows
                ) <= self._thresholds.take(node_idx)
                node_idx = self._children.take(2 * node_idx + goes_left).astype(np.intp)
            leaves[output_idx] = node_idx
        return leaves


class StoredForest:
    """A non-empty forest with the nodes of all its trees stored as flat arrays."""

    def __init__(self, forest: pa.ListScalar):
        sizes = forest.values.value_lengths().to_numpy()
        nodes = forest.values.flatten()
        fields = {
            name: nodes.field(name).fill_null(0).to_numpy() for name in nodes.type.names
        }
        is_leaf = nodes.field("label").is_valid().to_numpy(zero_copy_only=False)
        self._paths = TreeTopology(
            sizes,
            is_leaf,
            *(fields[name] for name in ("feature", "threshold", "lo", "hi")),
        )
        self._trees = len(sizes)
        self._labels = np.unique(fields["label"])
        self._classes = np.searchsorted(self._labels, fields["label"]).astype(
            np.min_scalar_type(len(self._labels))
        )

    def vote(self, samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the majority label and its vote share for each sample. Ties go to the smallest label."""
        samples, inverse_idx = deduplicate_consecutive(samples)
        votes = np.zeros((len(samples), len(self._labels)), np.int64)
        for leaves in self._paths.leaves(samples):
            flat_idx = self._classes.take(leaves) + np.arange(
                0, votes.size, len(self._labels)
            )
            votes += np.bincount(flat_idx.ravel(), minlength=votes.size).reshape(
                votes.shape
            )
        return (
            self._labels[votes.argmax(axis=1)][inverse_idx],
            (votes.max(axis=1) / self._trees)[inverse_idx],
        )

    def vote_among(
        self, samples: np.ndarray, first_tree: np.ndarray, trees: np.ndarray
    ) -> np.ndarray:
        """Return labels as in ``vote``, where row ``i`` uses only ``trees[i]`` trees starting at ``first_tree[i]``."""
        rows, leaves = self._paths.leaves_among(samples, first_tree, trees)
        flat_idx, votes = np.unique(
            rows * len(self._labels) + self._classes.take(leaves), return_counts=True
        )
        rows, classes = np.divmod(flat_idx, len(self._labels))
        order = np.lexsort((classes, -votes, rows))
        return self._labels[
            classes[order][np.searchsorted(rows, np.arange(len(samples)))]
        ]

    def vote_on(self, features: list[Column]) -> Column:
        """Return a struct column of ``prediction`` and ``vote_share``. The forest is sent once to each task."""

        @arrow_udf("prediction bigint, vote_share double")
        def vote(*columns: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                self.vote(as_matrix(columns)), ["prediction", "vote_share"]
            )

        return vote(*features)


class LeafProbabilities:
    """Fitted trees stored as flat node arrays, with the class probabilities of their leaves."""

    def __init__(self, trees: Sequence[Tree]):
        sizes, prob_row_counts = np.array(
            [(len(tree.feature), len(tree.shares)) for tree in trees]
        ).T
        feature, threshold, lo, hi, self._shares = map(np.concatenate, zip(*trees))
        self._paths = TreeTopology(sizes, feature == LEAF, feature, threshold, lo, hi)
        self._trees = len(trees)
        self._rows = lo + np.repeat(
            np.cumsum(prob_row_counts) - prob_row_counts, sizes
        ).astype(lo.dtype)

    def mean(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's class probabilities, averaged over the trees."""
        samples, inverse_idx = deduplicate_consecutive(samples)
        total = np.zeros((len(samples), self._shares.shape[1]))
        for leaves in self._paths.leaves(samples):
            for rows in self._rows.take(leaves):
                total += self._shares.take(rows, axis=0)
        return (total / self._trees)[inverse_idx]


def predict_by_forest(
    forests: pa.ListArray, forest_idx: np.ndarray, samples: np.ndarray
) -> np.ndarray:
    """Predict each sample's label with the forest selected by ``forest_idx``. All forests must be non-empty."""
    sizes = forests.value_lengths().to_numpy()
    all_trees = forests.flatten()
    combined_forest = StoredForest(
        pa.ListArray.from_arrays([0, len(all_trees)], all_trees)[0]
    )
    first_tree = (np.cumsum(sizes) - sizes)[forest_idx]
    tree_counts = sizes[forest_idx]
    batches = np.split(
        np.arange(len(samples)),
        np.flatnonzero(np.diff(np.cumsum(tree_counts) // WALKS_PER_STEP)) + 1,
    )
    return np.concatenate(
        [
            combined_forest.vote_among(
                samples[rows], first_tree[rows], tree_counts[rows]
            )
            for rows in batches
        ]
    )


def deduplicate_consecutive(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows without consecutive duplicates, and the inverse indices that reconstruct the input."""
    differs = np.ones(len(samples), bool)
    differs[1:] = (samples[1:] != samples[:-1]).any(axis=1)
    return samples[differs], differs.cumsum() - 1
