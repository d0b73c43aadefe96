"""Distributed training of many deep decision trees on a table of any size.

Rows with the same label and the same bin for every feature are indistinguishable to a tree, so they are aggregated
into *cells*. Each tree's row-level bootstrap sample is represented as the number of draws per cell.

Large nodes are split level by level, using class histograms that Spark aggregates over all blocks of cells. Once
a node is small enough for one task, its cells are shuffled to that task, which grows the whole subtree locally.
The number of passes therefore depends on the table size rather than the node count, which can be in the millions.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from modelyard.functions.columns import as_column
from modelyard.functions.decision_trees import LEAF, BinnedSamples, Nodes, Splitter
from modelyard.operators.ordering import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from modelyard.runtime.scratch import Scratch, materialize_as_files

CELLS_PER_BLOCK = 2**16
CELLS_PER_SUBTREE = 2**17
CELLS_PER_TASK = 2**21

TREES_SCHEMA = """tree int, classes int, feature array<int>, threshold array<double>, lo array<int>, hi array<int>,
    shares array<double>"""
_NODES_SCHEMA = "tree int, node array<bigint>, feature array<bigint>, last_bin array<bigint>, weights array<double>"
_LEVEL_SCHEMA = f"{_NODES_SCHEMA}, large_children array<bigint>"
_HISTOGRAMS_SCHEMA = "tree int, node bigint, keys array<bigint>, cells array<bigint>, weights array<double>"
_CELLS_SCHEMA = "tree int, node bigint, bins binary, label binary, weight array<bigint>"


class TreeSpec(NamedTuple):
    """Specification of one tree. The ``splitter`` seed and the tree ``number`` determine all its random choices."""

    splitter: Splitter
    number: int


class _GrowthState(NamedTuple):
    """Training state: the row count of each block and the nodes finalized so far for each tree.

    With fewer blocks than cores, each block is replicated ``copies`` times and the trees are divided among replicas.
    """

    seedlings: Sequence[TreeSpec]
    block_rows: np.ndarray
    copies: int
    decided: list[Nodes]

    def open_nodes(self, block: pa.Table) -> Iterator[tuple[int, int, BinnedSamples]]:
        """Yield each tree and pending node, with the block's bootstrap-sampled cells that are routed to that node."""
        block = block.sort_by([(name, "ascending") for name in block.column_names])
        block_id, replica_id = divmod(block["part"][0].as_py(), self.copies)
        labels = block["label"].to_numpy()
        row_counts = block["count"].to_numpy()
        total_rows = self.block_rows.sum()
        splitter = self.seedlings[0].splitter
        bins = np.column_stack(
            [block[f"bin{feature}"] for feature in range(splitter.width)]
        ).astype(_packed_type(splitter))
        for tree in range(replica_id, len(self.decided), self.copies):
            seed = self.seedlings[tree].splitter.seed, self.seedlings[tree].number
            draws_per_block = np.random.default_rng([*seed, 1]).multinomial(
                total_rows, self.block_rows / total_rows
            )
            rng = np.random.default_rng([*seed, 2, block_id])
            weights = rng.multinomial(
                draws_per_block[block_id], row_counts / row_counts.sum()
            )
            for node, idx in self.decided[tree].route(
                bins, np.flatnonzero(weights > 0)
            ):
                yield tree, node, BinnedSamples(
                    np.full(len(idx), node),
                    bins.take(idx, axis=0),
                    labels[idx],
                    weights[idx],
                )


def split_candidates(
    rows: DataFrame, features: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Return each feature's candidate thresholds between its distinct values.

    Features with more than ``max_bins`` distinct values are split at exact quantiles instead.
    """
    feature_array = array(*[as_column(name).cast("double") for name in features])
    value_counts = materialize_as_files(
        rows.select(posexplode(feature_array).alias("feature", "value"))
        .groupBy("feature", "value")
        .count()
    )
    totals = value_counts.groupBy("feature").agg(
        F.count("*").alias("distinct"), F.sum("count").alias("total")
    )
    ranked = with_running_aggregates(
        value_counts,
        ["feature"],
        ["value"],
        rank=running_sum(lit(1)),
        below=running_sum("count"),
        previous=running_max("value"),
    )
    bin_id = expr(
        f"IF(`distinct` <= {max_bins}, rank, (2 * below + count) * {max_bins} DIV (2 * total))"
    )
    by_bin = ranked.join(broadcast(totals), "feature").groupBy("feature", bin_id)
    bin_starts = (
        by_bin.agg(F.min(struct("value", "previous")).alias("first"))
        .select("feature", "first.*")
        .dropna()
    )
    thresholds = [[] for _ in features]
    for feature, value, previous in sorted(bin_starts.collect()):
        midpoint = previous / 2 + value / 2
        thresholds[feature].append(
            midpoint if previous <= midpoint < value else previous
        )
    return list(map(np.array, thresholds))


def grow_trees(
    rows: DataFrame,
    features: Sequence[str],
    thresholds: Sequence[np.ndarray],
    tree_specs: Sequence[TreeSpec],
) -> DataFrame:
    """Grow each tree on a bootstrap sample the size of ``rows`` and return a materialized ``TREES_SCHEMA`` table.

    All tree specs must have the same number of features, bins and classes.
    """
    spark = rows.sparkSession
    splitter = tree_specs[0].splitter
    num_trees = len(tree_specs)
    num_cores = spark.sparkContext.defaultParallelism
    with Scratch(spark) as scratch:
        cells = scratch.store(_count_cells(rows, features, thresholds))
        num_cells = cells.count()
        block_rows = np.zeros(math.ceil(num_cells / CELLS_PER_BLOCK), np.int64)
        cells = cells.withColumn(
            "block", pmod(xxhash64(*cells.columns), lit(len(block_rows)))
        )
        for block_id, count in cells.groupBy("block").sum("count").collect():
            block_rows[block_id] = count
        replicas = min(
            max(num_cores // len(block_rows), 1),
            math.ceil(num_cells * num_trees / CELLS_PER_SUBTREE),
            num_trees,
        )
        replicated = cells.withColumn(
            "part",
            expr(
                f"explode(sequence(block * {replicas}, (block + 1) * {replicas} - 1))"
            ),
        )
        replicated = replicated.withColumn("part", col("part").cast("int"))
        blocks = replicated.repartitionById(replicas * len(block_rows), "part").groupBy(
            "part"
        )

        upper_nodes, levels = spark.createDataFrame([], _NODES_SCHEMA).limit(0), []
        growth = _GrowthState(
            tree_specs,
            block_rows,
            replicas,
            [Nodes(*np.empty((4, 0), np.int64))] * num_trees,
        )
        large_nodes = {
            (tree, 1) for tree in range(num_trees) if num_cells > CELLS_PER_SUBTREE
        }
        while large_nodes:
            by_node = blocks.applyInArrow(
                _tally_block(growth, large_nodes), _HISTOGRAMS_SCHEMA
            ).groupBy("tree", "node")
            levels.append(
                by_node.applyInArrow(
                    _make_node_splitter(tree_specs, CELLS_PER_SUBTREE), _LEVEL_SCHEMA
                ).toArrow()
            )
            parents = levels[-1].select(["tree", "large_children"]).to_pylist()
            large_nodes = {
                (parent["tree"], child)
                for parent in parents
                for child in parent["large_children"]
            }
            nodes = pa.concat_tables(levels).drop_columns("large_children")
            finalized = [
                _merge_nodes(nodes.filter(nodes["tree"].to_numpy() == tree), splitter)
                for tree in range(num_trees)
            ]
            upper_nodes, growth = spark.createDataFrame(
                nodes, _NODES_SCHEMA
            ), growth._replace(decided=finalized)

        num_tasks = max(
            math.ceil(num_cells * num_trees / CELLS_PER_TASK),
            num_cores * min(len(block_rows), 4),
        )
        routed = blocks.applyInArrow(
            _make_block_router(growth), _CELLS_SCHEMA
        ).repartition(num_tasks, "tree", "node")
        subtrees = routed.groupBy("tree", "node").applyInArrow(
            lambda group: _grow_subtree(tree_specs, group), _NODES_SCHEMA
        )
        by_tree = (
            upper_nodes.union(subtrees)
            .repartition(min(num_trees, 2 * num_cores), "tree")
            .groupBy("tree")
        )
        return materialize_as_files(
            by_tree.applyInArrow(
                lambda group: _assemble_tree(splitter, thresholds, group), TREES_SCHEMA
            )
        )


def _count_cells(
    rows: DataFrame, features: Sequence[str], thresholds: Sequence[np.ndarray]
) -> DataFrame:
    columns = [*(f"bin{feature}" for feature in range(len(features))), "label"]

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [
                np.searchsorted(edges, values.to_numpy())
                for edges, values in zip(thresholds, batch.columns)
            ]
            yield pa.record_batch([*bins, batch.columns[-1]], columns)

    samples = rows.select(
        *[as_column(name).cast("double") for name in features],
        col("label").cast("bigint"),
    )
    return (
        samples.mapInArrow(
            bin_features, ", ".join(f"{name} bigint" for name in columns)
        )
        .groupBy(columns)
        .count()
    )


def _tally_block(growth: _GrowthState, large: set[tuple[int, int]]) -> Callable:
    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, cells in growth.open_nodes(pa.Table.from_batches(batches)):
            if (tree, node) in large:
                splitter, tree_number = growth.seedlings[tree]
                keys, key_indices = splitter.locate(
                    tree_number, np.array([node]), np.zeros_like(cells.node), cells.bins
                )
                weights = splitter.tally(
                    len(keys), key_indices, cells.label, cells.weight
                ).T
                yield _row(
                    tree,
                    node=node,
                    keys=keys,
                    cells=np.bincount(key_indices.ravel()),
                    weights=weights,
                )

    return build_histograms


def _make_node_splitter(
    tree_specs: Sequence[TreeSpec], max_subtree_cells: int
) -> Callable:
    def split_node(histograms: pa.Table) -> pa.Table:
        tree = histograms["tree"][0].as_py()
        node = histograms["node"][0].as_py()
        splitter = tree_specs[tree].splitter
        keys, key_indices = np.unique(
            _flatten_to_numpy(histograms["keys"]), return_inverse=True
        )
        weights = np.zeros((len(keys), splitter.classes))
        cell_counts = np.bincount(key_indices, _flatten_to_numpy(histograms["cells"]))
        np.add.at(
            weights,
            key_indices,
            _flatten_to_numpy(histograms["weights"]).reshape(-1, splitter.classes),
        )
        best_split, _ = splitter.choose(np.array([node]), keys, weights.T)
        feature, bins = np.divmod(keys, splitter.bins)
        child_sizes = np.bincount(
            bins > best_split.last_bin, cell_counts * (feature == best_split.feature)
        )
        return pa.table(
            _row(
                tree,
                **best_split._asdict(),
                large_children=2 * node
                + np.flatnonzero(child_sizes > max_subtree_cells),
            )
        )

    return split_node


def _make_block_router(growth: _GrowthState) -> Callable:
    def route_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, cells in growth.open_nodes(pa.Table.from_batches(batches)):
            bins = cells.bins.tobytes()
            labels = cells.label.astype(cells.bins.dtype).tobytes()
            yield _row(tree, node=node, bins=bins, label=labels, weight=cells.weight)

    return route_cells


def _grow_subtree(tree_specs: Sequence[TreeSpec], cell_chunks: pa.Table) -> pa.Table:
    tree = cell_chunks["tree"][0].as_py()
    node = cell_chunks["node"][0].as_py()
    splitter, tree_number = tree_specs[tree]
    dtype = _packed_type(splitter)
    bins, labels = (
        np.frombuffer(b"".join(cell_chunks[name].to_pylist()), dtype)
        for name in ("bins", "label")
    )
    weights = _flatten_to_numpy(cell_chunks["weight"]).astype(float)
    cells = BinnedSamples(
        np.full(len(labels), node), bins.reshape(-1, splitter.width), labels, weights
    )
    return pa.table(_row(tree, **splitter.grow(tree_number, cells)._asdict()))


def _assemble_tree(
    splitter: Splitter, thresholds: Sequence[np.ndarray], node_chunks: pa.Table
) -> pa.Table:
    nodes = _merge_nodes(node_chunks, splitter).pruned()
    is_leaf = nodes.feature == LEAF
    threshold = np.zeros(len(nodes.node))
    for feature, edges in enumerate(thresholds):
        threshold[nodes.feature == feature] = edges[
            nodes.last_bin[nodes.feature == feature]
        ]
    lo = np.searchsorted(nodes.node, 2 * nodes.node).astype(np.int32)
    weights = nodes.weights[is_leaf]
    class_probs, lo[is_leaf] = np.unique(
        weights / weights.sum(axis=1, keepdims=True), axis=0, return_inverse=True
    )
    node_arrays = {
        "feature": nodes.feature.astype(np.int32),
        "threshold": threshold,
        "lo": lo,
        "hi": lo + 1,
    }
    return pa.table(
        _row(
            node_chunks["tree"][0].as_py(),
            classes=np.int32(splitter.classes),
            **node_arrays,
            shares=class_probs,
        )
    )


def _merge_nodes(node_chunks: pa.Table, splitter: Splitter) -> Nodes:
    node, feature, last_bin, weights = (
        _flatten_to_numpy(node_chunks[name]) for name in Nodes._fields
    )
    order = np.argsort(node)
    return Nodes(
        node[order],
        feature[order],
        last_bin[order],
        weights.reshape(-1, splitter.classes)[order],
    )


def _packed_type(splitter: Splitter) -> np.dtype:
    return np.min_scalar_type(max(splitter.bins, splitter.classes))


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()


def _row(tree: int, **values: object) -> pa.RecordBatch:
    """Build a single-row record batch for a tree, flattening NumPy arrays into list columns."""
    columns = {
        name: [value.ravel() if isinstance(value, np.ndarray) else value]
        for name, value in values.items()
    }
    return pa.record_batch({"tree": pa.array([tree], pa.int32()), **columns})
