"""Exact maximum inner product search, using branch and bound over blocks of dimensions.

Queries and candidates are cogrouped into tiles of bounded size. Each tile stores its candidates in a
columnar layout, one row per dimension, and accumulates dot products one block of dimensions at a time.
By the Cauchy-Schwarz inequality, the remaining dimensions add at most the product of the two residual
norms. Pairs whose upper bound cannot beat the query's current top k are pruned, and the rest are compacted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    monotonically_increasing_id,
    transform,
    when,
)

from modelyard.llm.arrays import Ragged, ranges
from modelyard.llm.blocks import choose_partition_count, assign_partition
from modelyard.operators.ordering import top_n_per_group
from modelyard.runtime.scratch import Scratch

QUERIES_PER_TILE = 2**13
CANDIDATES_PER_TILE = 2**14
QUERIES_PER_STEP = 128
CANDIDATES_PER_STEP = 1024
DIMENSIONS_PER_BLOCK = 16
# Below this fraction of unpruned pairs, scoring a sparse list of pairs is cheaper than a dense matrix product.
SPARSE_DENSITY_THRESHOLD = 0.03
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or too large for 64 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_shape: tuple[int, int] = (QUERIES_PER_TILE, CANDIDATES_PER_TILE),
) -> DataFrame:
    """Return each query's top ``k`` candidates (all if fewer) as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and candidates with
    the query's own id are skipped. Shorter vectors are zero-padded. A row is dropped if its id, vector or
    any component is null, or if its squared norm reaches 2**62, where scores could overflow. Neither
    input is deduplicated. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("At least one result per query is needed.")
    valid_queries = Scratch(queries.sparkSession).store(
        _filter_valid_vectors(queries).withColumn(
            "query", monotonically_increasing_id()
        )
    )
    valid_candidates = _filter_valid_vectors(candidates)
    grid_rows = max(1, math.ceil(valid_queries.count() / tile_shape[0]))
    grid_cols = choose_partition_count(
        valid_candidates, valid_candidates.count(), tile_shape[1]
    )

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partitioned = df.withColumn(
            partition_col,
            assign_partition(num_partitions, "vec_id", "vector").cast("int"),
        )
        return partitioned.selectExpr(
            "*", f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}"
        ).groupBy("line", "column")

    tiles = group_by_tile(
        valid_queries, "line", grid_rows, "column", grid_cols
    ).cogroup(group_by_tile(valid_candidates, "column", grid_cols, "line", grid_rows))
    schema = "query bigint, query_id bigint, vec_id bigint, score bigint"
    tile_results = tiles.applyInArrow(
        lambda left, right: _search_tile(k, left, right), schema
    )
    top_k = top_n_per_group(tile_results, ["query"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


class ColumnarVectors:
    """Vectors stored with one row per dimension, along with their residual norms after each block of dimensions."""

    def __init__(self, components: np.ndarray):
        self.blocks = np.split(
            components,
            range(DIMENSIONS_PER_BLOCK, len(components), DIMENSIONS_PER_BLOCK),
        )
        squared_norms = [
            np.square(block, dtype=float).sum(axis=0) for block in self.blocks
        ]
        self.lengths, *self.remaining = np.sqrt(
            np.cumsum([0 * squared_norms[0], *squared_norms[::-1]], axis=0)[::-1]
        )


def find_top_k_candidates(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and row indices of each query's top ``k`` candidates. Ties go to the earlier row."""
    query_vecs, candidate_vecs = _to_columnar(
        Ragged.from_lists(queries["vector"]), Ragged.from_lists(candidates["vector"])
    )
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    top_scores = np.full((len(queries), k), _NO_SCORE)
    top_rows = np.zeros((len(queries), k), np.int64)
    for start in range(0, len(queries), QUERIES_PER_STEP):
        query_slice = slice(start, start + QUERIES_PER_STEP)
        offset = 0
        while offset < len(candidates):
            # Start with small candidate slices to establish a pruning threshold early.
            candidate_slice = slice(
                offset, offset + min(max(2 * offset, 2 * k), CANDIDATES_PER_STEP)
            )
            query_idx, row_idx, scores = _find_pairs_above_threshold(
                query_vecs,
                query_slice,
                candidate_vecs,
                candidate_slice,
                top_scores[query_slice, -1],
            )
            not_self = (
                query_ids[query_slice][query_idx]
                != candidate_ids[candidate_slice][row_idx]
            )
            _merge_top_k(
                top_scores[query_slice],
                top_rows[query_slice],
                query_idx[not_self],
                offset + row_idx[not_self],
                scores[not_self],
            )
            offset = candidate_slice.stop
    return top_scores, top_rows


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return vectors.where(
        "vec_id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) < pow(2, 62)"
    )


def _search_tile(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    top_scores, top_rows = find_top_k_candidates(queries, candidates, k)
    query_idx, rank = np.nonzero(top_scores > _NO_SCORE)
    results = (
        queries.select(["query", "vec_id"])
        .rename_columns(["query", "query_id"])
        .take(query_idx)
    )
    results = results.append_column(
        "vec_id", candidates["vec_id"].take(top_rows[query_idx, rank])
    )
    return results.append_column("score", pa.array(top_scores[query_idx, rank]))


def _to_columnar(*vector_sets: Ragged) -> list[ColumnarVectors]:
    """Convert both vector sets to a columnar layout, highest-energy dimensions first, in the fastest exact dtype."""
    num_dimensions = max(vectors.lengths.max(initial=1) for vectors in vector_sets)
    matrices = [
        np.zeros((num_dimensions, vectors.rows), np.int64) for vectors in vector_sets
    ]
    for matrix, vectors in zip(matrices, vector_sets):
        matrix[
            ranges(np.zeros(vectors.rows, np.int64), vectors.lengths), vectors.owners()
        ] = vectors.values
    squares = [np.square(matrix, dtype=float) for matrix in matrices]
    dimension_order = np.argsort(-squares[0].sum(axis=1) * squares[1].sum(axis=1))
    max_squared_norm = max(square.sum(axis=0).max(initial=0) for square in squares)
    exact_dtype = (
        np.float32
        if max_squared_norm < 2**23
        else np.float64 if max_squared_norm < 2**52 else np.int64
    )
    return [
        ColumnarVectors(matrix[dimension_order].astype(exact_dtype))
        for matrix in matrices
    ]


def _find_pairs_above_threshold(
    queries: ColumnarVectors,
    query_slice: slice,
    candidates: ColumnarVectors,
    candidate_slice: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slice-relative indices and scores of the query-candidate pairs that score above ``thresholds``."""
    # Scores are integers, so a qualifying pair's bound is at least 1 above the threshold; the slack absorbs rounding error.
    cutoffs = (
        thresholds
        + 0.5
        - 1e-9
        * queries.lengths[query_slice]
        * candidates.lengths[candidate_slice].max()
    )
    blocks = zip(
        queries.blocks, candidates.blocks, queries.remaining, candidates.remaining
    )
    scores = 0
    for query_block, candidate_block, query_residual, candidate_residual in blocks:
        scores = (
            scores + query_block[:, query_slice].T @ candidate_block[:, candidate_slice]
        )
        is_active = (
            scores
            + np.outer(query_residual[query_slice], candidate_residual[candidate_slice])
            > cutoffs[:, None]
        )
        if np.count_nonzero(is_active) < SPARSE_DENSITY_THRESHOLD * is_active.size:
            break
    query_idx, row_idx = np.nonzero(is_active)
    scores = scores[query_idx, row_idx]
    for query_block, candidate_block, query_residual, candidate_residual in blocks:
        scores += np.einsum(
            "dp,dp->p",
            query_block[:, query_slice][:, query_idx],
            candidate_block[:, candidate_slice][:, row_idx],
        )
        is_active = (
            scores
            + query_residual[query_slice][query_idx]
            * candidate_residual[candidate_slice][row_idx]
            > cutoffs[query_idx]
        )
        query_idx = query_idx[is_active]
        row_idx = row_idx[is_active]
        scores = scores[is_active]
    return query_idx, row_idx, scores.astype(np.int64)


def _merge_top_k(
    top_scores: np.ndarray,
    top_rows: np.ndarray,
    query_idx: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new results, which must be sorted by query and row, into each query's top-k list in place."""
    counts = np.bincount(query_idx, minlength=len(top_scores))
    k = top_scores.shape[1]
    pad_width = ((0, 0), (0, counts.max()))
    insert_idx = ranges(np.full_like(counts, k), counts)
    all_scores = np.pad(top_scores, pad_width, constant_values=_NO_SCORE)
    all_rows = np.pad(top_rows, pad_width)
    all_scores[query_idx, insert_idx], all_rows[query_idx, insert_idx] = (
        new_scores,
        new_rows,
    )
    top_idx = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
    top_scores[:], top_rows[:] = np.take_along_axis(
        all_scores, top_idx, 1
    ), np.take_along_axis(all_rows, top_idx, 1)
