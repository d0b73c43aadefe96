import random

import pytest

from modelyard.llm import queries_sql
from modelyard.llm.queries import exact_top_k
from modelyard.llm.vector_search import quantize, top_inner_products
from tests.llm.corpus import sort_rows, with_colliding_columns
from tests.support import assert_matches_sql, data_dir


def make_vectors_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").coalesce(1)
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("greatest", [1, 10**4, 10**8])
def test_tiled_top_k_is_exact_with_ties_and_invalid_rows(spark, greatest):
    rng = random.Random(greatest)
    rows = [
        (vec_id, [rng.randint(-greatest, greatest) for _ in range(70)])
        for vec_id in range(900)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(900, 1300)]
    rows += [rows[30], (-1, []), (-2, [greatest] * 3), (-3, [0] * 70)]
    queries = [*rows[::10], *rows[-4:]]
    invalid_rows = [
        (None, [1]),
        (2000, None),
        (2001, [greatest, None]),
        (2002, [2**40] * 70),
    ]
    actual_df = top_inner_products(
        make_vectors_df(spark, queries + invalid_rows),
        make_vectors_df(spark, rows + invalid_rows),
        5,
        (50, 8000),
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force_top_k(queries, rows, 5)
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, size):
    rows = [(vec_id, [vec_id, -2]) for vec_id in range(size)]
    actual_df = top_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows), 20
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force_top_k(rows, rows, 20)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(vectors_df, empty_df, 3).collect()
        == top_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    input_df = spark.sql(
        "SELECT array(0.999F, -0.001F, float('NaN'), float('-inf'), NULL, 3e38F) AS x"
    )
    assert input_df.select(quantize("x", 64)).first()[0] == [
        63,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_exact_top_k_matches_reference_sql(spark):
    assert_matches_sql(
        exact_top_k(spark, data_dir("sf0.1")),
        data_dir("sf0.1"),
        queries_sql.EXACT_TOP_K,
    )
