import hashlib
import math
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import repeated_bytes
from modelyard.llm.queries import suffix_array_dedup
from modelyard.llm.repeated_bytes import remove_repeated_bytes, strip_repeated_bytes
from modelyard.llm.suffix_arrays import lcp_array, suffix_array
from tests.llm.corpus import documents, sort_rows, generate_text, read_table_rows
from tests.support import data_dir

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 40, b"\0" * 70]), min_size=1
).map(b"".join)


def brute_force_deduplicate(rows, min_length):
    encoded = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for rank, data in sorted(encoded):
        for start in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[start : start + min_length], rank)
    for (doc_id, _), (rank, data) in zip(rows, encoded):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen_rank[data[start : start + min_length]] < rank:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, min_length, **options):
    actual = remove_repeated_bytes(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_deduplicate(rows, min_length))


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.sampled_from([None, 10, 50]))
def test_suffix_and_lcp_arrays_match_naive_sort(data, depth):
    array = np.frombuffer(data, np.uint8)
    order = suffix_array(array, depth)
    suffixes = [data[start:][:depth] for start in order]
    assert sorted(order) == list(range(len(data))) and suffixes == sorted(suffixes)
    assert lcp_array(array, order, depth).tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 30)
    long_text = generate_text(2, 30_000)
    rows = [
        (5, f"{passage} {passage}"),
        (9, f"{passage}|{generate_text(3, 9)}|{passage}"),
        (None, passage),
        *[(7, generate_text(4, 20))] * 2,
        *[(8, generate_text(4, 20))] * 2,
        (-3, "x" * 49),
        (10, "x" * 50),
        (11, "x" * 5000),
        (12, "\0" * 60),
        (13, "\0" * 51),
        (14, None),
        (15, ""),
        (16, long_text),
        (17, f"{long_text[:90_000]}#{long_text[90_000:]}"),
    ]
    assert_matches_brute_force(spark, rows, 50, shard_bytes=20_000, block_bytes=200_000)


@pytest.mark.parametrize(("length", "hot_documents"), [(12, 1000), (50, 3)])
def test_matches_substrings_across_many_shards(
    spark, monkeypatch, length, hot_documents
):
    monkeypatch.setattr(repeated_bytes, "HOT_DOCUMENTS", hot_documents)
    rng = random.Random(length)
    phrases = ["a", "b", "é", *(generate_text(seed, 5) for seed in range(6))]
    rows = [(rng.randrange(90), "".join(rng.choices(phrases, k=8))) for _ in range(120)]
    assert_matches_brute_force(spark, rows, length, shard_bytes=600, block_bytes=10_000)


def test_stripping_preserves_columns_and_multibyte_characters(spark):
    passage = generate_text(1, 20)
    docs = documents(
        spark,
        [
            (1, f"é{passage}é"),
            (2, f"ĩ{passage}è"),
            (3, f"{passage} "),
            (4, None),
            (5, ""),
        ],
    )
    stripped_docs = strip_repeated_bytes(docs)
    assert stripped_docs.dtypes == docs.dtypes
    actual = stripped_docs.collect()
    assert {row.doc_id: row.text for row in actual} == {
        1: f"é{passage}é",
        2: "ĩè",
        4: None,
        5: "",
    }
    assert {row[2:] for row in actual} == {docs.first()[2:]}


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 30))]])
def test_handles_tables_without_duplicates(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_deduplicate(
            read_table_rows("sf0.01", "documents", "doc_id", "text"), 50
        )
    ]
    assert sort_rows(
        suffix_array_dedup(spark, data_dir("sf0.01")).collect()
    ) == sort_rows(expected)
