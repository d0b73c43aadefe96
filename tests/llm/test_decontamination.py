import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import qgram_search
from modelyard.llm.decontamination import drop_contaminated, find_benchmark_passages
from modelyard.llm.qgram_search import Matching, PassageIndex, split_into_passages
from modelyard.llm.queries import benchmark_decontamination
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import data_dir


def make_benchmark_df(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "item_id bigint, text string").coalesce(1)
    )


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, by full dynamic programming."""
    characters = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    distances = np.zeros(len(text) + 1, int)
    for prefix_length, passage_char in enumerate(passage, start=1):
        distances = np.append(
            prefix_length,
            np.minimum(
                distances[:-1] + (characters != passage_char), distances[1:] + 1
            ),
        )
        distances = np.minimum.accumulate(distances - positions) + positions
    return distances.min()


def corrupt_text(text, rng, num_edits):
    """Apply up to ``num_edits`` random character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "b"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("hits_per_step", [300, 2**19])
def test_search_finds_all_matches_within_max_edit_distance(monkeypatch, hits_per_step):
    monkeypatch.setattr(qgram_search, "HITS_PER_STEP", hits_per_step)
    rng = random.Random(hits_per_step)

    def generate_noise(length_limit):
        return "".join(rng.choices("abc", k=rng.randrange(length_limit)))

    items = [*(f"{'c' * 20}{generate_noise(170)}" for _ in range(6)), "a" * 100]
    texts = [
        generate_noise(99)
        + corrupt_text(item, rng, rng.randrange(30))
        + generate_noise(2)
        for item in items * 15
    ]
    texts += [item[:50] + "x" * (len(item) // 10) + item[50:] for item in items] + [
        items[0][:30],
        items[0][30:],
        "",
    ]
    matches = PassageIndex(
        split_into_passages(pa.array(items), Matching())[1], Matching()
    ).search(pa.array(texts))
    expected = [
        (text_idx, passage_idx, edits)
        for text_idx in range(len(texts))
        for passage_idx, item in enumerate(items)
        if (edits := min_substring_edit_distance(item, texts[text_idx]))
        <= min(len(item) // 10, len(item) // 8 - 1)
    ]
    assert [
        (row["text"], row["passage"], row["edits"]) for row in matches.to_pylist()
    ] == expected
    for row in matches.to_pylist():
        assert (
            min_substring_edit_distance(
                items[row["passage"]], texts[row["text"]][row["start"] : row["end"]]
            )
            == row["edits"]
        )


def test_finds_excerpt_at_any_offset(spark):
    items = {
        size: generate_text(size, 200).replace(" ", "_")[:size]
        for size in (101, 199, 300, 555)
    }
    excerpts = [
        (size, item[start : start + 100])
        for size, item in items.items()
        for start in range(size - 99)
    ]
    excerpts += [(199, items[199][15:185]), (300, items[300][20:180])]
    docs = documents(
        spark,
        [(doc_id, f"<<<{excerpt}>>>") for doc_id, (_, excerpt) in enumerate(excerpts)],
    )
    matches_by_doc = dict(
        find_benchmark_passages(
            docs, make_benchmark_df(spark, list(items.items()))
        ).collect()
    )
    assert sum(map(bool, matches_by_doc.values())) == len(excerpts)
    for doc_id, (size, excerpt) in enumerate(excerpts):
        if (size, 3, 103, 0) not in matches_by_doc[doc_id]:
            # In this case the excerpt must approximately match a whole passage, which is reported instead.
            bounds = [size * i // (size // 100) for i in range(size // 100 + 1)]
            edits = min(
                min_substring_edit_distance(items[size][start:end], excerpt)
                for start, end in pairwise(bounds)
            )
            assert (size, edits) in {
                (match.item_id, match.edits) for match in matches_by_doc[doc_id]
            }


@pytest.mark.parametrize("matching", [Matching(), Matching(0.2, 3, 30)])
def test_search_finds_all_windows_within_max_edit_distance(monkeypatch, matching):
    monkeypatch.setattr(qgram_search, "HITS_PER_STEP", 300)
    rng = random.Random(1)
    size = matching.passage_chars
    error_rate = matching.error_rate
    item = "".join(rng.choices("abc", k=size * 5 // 2))
    starts = [rng.randrange(len(item) - size) for _ in range(24)]
    texts = [
        corrupt_text(item[start : start + size * 6 // 5], rng, rng.randrange(30))
        for start in starts
    ]
    texts += [
        item,
        item[7 : 7 + size - int(size * error_rate)],
        item[7 : 6 + size - int(size * error_rate)],
        "",
    ]
    _, passages, continuation_flags = split_into_passages(pa.array([item]), matching)
    expected = []
    for text_idx, text in enumerate(texts):
        for passage_idx, (passage_start, passage_end) in enumerate(
            pairwise(passages.bounds)
        ):
            windows = [
                item[start : start + size]
                for start in range(
                    passage_start, min(passage_end, len(item) - size + 1)
                )
            ]
            for patterns in ([item[passage_start:passage_end]], windows):
                if (
                    edits := min(
                        min_substring_edit_distance(pattern, text)
                        for pattern in patterns
                    )
                ) <= int(len(patterns[0]) * error_rate):
                    expected.append((text_idx, passage_idx, edits))
                    break
    matches = PassageIndex(passages, matching, continuation_flags).search(
        pa.array(texts)
    )
    assert [
        (row["text"], row["passage"], row["edits"]) for row in matches.to_pylist()
    ] == expected


@pytest.mark.parametrize("broadcast_chars", [10**6, 2500])
def test_handles_edge_case_rows(spark, broadcast_chars):
    short_text = generate_text(1, 15)
    long_text = generate_text(2, 1000)
    filler = generate_text(3, 60_000)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, f" {short_text}\n"),
            (1, f" {short_text}\n"),
            (None, long_text),
            (2, None),
            (3, ""),
            (4, "yes"),
        ],
    )
    uppercase_text = short_text.upper().replace(" ", " \n")
    rows = [
        (1, f"é\t\t{uppercase_text}!"),
        *[(None, short_text)] * 2,
        (2, f"{filler} {short_text} {short_text}"),
        (3, long_text[1000:1220]),
    ]
    rows += [(4, None), (5, ""), (6, "yes"), (7, short_text[:50])]
    actual = find_benchmark_passages(
        documents(spark, rows), benchmark_df, broadcast_chars=broadcast_chars
    ).collect()
    matches_by_doc = {row.doc_id: list(map(tuple, row.matches)) for row in actual}
    assert len(actual) == len(rows) and {
        match[0] for match in matches_by_doc.pop(3)
    } == {None}
    assert matches_by_doc == {
        1: [(1, 3, 3 + len(uppercase_text), 0)],
        None: [(1, 0, len(short_text), 0)],
        2: [(1, len(filler) + 1, len(filler) + 1 + len(short_text), 0)],
        **dict.fromkeys(range(4, 8), []),
    }


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    docs = documents(
        spark, [(1, generate_text(1, 40)), (2, generate_text(2, 40)), (3, None)]
    )
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, generate_text(1, 20))])
    )
    assert clean_docs.dtypes == docs.dtypes and sort_rows(
        clean_docs.collect()
    ) == sort_rows(docs.collect()[1:])


def test_handles_empty_tables(spark):
    assert (
        find_benchmark_passages(
            documents(spark, []), make_benchmark_df(spark, [(1, generate_text(1, 20))])
        ).collect()
        == []
    )
    assert find_benchmark_passages(
        documents(spark, [(1, generate_text(1, 20))]), make_benchmark_df(spark, [])
    ).collect() == [(1, [])]


def test_query_flags_exactly_the_contaminated_documents(spark):
    items = [text for (text,) in read_table_rows("sf0.01", "benchmark", "text")]
    rows = read_table_rows("sf0.01", "documents", "doc_id", "text")
    actual = (
        benchmark_decontamination(spark, data_dir("sf0.01"))
        .select("doc_id", "contaminated")
        .collect()
    )
    assert dict(actual) == {
        doc_id: any(item in text for item in items) for doc_id, text in rows
    }
