import hashlib
import random
import re
from collections import Counter

import pytest

from modelyard.llm import queries_sql
from modelyard.llm.queries import substring_dedup
from modelyard.llm.repeated_words import level_lengths, remove_repeated_words
from tests.llm.corpus import documents, sort_rows, generate_text, read_table_rows
from tests.support import assert_matches_sql, data_dir


def brute_force_deduplicate(rows, window):
    tokenized_docs = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def assert_matches_brute_force(spark, rows, window, **options):
    actual = (
        remove_repeated_words(documents(spark, rows), window, **options)
        .drop("spans")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force_deduplicate(rows, window))


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(35, 8) == [9, 18, 35]
    assert level_lengths(8, 1) == [1, 2, 4, 8]
    assert level_lengths(3, 8) == [3]


def test_edge_case_documents_match_brute_force(spark):
    passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    long_passage = generate_text(3, 70_000)
    rows = [
        (1, f"{generate_text(4, 5)} {passage} {short_passage} end"),
        (2, passage.replace(" ", "\t\r\n") + "\x0b"),
        (None, f"start {short_passage} {passage.upper()}"),
        (3, passage.replace(" ", " ")),
        *[(4, generate_text(5, 40))] * 2,
        (5, None),
        (6, ""),
        (7, " \n "),
        (8, "again " * 36),
        (9, "once " * 35),
        (10, f"{long_passage} {passage}"),
        (11, "x" * 100_000),
    ]
    assert_matches_brute_force(spark, rows, 35, block_bytes=200_000)


@pytest.mark.parametrize("window", [1, 11])
def test_keeps_windows_whose_halves_only_repeat_separately(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, rows, window, shortest_level=3, block_bytes=4000)


def test_spans_are_maximal_and_stop_at_document_boundaries(spark):
    rows = [(1, "a b c x d e f a b c"), (2, "d e f")]
    actual = remove_repeated_words(documents(spark, rows), 3).collect()
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == {
        1: [(0, 3), (4, 10)],
        2: [(0, 3)],
    }


def test_terminates_when_there_are_no_duplicates(spark):
    assert_matches_brute_force(
        spark, [(doc_id, generate_text(doc_id, 50)) for doc_id in range(3)], 35
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []


def test_substring_dedup_matches_brute_force(spark):
    expected = brute_force_deduplicate(
        read_table_rows("sf0.01", "documents", "doc_id", "text"), 35
    )
    digests = [
        (*fields, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *fields, deduplicated_text in expected
    ]
    assert sort_rows(substring_dedup(spark, data_dir("sf0.01")).collect()) == sort_rows(
        digests
    )


def test_substring_dedup_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(
        substring_dedup(spark, input_dir), input_dir, queries_sql.SUBSTRING_DEDUP
    )
