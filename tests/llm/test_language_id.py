import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from modelyard.llm.language_id import fit_languages, identify_languages, letter_vectors
from modelyard.llm.queries import language_id
from tests.llm.corpus import documents, sort_rows, read_table_rows
from tests.support import data_dir


def make_labeled_docs(spark, rows):
    docs = documents(spark, enumerate(text for _, text in rows))
    return docs.withColumn(
        "lang", lit([lang for lang, _ in rows]).cast("array<string>")[col("doc_id")]
    )


def compute_trigram_vector(text, dimensions):
    """Compute the reference vector for ``text``, one trigram at a time."""
    code_points = [
        0,
        *(0 if character == " " else ord(character) for character in text),
        0,
    ]
    vector = np.zeros(dimensions)
    for trigram, count in Counter(
        zip(code_points, code_points[1:], code_points[2:])
    ).items():
        first, second, third = 1 - 2.0 * np.unpackbits(
            letter_vectors(np.array(trigram), dimensions), axis=1
        )
        vector += (
            math.ceil(math.sqrt(count))
            * np.roll(first, 16)
            * np.roll(second, 8)
            * third
        )
    return vector


def test_score_is_cosine_similarity_of_bundled_trigram_vectors(spark):
    model = fit_languages(
        make_labeled_docs(spark, [("en", "The thin, the thick!")]), dimensions=256
    )
    prototype = compute_trigram_vector("the thin the thick", 256)
    text_vector = compute_trigram_vector("then think", 256)
    assert model.prototypes.tolist() == [prototype.tolist()]
    cosine = (
        text_vector
        @ prototype
        / np.linalg.norm(text_vector)
        / np.linalg.norm(prototype)
    )
    assert identify_languages(
        documents(spark, [(1, "then... think")]), model
    ).first().score == pytest.approx(cosine)


def test_handles_edge_case_rows(spark):
    train_rows = [
        ("b", "the other thing"),
        ("a", "the other thing"),
        ("el", "άλλο πράγμα"),
        (None, "zzz"),
        ("xx", None),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (None, "THE"),
        *[(4, "πράγμα")] * 2,
        (5, f"{'1 ' * 200_000} άλλο"),
    ]
    model = fit_languages(make_labeled_docs(spark, train_rows))
    predictions = identify_languages(documents(spark, rows), model).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "a"),
        (4, "el"),
        (4, "el"),
        (5, "el"),
    ]
    assert sort_rows(row[:2] for row in predictions) == sort_rows(expected)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_empty_training_set_gives_undetermined_language(spark):
    model = fit_languages(make_labeled_docs(spark, []))
    assert identify_languages(documents(spark, [(1, "text")]), model).collect() == [
        (1, "und", 0.0)
    ]


def test_held_out_accuracy(spark):
    predictions = language_id(spark, data_dir("sf0.01")).collect()
    true_labels = dict(read_table_rows("sf0.01", "documents", "doc_id", "lang"))
    assert len(predictions) == len(true_labels)
    assert all(
        0 <= row.score <= 1
        and row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )
