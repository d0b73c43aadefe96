import zlib
from collections import Counter

import pyarrow as pa
import pytest

from modelyard.llm import toxicity
from modelyard.llm.deobfuscation import fit_deobfuscator
from modelyard.llm.labelled import sample_labelled_docs
from modelyard.llm.quality import fit_quality, score_quality
from modelyard.llm.queries import (
    quality_classifier,
    toxicity_classifier,
    training_labels,
)
from modelyard.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import data_dir

# The insults and their obfuscated variants below are synthetic test data.
INSULTS = ("idiot", "stupid", "moron")
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (None, generate_text(903, 30)),
    *[(904, generate_text(904, 30))] * 2,
    (905, generate_text(905, 60_000)),
]


def labels(spark, column, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, f"doc_id bigint, {column} int").coalesce(1)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)} {INSULTS[doc_id % 3] * (doc_id < 30)}")
        for doc_id in range(200)
    ]
    label_rows = [(doc_id, int(doc_id < 30)) for doc_id in range(200)] + [
        (None, 1),
        (901, None),
        (902, 0),
        (0, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS[:-1]), labels(spark, "toxic", label_rows)
    )


def test_deobfuscator_restores_words_and_preserves_plain_text(spark):
    corpus = documents(
        spark,
        [
            (doc_id, "hello, you stupid idiot: a fool is a loser")
            for doc_id in range(30)
        ],
    )
    cases = {
        "You 1d10t!!": "You idiot!!",
        "he11o $tup!d l0s3r": "hello stupid loser",
        "a f o o l, an i.d.i.o.t!": "a fool, an idiot!",
        "Stuuuupid foooool id*ot": "Stupid fool idiot",
        f"lo{'s' * 200_000}er": "loser",
        "hello stuupid iidiot": "hello stupid idiot",
        "f  o  o  l or l - o - s - e - r or i,d,i,o,t": "fool or loser or idiot",
        "y o u  f o o l": "you  fool",
        "id\u200biot lo\u00adser": "idiot loser",
        **{letter: letter for letter in "loser"},
        **{
            text: text
            for text in ("", "Call 555 1234 or 1 2 3.", "Été | 日本語 | a book!")
        },
    }
    assert fit_deobfuscator(corpus).restore(pa.array(list(cases))).to_pylist() == list(
        cases.values()
    )


def test_detects_obfuscated_insults_at_any_position(spark, toxicity_model):
    benign_text = "some harmless words " * 30_000
    toxic_rows = [(1, "1d10t"), (2, f"{benign_text} m o r o n"), (3, "so STUUUPID!")]
    docs = documents(spark, [*toxic_rows, *EDGE_CASE_ROWS[:-1], (4, benign_text)])
    scores = score_toxicity(docs, toxicity_model).collect()
    assert len(scores) == 9 and sorted(
        row.doc_id for row in scores if row.score >= 0.5
    ) == [1, 2, 3]
    assert dict(scores)[901] == dict(scores)[902] < 0.1
    assert sort_rows(drop_toxic(docs, toxicity_model).collect()) == sort_rows(
        docs.collect()[3:]
    )
    assert score_toxicity(documents(spark, []), toxicity_model).collect() == []


def fit_with_near_duplicates(spark, own_words):
    """Fit a toxicity model where a third of the rows share one long toxic text, each adding ``own_words`` unique words."""
    benign_text = generate_text(1000, 2500)
    rows = [
        (doc_id, f"{generate_text(doc_id, 1000)} {'idiot' * (doc_id < 40)}")
        for doc_id in range(200)
    ]
    rows += [
        (doc_id, f"{benign_text} moron {generate_text(doc_id, own_words)}")
        for doc_id in range(200, 300)
    ]
    label_rows = [(doc_id, int(not 40 <= doc_id < 200)) for doc_id in range(300)]
    return fit_toxicity(documents(spark, rows), labels(spark, "toxic", label_rows))


def test_insult_is_selected_as_cue_despite_many_more_frequent_prefixes(spark):
    assert "idiot " in fit_with_near_duplicates(spark, own_words=1).cues


def test_heavily_duplicated_long_toxic_text_does_not_displace_insult_cues(spark):
    model = fit_with_near_duplicates(spark, own_words=0)
    unseen_docs = documents(
        spark, [(1, f"{generate_text(500, 1000)} idiot"), (2, generate_text(500, 1000))]
    )
    assert [row.doc_id for row in drop_toxic(unseen_docs, model).collect()] == [2]


def test_duplicates_take_majority_label_and_count_once_toward_sample_limit(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 40)} {'idiot' * (doc_id < 10)}")
        for doc_id in range(100)
    ]
    labels_df = labels(
        spark,
        "toxic",
        [(doc_id, int(doc_id < 10 or 100 <= doc_id <= 900)) for doc_id in range(903)],
    )
    duplicates = [
        (doc_id, rows[0 if doc_id < 900 else 50][1]) for doc_id in range(100, 903)
    ]
    baseline, with_duplicates = (
        fit_toxicity(documents(spark, train_rows), labels_df, max_labelled=100)
        for train_rows in (rows, rows + duplicates)
    )
    assert baseline.cues and with_duplicates.cues == baseline.cues
    assert with_duplicates.coefficients == pytest.approx(baseline.coefficients)


def test_cues_are_independent_of_batch_size(spark, monkeypatch):
    insults = {
        doc_id: f"{INSULTS[doc_id % 3]} {INSULTS[doc_id % 2]}s" for doc_id in range(30)
    }
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 40)} {insults.get(doc_id, '')}")
            for doc_id in range(200)
        ],
    )
    labels_df = labels(
        spark, "toxic", [(doc_id, int(doc_id < 30)) for doc_id in range(200)]
    )
    single_batch_cues = fit_toxicity(docs, labels_df).cues
    monkeypatch.setattr(toxicity, "CANDIDATES_PER_BATCH", 2)
    assert len(single_batch_cues) >= 3 and list(
        fit_toxicity(docs, labels_df).cues.items()
    ) == list(single_batch_cues.items())


def test_quality_is_scored_by_nearest_neighbour_vote(spark):
    def generate_low_quality_text(seed):
        return generate_text(seed, 40).upper().replace(" ", "!! ")

    rows = [
        (
            doc_id,
            (
                generate_low_quality_text(doc_id)
                if doc_id < 25
                else generate_text(doc_id, 40)
            ),
        )
        for doc_id in range(100)
    ]
    label_rows = [(doc_id, int(doc_id >= 25)) for doc_id in range(100)] + [
        (None, 0),
        (901, None),
    ]
    model = fit_quality(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, "quality", label_rows)
    )
    scores = score_quality(
        documents(spark, [(1, generate_low_quality_text(500)), *EDGE_CASE_ROWS]), model
    ).collect()
    assert len(scores) == 7 and dict(scores) == {
        1: 0,
        901: 0.75,
        902: 0.75,
        None: 1,
        904: 1,
        905: 1,
    }
    assert score_quality(documents(spark, []), model).collect() == []


def test_quality_vote_includes_all_tied_neighbours(spark):
    docs = documents(spark, [(doc_id, "the same text") for doc_id in range(4)])
    model = fit_quality(
        docs, labels(spark, "quality", [(0, 0), (1, 0), (2, 0), (3, 1)])
    )
    assert [
        row.score for row in score_quality(docs, model, neighbours=1).collect()
    ] == pytest.approx([0.25] * 4)


def test_empty_training_set_gives_constant_scores(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "s0me text")])
    assert score_quality(
        docs, fit_quality(empty_docs, labels(spark, "quality", []))
    ).collect() == [(1, 0.5)]
    assert score_toxicity(
        docs, fit_toxicity(empty_docs, labels(spark, "toxic", []))
    ).collect() == [(1, 0.0)]


def test_sample_is_bounded_and_contains_only_existing_documents(spark):
    docs = documents(spark, [(i // 2, f"text {i}") for i in range(40)])
    sample = sample_labelled_docs(
        docs,
        labels(spark, "toxic", [(doc_id, 1) for doc_id in range(500)]),
        "toxic",
        10,
    )
    assert len({row.doc_id for row in sample.collect()}) == sample.count() == 10


def test_training_labels_exclude_held_out_documents(spark):
    training_ids = {
        row.doc_id for row in training_labels(spark, data_dir("sf0.01")).collect()
    }
    labelled_ids = {
        doc_id for (doc_id,) in read_table_rows("sf0.01", "labels", "doc_id")
    }
    assert training_ids == {
        doc_id for doc_id in labelled_ids if zlib.crc32(str(doc_id).encode()) % 5
    }


@pytest.mark.parametrize(
    ("query", "column"),
    [(quality_classifier, "quality"), (toxicity_classifier, "toxic")],
)
def test_held_out_f1_of_both_classes(spark, query, column):
    predictions = query(spark, data_dir("sf0.1")).collect()
    true_labels = dict(read_table_rows("sf0.1", "labels", "doc_id", column))
    assert len(predictions) == len(read_table_rows("sf0.1", "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1
        and row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in predictions
    )
    # Some texts labelled toxic contain no insult, so no classifier reaches full recall.
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted)
        for row in predictions
        if row.held_out
    )
    for label in (0, 1):
        assert (
            2
            * confusion[label, label]
            / (2 * confusion[label, label] + confusion[0, 1] + confusion[1, 0])
            >= 0.95
        )
