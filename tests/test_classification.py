"""Tests for classification and probability metrics against hand-computed and brute-force results."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from modelyard.jobs import classifiers
from modelyard.operators import classification, probabilities
from modelyard.operators.labeled import LabeledLayout, profile_datasets
from modelyard.plans import classifiers as queries
from modelyard.plans.catalog import SPECIMENS
from modelyard.plans.classifiers_sql import ROC_AUC
from modelyard.storage.table import Table
from modelyard.validation import SchemaError
from tests.support import (
    LARGE_DATA_CONF,
    INF,
    NAN,
    assert_same_rows,
    data_dir,
    make_table,
    read_records,
    run_sql,
    settings,
    collect_sorted_tuples,
)

PAIRS_SCHEMA = "model_id string, context string, label bigint, predicted bigint"
SCORED_SCHEMA = "name string, label bigint, probabilities array<double>"


@pytest.fixture
def pairs(spark):
    labels = [0, 0, 0, 1, 1, 2, None, 1]
    predictions = [0, 0, 1, 1, 3, 1, 0, None]
    return make_table(
        spark, PAIRS_SCHEMA, [("m", "eval", *pair) for pair in zip(labels, predictions)]
    )


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    def one_vs_one_auc(a: int, b: int) -> float:
        return (
            np.mean(
                np.sign(
                    np.subtract.outer(scores[labels == a, a], scores[labels == b, a])
                )
            )
            / 2
            + 0.5
        )

    class_pairs = list(combinations(np.unique(labels), 2))
    weights = [np.isin(labels, pair).sum() for pair in class_pairs]
    return float(
        np.average(
            [(one_vs_one_auc(a, b) + one_vs_one_auc(b, a)) / 2 for a, b in class_pairs],
            weights=weights,
        )
    )


def test_weighted_metrics(pairs):
    assert_same_rows(
        classification.classification_metrics(pairs, []),
        [(6, 0.5, 11 / 18, 0.5, 8 / 15)],
    )


def test_classes_without_predictions_or_support_score_zero(pairs):
    expected = [
        (0, 3, 2, 1.0, 2 / 3, 0.8, 1),
        (1, 2, 3, 1 / 3, 0.5, 0.4, 3),
        (2, 1, 0, 0.0, 0.0, 0.0, 1),
        (3, 0, 1, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(classification.per_class_report(pairs, []), expected)


def test_confusion_matrix_includes_zero_counts(pairs):
    cells = [
        count
        for *_, count in collect_sorted_tuples(
            classification.confusion_matrix(pairs, [])
        )
    ]
    assert np.reshape(cells, (4, 4)).tolist() == [
        [2, 1, 0, 0],
        [0, 1, 0, 1],
        [0, 1, 0, 0],
        [0, 0, 0, 0],
    ]


def test_rerun_overwrites_full_report_for_affected_model_only(spark, pairs, output):
    classifiers.write_confusion_reports(
        pairs.union(make_table(spark, PAIRS_SCHEMA, [("a/b", "train", 0, 0)])), output
    )
    classifiers.write_confusion_reports(
        make_table(spark, PAIRS_SCHEMA, [("m", "train", 1, 1)]), output
    )
    assert collect_sorted_tuples(
        classifiers.read_confusion_report(spark, output, "m")
    ) == [("m", "train", 1, 1, 1)]
    assert collect_sorted_tuples(
        classifiers.read_confusion_report(spark, output, "a/b")
    ) == [("a/b", "train", 0, 0, 1)]


def test_log_loss_clips_probabilities_and_skips_invalid_rows(spark):
    rows = [
        ("half", 1, [0.5, 0.5]),
        ("sure", 0, [1.0]),
        ("unlisted", 2, [0.5]),
        ("unlisted", -1, [0.5]),
    ]
    rows += [
        ("half", 0, invalid_probs)
        for invalid_probs in (None, [], [NAN], [0.5, None], [INF])
    ] + [("half", None, [0.5])]
    losses = {
        name: metrics
        for name, *metrics in collect_sorted_tuples(
            probabilities.log_loss(make_table(spark, SCORED_SCHEMA, rows), ["name"])
        )
    }
    assert losses["half"] == [1, pytest.approx(math.log(2))]
    assert losses["unlisted"] == [2, pytest.approx(52 * math.log(2))]
    assert 0 < losses["sure"][1] < 1e-15


@pytest.mark.parametrize(
    ("operator", "error"),
    [(probabilities.roc_auc, 1e-12), (probabilities.approx_roc_auc, 0.005)],
)
def test_auc_matches_brute_force_across_score_distributions(spark, operator, error):
    rng = np.random.default_rng(0)
    labels = rng.choice(4, size=2000, p=[0.7, 0.2, 0.09, 0.01])
    signal = rng.normal(size=(2000, 4)) + np.eye(4)[labels]
    scores_by_group = {
        "spread": 1 / (1 + np.exp(-signal)),
        "tied": signal.round().clip(0, 1),
        "crowded": 0.5 + signal * 1e-9,
        "short": np.column_stack([signal[:, :2], np.zeros((2000, 2))]),
    }
    rows = [
        (name, label, row_scores[:2] if name == "short" else row_scores)
        for name, scores in scores_by_group.items()
        for label, row_scores in zip(labels.tolist(), scores.tolist())
    ]
    with settings(spark, LARGE_DATA_CONF):
        actual = operator(
            make_table(spark, SCORED_SCHEMA, [*rows, ("one label", 1, [0.3, 0.7])]),
            ["name"],
        )
        actual = {row.name: row for row in actual.collect()}
    for name, scores in scores_by_group.items():
        assert tuple(actual[name]) == (
            name,
            4,
            2000,
            pytest.approx(pairwise_auc(labels, scores), abs=error),
        )
    assert tuple(actual["one label"]) == ("one label", 1, 1, None)


def test_approx_auc_of_logged_scores_is_within_error_bound(spark):
    input_dir = data_dir("sf0.01")
    exact_auc = {
        (row["model_id"], row["context"]): row["roc_auc"]
        for row in run_sql(input_dir, ROC_AUC).to_pylist()
    }
    approx_auc = {
        (row.model_id, row.context): row.roc_auc
        for row in queries.approx_roc_auc(spark, input_dir).collect()
    }
    assert approx_auc == pytest.approx(exact_auc, abs=0.005)


def test_bin_edges_are_replicated_in_proportion_to_group_size(spark, monkeypatch):
    monkeypatch.setattr(probabilities, "ROWS_PER_COPY", 500, raising=False)
    columns = (
        "IF(id < 2000, -1, id % 21) AS name",
        "id % 2 AS label",
        "array(1D - id % 2, id % 2) AS probabilities",
    )
    scored_df = spark.range(4000).selectExpr(*columns)
    bin_edge_dfs = []
    original_join = type(scored_df).join

    def join_spy(left, right, *args):
        if "probabilities" in left.columns and "classes" in right.columns:
            bin_edge_dfs.append(right)
        return original_join(left, right, *args)

    monkeypatch.setattr(type(scored_df), "join", join_spy)
    with settings(spark, LARGE_DATA_CONF):
        actual = probabilities.approx_roc_auc(scored_df, ["name"]).collect()
        assert [edges_df.count() for edges_df in bin_edge_dfs] == [4 + 21]
    assert sum(row.scored_rows for row in actual) == 4000
    assert [row.roc_auc for row in actual] == pytest.approx([1] * 22)


def test_auc_without_grouping_keys(spark):
    scored_df = make_table(
        spark, SCORED_SCHEMA, [("", 0, [0.9, 0.1]), ("", 1, [0.9, 0.2])]
    )
    assert collect_sorted_tuples(probabilities.roc_auc(scored_df, [])) == [(2, 2, 0.75)]


def test_digests_depend_on_row_values_and_counts_but_not_order(spark):
    datasets = {
        "plain": [(1.0, 2.0), (3.0, 4.0)],
        "reordered": [(3.0, 4.0), (1.0, 2.0)],
        "crossed": [(1.0, 4.0), (3.0, 2.0)],
        "repeated": [(1.0, 2.0), (3.0, 4.0), (3.0, 4.0), (3.0, 4.0)],
        "null first": [(None, 1.0)],
        "null last": [(1.0, None)],
        "nan last": [(1.0, NAN)],
    }
    rows = [
        (name, *row) for name, dataset_rows in datasets.items() for row in dataset_rows
    ]
    profiles_df = profile_datasets(
        make_table(spark, "name string, a double, b double", rows), ["name"], ["a", "b"]
    )
    digests = dict(collect_sorted_tuples(profiles_df, "name", "digest"))
    assert (
        digests["plain"] == digests["reordered"]
        and len(set(digests.values())) == len(datasets) - 1
    )


def test_dataset_profiles_count_each_known_specimen_once(spark):
    input_dir = data_dir("sf0.01")
    invalid_counts = {
        row["specimen_id"]: sum(
            row[name] is None or not math.isfinite(row[name])
            for name in SPECIMENS.features
        )
        for row in read_records(input_dir, "specimens")
    }
    dataset_specimens = {
        ((row["model_id"], row["context"]), row["specimen_id"])
        for row in read_records(input_dir, "class_scores")
    }
    sizes = Counter(
        dataset
        for dataset, specimen_id in dataset_specimens
        if specimen_id in invalid_counts
    )
    invalid_totals = Counter(
        dataset
        for dataset, specimen_id in dataset_specimens
        for _ in range(invalid_counts.get(specimen_id, 0))
    )
    expected = [
        (*dataset, size, 4 * size, invalid_totals[dataset], SPECIMENS.features)
        for dataset, size in sizes.items()
    ]
    assert_same_rows(queries.dataset_profile(spark, input_dir).drop("digest"), expected)


def test_labeled_table_is_split_into_training_and_quarantine(spark, output):
    layout = LabeledLayout(("a", "b"), "id")
    rows = [(1, 1, 2.0, 0), (2, None, NAN, None), (3, 1, 2.0, None)]
    input_df = make_table(spark, "id int, a int, b double, label int", rows)
    classifiers.load_labeled_table(input_df, layout, output)
    assert collect_sorted_tuples(Table(spark, f"{output}/training").read()) == [
        (1, [1.0, 2.0], 0, "ready", None)
    ]
    quarantined_rows = collect_sorted_tuples(
        Table(spark, f"{output}/quarantine").read(), "id", "outcome", "bad_feature"
    )
    assert quarantined_rows == [(2, "bad_features", "a"), (3, "unlabeled", None)]
    with pytest.raises(SchemaError, match="label"):
        classifiers.load_labeled_table(
            input_df.selectExpr("id", "a", "b", "string(label) AS label"),
            layout,
            output,
        )
