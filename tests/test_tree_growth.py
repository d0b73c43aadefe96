"""Tests for distributed tree training: split selection, bootstrap sampling and the number of data passes."""

import uuid

import numpy as np
import pytest

from modelyard.functions import decision_trees
from modelyard.functions.decision_trees import LEAF, BinnedSamples, Splitter
from modelyard.operators import forests, tree_growth
from modelyard.operators.forests import ForestParams, fit_forest
from tests.support import make_table, collect_sorted_tuples

FEATURES = ("x", "y")


@pytest.fixture(scope="module")
def noisy(spark):
    """Return a DataFrame with mostly random labels, so that trees grow to their maximum depth."""
    points = np.random.default_rng(0).uniform(0, 1, (3000, 3)).tolist()
    rows = [
        (row_id, x, y, int(x / 4 + noise > 0.6))
        for row_id, (x, y, noise) in enumerate(points)
    ]
    return make_table(spark, "id bigint, x double, y double, label bigint", rows)


def count_spark_jobs(spark, action) -> int:
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def test_node_split_minimizes_impurity():
    rng = np.random.default_rng(1)
    bins = rng.integers(8, size=(200, 3))
    weight = rng.integers(1, 4, 200)
    label = (bins[:, 1] + rng.integers(8, size=200)) // 5

    def compute_impurity(feature, last_bin):
        left_mask = bins[:, feature] <= last_bin
        child_histograms = [
            np.bincount(label[mask], weight[mask]) for mask in (left_mask, ~left_mask)
        ]
        return sum(
            histogram.sum() - (histogram**2).sum() / histogram.sum()
            for histogram in child_histograms
        )

    nodes = Splitter(3, 8, 3, 3, "gini", 30, 1, 0).grow(
        0, BinnedSamples(np.ones(200, int), bins, label, weight)
    )
    assert (nodes.feature[0], nodes.last_bin[0]) == min(
        np.ndindex(3, 7), key=lambda split: compute_impurity(*split)
    )


def test_pure_children_become_leaves_without_computing_histograms(monkeypatch):
    original_tally, calls = Splitter.tally, []
    monkeypatch.setattr(
        Splitter, "tally", lambda *args: calls.append(args) or original_tally(*args)
    )
    samples = BinnedSamples(
        np.ones(8, int), np.arange(8)[:, None], np.arange(8) // 5, np.ones(8)
    )
    nodes = Splitter(1, 8, 2, 1, "gini", 30, 1, 0).grow(0, samples)
    assert (nodes.feature.tolist(), nodes.weights.tolist()) == (
        [0, LEAF, LEAF],
        [[5, 3], [5, 0], [0, 3]],
    )
    assert len(calls) == 1


@pytest.mark.parametrize("min_samples_leaf", [1, 7])
def test_tree_matches_sort_based_exhaustive_split_search(monkeypatch, min_samples_leaf):
    data = np.random.default_rng(2).integers([16, 16, 16, 3, 4], size=(2000, 5))
    samples = BinnedSamples(np.ones(2000, int), data[:, :3], data[:, 3], data[:, 4] + 1)
    splitter = Splitter(3, 16, 3, 2, "gini", 30, min_samples_leaf, 0)
    tree = splitter.grow(0, samples)
    monkeypatch.setattr(decision_trees, "TABLE_ENTRIES_PER_KEY", 0)
    monkeypatch.setattr(
        Splitter,
        "_contenders",
        lambda _, left_weights, *args: np.arange(left_weights.shape[1]),
    )
    assert all(map(np.array_equal, tree, splitter.grow(0, samples)))


def test_deeper_trees_need_no_extra_passes(spark, noisy):
    def count_jobs_at_depth(depth):
        return count_spark_jobs(
            spark, lambda: fit_forest(noisy, FEATURES, ForestParams(2, max_depth=depth))
        )

    assert count_jobs_at_depth(30) <= count_jobs_at_depth(1) + 3


def test_forest_is_independent_of_task_partitioning(noisy, monkeypatch):
    monkeypatch.setattr(tree_growth, "CELLS_PER_BLOCK", 1000)
    expected = (
        fit_forest(noisy, FEATURES, ForestParams(3, max_depth=6))
        .stages[-1]
        .toDebugString
    )
    monkeypatch.setattr(tree_growth, "CELLS_PER_SUBTREE", 1200)
    assert (
        fit_forest(noisy, FEATURES, ForestParams(3, max_depth=6))
        .stages[-1]
        .toDebugString
        == expected
    )


@pytest.mark.parametrize("label", ["bigint(id % 40 < 20)", "1L"])
def test_no_extra_pass_when_each_node_fits_in_one_task(spark, monkeypatch, label):
    df = spark.range(4000).selectExpr(
        "double(id % 40) AS x", "double(id % 40) AS y", f"{label} AS label"
    )
    expected = fit_forest(df, FEATURES, ForestParams(3)).stages[-1].toDebugString
    original_tally_block = tree_growth._tally_block
    passes = []
    monkeypatch.setattr(
        tree_growth,
        "_tally_block",
        lambda *args: passes.append(args) or original_tally_block(*args),
    )
    monkeypatch.setattr(tree_growth, "CELLS_PER_SUBTREE", 20)
    assert (
        fit_forest(df, FEATURES, ForestParams(3)).stages[-1].toDebugString == expected
    )
    assert len(passes) == 1


def test_child_too_large_for_one_task_triggers_extra_pass(spark, monkeypatch):
    df = spark.range(4000).selectExpr(
        "double(id % 40) AS x", "double(id % 40) AS y", "bigint(id % 40 < 19) AS label"
    )
    original_tally_block = tree_growth._tally_block
    passes = []
    monkeypatch.setattr(
        tree_growth,
        "_tally_block",
        lambda *args: passes.append(args[1]) or original_tally_block(*args),
    )
    monkeypatch.setattr(tree_growth, "CELLS_PER_SUBTREE", 20)
    fit_forest(df, FEATURES, ForestParams(2))
    assert passes == [{(0, 1), (1, 1)}, {(0, 3), (1, 3)}]


def test_bootstrap_samples_duplicate_rows_individually_at_full_size(spark):
    df = spark.range(1009).selectExpr("0D AS x", "1D AS y", "bigint(id < 303) AS label")
    positive_counts = np.array(
        [
            tree.shares[0, 1] * 1009
            for tree in fit_forest(df, FEATURES, ForestParams(200)).stages[-1].trees
        ]
    )
    assert positive_counts == pytest.approx(positive_counts.round())
    assert (positive_counts.mean(), positive_counts.std()) == pytest.approx(
        (303, (1009 * 0.3 * 0.7) ** 0.5), abs=3
    )


def test_batch_fitted_forests_match_individually_fitted_forests(noisy, monkeypatch):
    param_grid = [
        ForestParams(2, max_depth=4),
        ForestParams(3, "entropy", max_depth=5, seed=7),
    ]
    expected = [
        fit_forest(noisy, FEATURES, params).stages[-1].toDebugString
        for params in param_grid
    ]
    monkeypatch.setattr(tree_growth, "CELLS_PER_SUBTREE", 1200)
    assert [
        model.stages[-1].toDebugString
        for model in forests.fit_forests(noisy, FEATURES, param_grid)
    ] == expected
    with pytest.raises(ValueError, match="bins"):
        forests.fit_forests(
            noisy, FEATURES, [ForestParams(2), ForestParams(2, max_bins=8)]
        )


def test_cross_validation_bins_each_fold_once_and_counts_duplicate_rows(
    spark, monkeypatch
):
    df = spark.range(301).selectExpr(
        "id", "double(id % 2) AS x", "0D AS y", "id % 2 AS label"
    )
    original_split_candidates = forests.split_candidates
    calls = []
    monkeypatch.setattr(
        forests,
        "split_candidates",
        lambda *args: calls.append(args) or original_split_candidates(*args),
    )
    scores = forests.cross_validate(
        df, FEATURES, "id", [2, 3], 2, ForestParams(max_features="all")
    )
    assert collect_sorted_tuples(scores) == [
        (num_trees, *fold, 1, 1)
        for num_trees in (2, 3)
        for fold in ((1, 150, 151), (2, 151, 150))
    ]
    assert len(calls) == 2
