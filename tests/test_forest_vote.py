"""Tests for majority voting and tree traversal in stored forests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from modelyard.functions import forest_vote
from modelyard.functions.forest_vote import StoredForest
from modelyard.operators.serving import classify_with_production_model
from modelyard.sources.schemas import MODEL_VERSIONS
from tests.stored_models import FEATURES, MODELS_SCHEMA, model, make_stump
from tests.support import at, make_table, collect_sorted_tuples


def generate_random_tree(rng, num_splits: int) -> list[dict]:
    def make_leaf():
        return {
            "feature": None,
            "threshold": None,
            "lo": None,
            "hi": None,
            "label": int(rng.choice([-4, 2, 9])),
        }

    nodes = [make_leaf()]
    for _ in range(num_splits):
        split = {
            "feature": int(rng.integers(2)),
            "threshold": float(rng.integers(9)),
            "label": None,
        }
        nodes[-1 - rng.integers(min(len(nodes), 2))] = {
            **split,
            "lo": len(nodes) + 1,
            "hi": len(nodes),
        }
        nodes += [make_leaf(), make_leaf()]
    return nodes


def predict_label(tree: list[dict], sample) -> int:
    node = tree[0]
    while node["label"] is None:
        node = tree[
            node["lo" if sample[node["feature"]] <= node["threshold"] else "hi"]
        ]
    return node["label"]


@pytest.mark.parametrize("walks", [1, 500, 2**16])
@pytest.mark.parametrize("count", [0, 1, 150])
def test_votes_match_per_tree_traversal(monkeypatch, walks, count):
    monkeypatch.setattr(forest_vote, "WALKS_PER_STEP", walks)
    rng = np.random.default_rng(0)
    trees = [
        generate_random_tree(rng, num_splits)
        for num_splits in (0, 1, 3, 4, 5, 12, 20, 30)
    ]
    samples = rng.choice([*range(10), np.nan], (count, 2)).repeat(
        rng.integers(1, 4, count), axis=0
    )
    tree_predictions = [
        sorted(predict_label(tree, sample) for tree in trees) for sample in samples
    ]
    expected = [
        (
            majority_label := max(labels, key=labels.count),
            labels.count(majority_label) / 8,
        )
        for labels in tree_predictions
    ]
    assert list(zip(*StoredForest(pa.scalar(trees)).vote(samples))) == expected


@pytest.mark.parametrize("walks", [1, 50, 2**16])
def test_batched_predictions_match_per_forest_predictions(monkeypatch, walks):
    monkeypatch.setattr(forest_vote, "WALKS_PER_STEP", walks)
    rng = np.random.default_rng(1)
    forests = pa.array(
        [
            [generate_random_tree(rng, num_splits) for num_splits in range(num_trees)]
            for num_trees in (4, 1, 2, 12, 7)
        ]
    )
    samples = rng.choice([*range(10), np.inf], (300, 2))
    forest_indices = rng.integers(5, size=300)
    expected = [
        StoredForest(forests[index]).vote(sample[None])[0][0]
        for index, sample in zip(forest_indices, samples)
    ]
    assert (
        forest_vote.predict_by_forest(forests, forest_indices, samples).tolist()
        == expected
    )


def test_malformed_tree_raises_instead_of_reading_next_forest():
    tree = generate_random_tree(np.random.default_rng(0), 1)
    # Deliberately truncate the first tree so its leaf nodes are missing.
    forests = pa.array([[tree[:1]], [tree]])
    with pytest.raises(IndexError):
        forest_vote.predict_by_forest(forests, np.array([0]), np.zeros((1, 2)))


def test_duplicate_rows_across_partitions_are_colocated_for_one_traversal(spark):
    features_df = spark.range(0, 600, 1, 6).selectExpr("double(id % 3) AS x", "0D AS y")
    versions_df = make_table(
        spark,
        MODEL_VERSIONS,
        [("Bloom", 1, "m", "r", "Production", "READY", [], at(0), at(0))],
    )
    models_df = make_table(
        spark, MODELS_SCHEMA, [model("m", [make_stump(0, 0.5, 0, 1)])]
    )
    scored_df = classify_with_production_model(
        features_df, FEATURES, versions_df, models_df, "Bloom"
    )
    partition_value_pairs = np.array(
        scored_df.select(spark_partition_id(), "x").collect()
    )
    assert np.diff(partition_value_pairs, axis=0).any(axis=1).sum() == 2
    assert collect_sorted_tuples(scored_df.groupBy("x", "prediction").count()) == [
        (0, 0, 200),
        (1, 1, 200),
        (2, 1, 200),
    ]
