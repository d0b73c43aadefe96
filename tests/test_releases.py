"""Tests for the training-to-serving pipeline, version promotion and scoring with custom models."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors

from modelyard.jobs import classifiers, releases, scoring, tracking
from modelyard.operators.forests import ForestParams
from modelyard.operators.labeled import LabeledLayout
from modelyard.plans.serving import train_register_and_serve
from modelyard.sources.schemas import MODEL_VERSIONS
from modelyard.storage.model_store import load_model
from modelyard.storage.run_log import RunLog
from modelyard.storage.table import Table
from modelyard.validation import SchemaError
from tests.stored_models import (
    FEATURES,
    MODELS_SCHEMA,
    REQUESTS_SCHEMA,
    leaf,
    model,
    make_stump,
)
from tests.support import (
    NAN,
    at,
    data_dir,
    make_table,
    run_sql,
    stopped_at,
    collect_sorted_tuples,
)

LABELED_LAYOUT = LabeledLayout(FEATURES, "id")
SCHEMA = "id bigint, x double, y double, label bigint"


def make_model_versions_df(spark, *versions):
    return make_table(
        spark,
        MODEL_VERSIONS,
        [("Bloom", *version, "READY", [], at(0), at(0)) for version in versions],
    )


def test_released_forest_predictions_match_tree_majority_vote(spark, tmp_path, output):
    rng = np.random.default_rng(0)
    points = rng.uniform(-1, 1, (100, 2)).tolist()
    labeled_rows = [
        (row_id, x, y, int(x + rng.normal(0, 0.4) > 0))
        for row_id, (x, y) in enumerate(points)
    ]
    df = make_table(spark, SCHEMA, [*labeled_rows, (100, NAN, 0.0, 1)])
    versions = make_model_versions_df(spark, (7, "old", "r", "Production"))
    log = RunLog(spark, output)
    log.ensure_experiment("Points", str(tmp_path / "elsewhere"))

    def release():
        forest_params = ForestParams(5)
        tags = {"by": "me"}
        return releases.train_and_release(
            df,
            LABELED_LAYOUT,
            versions,
            output,
            "may",
            "Points",
            "Bloom",
            forest_params,
            tags,
        )

    with stopped_at("registry", after_writes=2):
        release()
    predictions = collect_sorted_tuples(
        release(), "id", "version_no", "prediction", "vote_share"
    )
    assert (
        collect_sorted_tuples(release(), "id", "version_no", "prediction", "vote_share")
        == predictions
    )
    assert (
        collect_sorted_tuples(tracking.read_registry(versions, output), "stage")
        == [("Production",)] * 2
    )
    assert collect_sorted_tuples(log.read("tags"), "key", "value") == [
        ("by", "me"),
        ("run_name", "Points v1"),
    ]

    [(run_id, location)] = collect_sorted_tuples(
        log.read("models"), "run_id", "artifact_location"
    )
    assert Path(location).is_relative_to(tmp_path / "elsewhere")
    trees = load_model(log, f"runs:/{run_id}/model").model.stages[-1].trees
    positive_votes = [
        sum(tree.predict(Vectors.dense(point)) for tree in trees) for point in points
    ]
    expected = [
        (row_id, 8, int(votes > 2), max(votes, 5 - votes) / 5)
        for row_id, votes in enumerate(positive_votes)
    ]
    assert predictions == [*expected, (100, 8, None, None)]
    request = (
        1,
        f"runs:/{run_id}/model",
        pd.DataFrame(points, columns=FEATURES).to_json(orient="records"),
        at(0),
    )
    responses = scoring.score_requests(
        make_table(spark, REQUESTS_SCHEMA, [request]),
        log.read("models"),
        FEATURES,
        output,
    )
    assert responses.first()["predictions"] == [row[2] for row in expected]


def test_unreachable_artifact_location_falls_back_to_run_log_directory(spark, output):
    log = RunLog(spark, output)
    assert (
        log.artifact_folder(log.ensure_experiment("Points", "unknown://bucket/1"))
        == f"{output}/artifacts"
    )


def test_release_query_classifies_held_out_specimens(spark):
    data_path = data_dir("sf0.001")
    predictions = train_register_and_serve(spark, data_path).toArrow().to_pandas()
    latest_version = run_sql(
        data_path,
        "SELECT max(version_no) FROM model_versions WHERE registered_name = 'BloomClassifier'",
    )
    test_split = predictions[predictions["split"] == "test"]
    assert list(predictions) == [
        "specimen_id",
        "label",
        "split",
        "version_no",
        "prediction",
        "vote_share",
    ]
    assert sorted(predictions["specimen_id"]) == sorted(
        pd.read_parquet(f"{data_path}/specimens.parquet")["specimen_id"]
    )
    assert set(predictions["version_no"]) == {latest_version[0][0].as_py() + 1}
    assert len(test_split) == math.ceil(3 * predictions["split"].count() / 10)
    assert (test_split["prediction"] == test_split["label"]).mean() >= 0.85


def test_promotes_most_accurate_newer_version_once_with_lowest_version_tiebreak(
    spark, output
):
    df = make_table(
        spark,
        SCHEMA,
        [(0, 0.0, 0.0, 0), (1, 1.0, 0.0, 1), (2, 1.0, 0.0, None), (3, NAN, 0.0, 0)],
    )
    forests = {"right": [make_stump(0, 0.5, 0, 1)], "half": [[leaf(1)]], "no": []}
    models = make_table(
        spark, MODELS_SCHEMA, [model(*entry) for entry in forests.items()]
    )
    stages = ["Staging", "Production", "Archived", "None", "Staging", "None"]
    model_ids = ["right", "half", "right", "no", "right", "right"]
    versions = make_model_versions_df(
        spark, *zip(range(1, 7), model_ids, "rrrrrr", stages)
    )

    def validate(cycle_id: str):
        return collect_sorted_tuples(
            releases.validate_and_promote(
                df, LABELED_LAYOUT, versions, models, "Bloom", output, cycle_id
            )
        )

    with stopped_at("registry", after_writes=1):
        validate("may")
    best_candidate = (5, "right", 2, 1.0, 1.0, "Production")
    tied_candidate = (6, "right", 2, 1.0, 1.0, "None", False)
    current_production = (2, "half", 2, 0.5, 1 / 3, "Production", False)
    assert (
        validate("may")
        == validate("may")
        == [current_production, (*best_candidate, True), tied_candidate]
    )
    assert validate("june") == [(*best_candidate, False), tied_candidate]
    assert collect_sorted_tuples(
        tracking.read_registry(versions, output).where("stage = 'Production'"),
        "version_no",
    ) == [(2,), (5,)]
    confusion_matrix = (
        Table(spark, f"{output}/cycles/may/confusion_matrices")
        .read()
        .where("version_no = 2")
    )
    assert collect_sorted_tuples(confusion_matrix, "label", "predicted", "pairs") == [
        (0, 0, 0),
        (0, 1, 1),
        (1, 0, 0),
        (1, 1, 1),
    ]


def test_scores_table_with_saved_custom_model(spark, output):
    class SignClassifier:
        def predict(self, features):
            assert np.isfinite(features.to_numpy()).all()
            return np.where(features["x"] > features["y"], "above", "below")

    log = RunLog(spark, output)
    model_uri = classifiers.log_pretrained_model(
        log, SignClassifier(), FEATURES, "string", "may", "Signs"
    )
    assert (
        classifiers.log_pretrained_model(
            log, SignClassifier(), FEATURES, "string", "may", "Signs"
        )
        == model_uri
    )
    df = make_table(
        spark,
        "y int, id int, x double",
        [(0, 1, 2.0), (3, 2, 2.0), (None, 3, 2.0), (0, 4, NAN)],
    )
    for _ in range(2):
        predictions = scoring.score_by_model_uri(
            RunLog(spark, output), model_uri, df, output
        )
        scored_rows = collect_sorted_tuples(predictions, "id", "outcome", "predicted")
        assert scored_rows == [
            (1, "ok", "above"),
            (2, "ok", "below"),
            (3, "bad_input", None),
            (4, "bad_input", None),
        ]
    with pytest.raises(SchemaError, match="'y' is missing"):
        scoring.score_by_model_uri(log, model_uri, df.drop("y"), output)
    with pytest.raises(LookupError):
        scoring.score_by_model_uri(log, "runs:/other/model", df, output)
