"""Tests for model resolution, input validation and scoring of requests."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from modelyard.jobs import scoring
from modelyard.operators import serving
from modelyard.operators.labeled import LabeledLayout
from tests.stored_models import (
    FEATURES,
    MODELS_SCHEMA,
    DUPLICATE_KEY_PAYLOAD,
    TRAILING_DATA_PAYLOADS,
    REQUESTS_SCHEMA,
    leaf,
    model,
    make_stump,
)
from tests.support import (
    LARGE_DATA_CONF,
    INF,
    at,
    make_table,
    get_executed_plan,
    settings,
    stopped_at,
    collect_sorted_tuples,
)

SIGNATURE = """[
    {"type": "double", "name": "x", "required": true}, {"type": "double", "name": "y", "required": true},
    {"type": "string", "name": "site", "required": true}, {"type": "string", "name": "note", "required": false}]"""
VERSIONS_SCHEMA = "registered_name string, version_no bigint, model_id string, stage string, status string"

# Synthetic payloads, each invalid in a different way.
BAD_PAYLOADS = [
    *TRAILING_DATA_PAYLOADS,
    None,
    "",
    "null",
    "[]",
    "[null]",
    "[1]",
    '{"x": 1, "y": 1}',
    '[{"x": 1, "y": 1}',
    '[{"x": 1, "y": 1}] and more',
    '[{"x": 1, "y": 1}]]',
    '[{"x": 1, "y": 1}, 2]',
    "[{'x': 1, 'y': 1}]",
    '[{"x": 1, "y": NaN}]',
    '[{"x": 1, "y": "1"}]',
    '[{"x": 1, "y": true}]',
    '[{"x": 1, "y": null}]',
    '[{"x": 1, "y": [1]}]',
    '[{"x": 1, "Y": 1}]',
    '[{"x": 1, "y": 1}, {"x": 1}]',
]


def make_requests_df(spark, *requests):
    return make_table(
        spark,
        REQUESTS_SCHEMA,
        [(request_id, *request, at(0)) for request_id, request in enumerate(requests)],
    )


def test_majority_vote_breaks_ties_by_smallest_label(spark):
    models = make_table(
        spark,
        MODELS_SCHEMA,
        [model("m", [make_stump(0, 1.0, 5, 2), make_stump(1, 0.1, 5, 7)])],
    )
    payload = (
        '[{"x": 1, "y": 0.1}, {"y": 0, "x": 1.5, "other": {}}, {"x": -1e3, "y": 1E2}]'
    )
    responses = serving.answer_requests(
        make_requests_df(spark, ("runs:/r/model", payload)), models, FEATURES
    )
    assert collect_sorted_tuples(responses) == [(0, "m", "ok", [5, 2, 5], None)]


def test_invalid_record_or_payload_fails_whole_request(spark):
    requests = make_requests_df(
        spark, *[("runs:/r/model", payload) for payload in BAD_PAYLOADS]
    )
    responses = serving.answer_requests(
        requests, make_table(spark, MODELS_SCHEMA, [model("m", [[leaf(1)]])]), FEATURES
    )
    actual = collect_sorted_tuples(
        responses.selectExpr(
            "request_id", "outcome", "predictions", "reason IS NOT NULL"
        )
    )
    assert actual == [
        (request_id, "bad_input", None, True) for request_id in range(len(BAD_PAYLOADS))
    ]


def test_resolves_latest_ready_model_even_if_it_cannot_score(spark):
    forest = [[leaf(1)]]
    models = [
        model("old", forest, run_id="a"),
        model("empty", [], run_id="a", created_at=at(1)),
        model("b1", forest, run_id="b"),
        model("b2", forest, run_id="b", signature=SIGNATURE),
        model("failed", forest, run_id="b", created_at=at(1), status=3),
    ]
    without_site = '[{"x": 1, "y": 1}]'
    with_site = '[{"x": 1, "y": 1, "site": 7}]'
    request_rows = [
        ("runs:/a/model", without_site),
        ("runs:/b/model", without_site),
        ("runs:/b/model", with_site),
    ]
    requests = make_requests_df(
        spark, *request_rows, ("runs:/b/model ", without_site), (None, without_site)
    )
    with settings(spark, LARGE_DATA_CONF):
        responses = serving.answer_requests(
            requests, make_table(spark, MODELS_SCHEMA, models), FEATURES
        )
        assert collect_sorted_tuples(
            responses, "request_id", "model_id", "outcome"
        ) == [
            (0, "empty", "no_model"),
            (1, "b2", "bad_input"),
            (2, "b2", "ok"),
            (3, None, "no_model"),
            (4, None, "no_model"),
        ]


def test_validates_records_against_model_signature(spark):
    payload = '[{"x": 1, "y": 2.5, "site": "a", "z": 0, "X": null}, {"note": 1, "y": null, "x": "1"}, {}]'
    models = make_table(spark, MODELS_SCHEMA, [model("m", None, signature=SIGNATURE)])
    validated = serving.validate_records(
        make_requests_df(spark, ("runs:/r/model", payload)), models
    )
    assert collect_sorted_tuples(validated.drop("request_id", "model_id")) == [
        (1, [], [], ["X", "z"], True),
        (2, ["y", "site"], ["x", "note"], [], False),
        (3, ["x", "y", "site"], [], [], False),
    ]


def test_tolerates_unused_fields_but_rejects_trailing_data(spark):
    escaped_payload = (
        r'[{"a\":": "b\\", "x": 1, "c" : ["\":"], "y": 1, "site": "'
        + r"\n" * 50_000
        + '"}]'
    )
    requests = make_requests_df(
        spark,
        *[
            ("runs:/r/model", payload)
            for payload in [
                DUPLICATE_KEY_PAYLOAD,
                escaped_payload,
                *TRAILING_DATA_PAYLOADS,
            ]
        ],
    )
    responses = serving.answer_requests(
        requests, make_table(spark, MODELS_SCHEMA, [model("m", [[leaf(1)]])]), FEATURES
    )
    assert collect_sorted_tuples(responses, "request_id", "predictions") == [
        (0, [1]),
        (1, [1]),
        (2, None),
        (3, None),
    ]
    validated = serving.validate_records(
        requests,
        make_table(spark, MODELS_SCHEMA, [model("m", None, signature=SIGNATURE)]),
    )
    names = collect_sorted_tuples(
        validated, "request_id", "missing_names", "extra_names"
    )
    assert names == [(0, ["site"], ["o"]), (1, [], ['a":', "c"])]


def test_large_forest_with_hot_model_uri_is_not_joined_onto_rows(
    spark, output, monkeypatch
):
    monkeypatch.setattr(serving, "REQUESTS_PER_GROUP", 100)
    monkeypatch.setattr(serving, "MAX_BROADCAST_MODELS", 0)
    splits = [
        {"feature": 0, "threshold": 0.0, "lo": 2 * n + 1, "hi": 2 * n + 2}
        for n in range(2**12 - 1)
    ]
    forest = [[*splits, *map(leaf, range(2**12))]] * 25
    make_table(spark, MODELS_SCHEMA, [model("m", forest)]).write.parquet(
        f"{output}/models"
    )
    models = spark.read.parquet(f"{output}/models")
    requests = make_requests_df(
        spark, *[("runs:/r/model", f'[{{"x": {n % 2}, "y": 0}}]') for n in range(300)]
    )
    df = spark.range(300).selectExpr("id", "id % 2 AS x", "0 AS y")
    versions = make_table(
        spark, VERSIONS_SCHEMA, [("Bloom", 1, "m", "Production", "READY")]
    )
    with settings(spark, LARGE_DATA_CONF):
        responses = serving.answer_requests(requests, models, FEATURES)
        scored = serving.classify_with_production_model(
            df, FEATURES, versions, models, "Bloom"
        )
        plan_lines = [
            line
            for line in get_executed_plan(responses).splitlines()
            if "CoGroups" not in line
        ]
        assert not any(
            "forest#" in line and "request_id#" in line for line in plan_lines
        )
        assert "Join" not in get_executed_plan(scored)
        assert collect_sorted_tuples(responses, "request_id", "predictions") == [
            (n, [4095 * (n % 2)]) for n in range(300)
        ]
        assert collect_sorted_tuples(scored, "id", "prediction") == [
            (n, 4095 * (n % 2)) for n in range(300)
        ]


def test_small_models_share_udf_calls_but_large_and_hot_models_do_not(
    spark, monkeypatch
):
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_with_group_ids(groups, classify, schema):
        def classify_and_tag_group(request_group, model_group):
            return classify(request_group, model_group).set_column(
                2,
                "outcome",
                pa.repeat(str(request_group["request_id"][0]), len(request_group)),
            )

        return original_apply(groups, classify_and_tag_group, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_group_ids)
    forests = {f"small{n}": [[leaf(n)]] for n in range(1200)} | {
        "large": [[leaf(1)]] * 10_000,
        "busy": [[leaf(1)]],
    }
    models = make_table(
        spark,
        MODELS_SCHEMA,
        [model(name, forest, run_id=name) for name, forest in forests.items()],
    )
    requests = make_requests_df(
        spark,
        *[
            (f"runs:/{name}/model", '[{"x": 1, "y": 1}]')
            for name in [*forests, *["busy"] * 4500]
        ],
    )
    responses = serving.answer_requests(requests, models, FEATURES)
    groups = [
        model_ids
        for _, model_ids in responses.groupBy("outcome")
        .agg({"model_id": "collect_set"})
        .collect()
    ]
    assert sorted(model_ids for model_ids in groups if len(model_ids) == 1) == [
        ["busy"]
    ] * 3 + [["large"]]
    assert len(groups) == 7 and max(map(len, groups)) <= serving.REQUESTS_PER_POOL


@pytest.mark.parametrize("most_broadcast", [0, serving.MAX_BROADCAST_MODELS])
def test_pooled_models_score_only_their_own_requests_despite_duplicates_and_nulls(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(serving, "MAX_BROADCAST_MODELS", most_broadcast)
    model_rows = [
        model(
            f"m{n}", [make_stump(n % 2, float(n), -n, n)] * (n % 3 + 1), run_id=str(n)
        )
        for n in range(20)
    ]
    models = make_table(spark, MODELS_SCHEMA, model_rows * 2 + [model("none", None)])
    payload = '[{"x": 5, "y": 10}, {"x": 99, "y": 99}]'
    request_rows = [(n or None, f"runs:/{n}/model", payload, at(0)) for n in range(20)]
    invalid_rows = [
        (20, "runs:/r/model", payload, at(0)),
        (21, None, payload, None),
        (22, "runs:/1/model", None, at(0)),
    ]
    responses = serving.answer_requests(
        make_table(spark, REQUESTS_SCHEMA, request_rows * 2 + invalid_rows),
        models,
        FEATURES,
    )
    expected_successes = [
        (n or None, "ok", [-n if (5, 10)[n % 2] <= n else n, n]) for n in range(20)
    ]
    expected_failures = [
        (20, "no_model", None),
        (21, "no_model", None),
        (22, "bad_input", None),
    ]
    assert (
        collect_sorted_tuples(responses, "request_id", "outcome", "predictions")
        == expected_successes + expected_failures
    )
    assert serving.answer_requests(make_requests_df(spark), models, FEATURES).isEmpty()


def test_score_requests_is_idempotent(spark, output):
    models = make_table(spark, MODELS_SCHEMA, [model("m", [[leaf(1)]])])
    requests = make_requests_df(
        spark, ("runs:/r/model", '[{"x": 1, "y": 1}]'), ("nowhere", "[]")
    )
    scoring.score_requests(requests.limit(1), models, FEATURES, output)
    with stopped_at("answers"):
        scoring.score_requests(requests, models, FEATURES, output)
    responses = scoring.score_requests(
        requests.union(requests), models, FEATURES, output
    )
    assert collect_sorted_tuples(responses, "request_id", "outcome") == [
        (0, "ok"),
        (1, "no_model"),
    ]


def test_score_table_uses_highest_usable_production_version(spark, output):
    # A chain of 30 splits, with the splits below the root stored in reverse traversal order.
    splits = [
        {"feature": 0, "threshold": float(n), "lo": 30 + n, "hi": 29 - n or 60}
        for n in range(30)
    ]
    deep_tree = [splits[0], *reversed(splits[1:]), *map(leaf, range(31))]
    models = make_table(
        spark,
        MODELS_SCHEMA,
        [model("deep", [deep_tree, deep_tree, [leaf(0)]]), model("none", None)],
    )
    stages = [
        (1, "deep", "Production"),
        (2, "deep", "Production"),
        (3, "none", "Production"),
        (4, "deep", "Staging"),
    ]
    versions = make_table(
        spark, VERSIONS_SCHEMA, [("Bloom", *version, "READY") for version in stages]
    )
    rows = [(0, 0.0, 0.0), (1, 17.0, 0.0), (2, 99.0, 0.0), (3, 1.0, INF)]
    df = make_table(spark, "id int, x double, y double", rows)

    layout = LabeledLayout(FEATURES, "id")
    scored = scoring.score_table(df, layout, versions, models, "Bloom", output)
    assert collect_sorted_tuples(scored) == [
        (0, 2, 0, 1.0),
        (1, 2, 17, 2 / 3),
        (2, 2, 30, 2 / 3),
        (3, 2, None, None),
    ]
    assert scoring.score_table(df, layout, versions, models, "bloom", output).isEmpty()
