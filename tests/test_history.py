"""Tests for runs, run names, metrics, and the jobs that update experiments and baselines."""

import random

import pytest

from modelyard.functions.tracking import parse_version
from modelyard.jobs import tracking
from modelyard.operators import logged_metrics
from modelyard.operators.ancestry import run_ancestry
from modelyard.operators.runs import next_versions
from tests.support import (
    LARGE_DATA_CONF,
    INF,
    NAN,
    assert_same_rows,
    at,
    make_table,
    settings,
    stopped_at,
    collect_sorted_tuples,
)

RUNS_SCHEMA = """
    run_id string, experiment_id string, meter_id bigint, status int, lifecycle_stage string, start_time timestamp_ntz,
    tags array<struct<key: string, value: string>>"""
EXPERIMENTS_SCHEMA = "experiment_id string, experiment_name string, artifact_location string, lifecycle_stage string"
METRIC_POINTS_SCHEMA = "run_id string, metric string, step bigint, logged_at timestamp_ntz, metric_value double"
CREATE_REQUESTS_SCHEMA = "request_id bigint, kind string, target_name string, artifact_location string, requested_at timestamp_ntz"


def run(run_id: str, *names: str | None, **overrides) -> dict:
    tags = [{"key": "run_name", "value": name} for name in names]
    return {
        "run_id": run_id,
        "experiment_id": "1",
        "status": 3,
        "lifecycle_stage": "active",
        "tags": tags,
        **overrides,
    }


@pytest.fixture
def experiments(spark):
    return make_table(
        spark,
        EXPERIMENTS_SCHEMA,
        [("1", "r.f", "here", "active"), ("2", "R.F", None, "deleted")],
    )


def test_lists_runs_newest_first_with_last_name_tag(spark, experiments, caplog):
    rows = [
        run("a", tags=None),
        run("b", "first", None, start_time=at(1)),
        run("c", "first", "", start_time=at(1)),
        run("d", "gone", lifecycle_stage="deleted"),
        run("e", "other", experiment_id="2"),
    ]
    runs = make_table(spark, RUNS_SCHEMA, rows)
    listed_runs = collect_sorted_tuples(
        tracking.list_experiment_runs(runs, experiments, "r.f"),
        "place",
        "run_id",
        "run_name",
    )
    assert listed_runs == [(1, "b", "[Unnamed]"), (2, "c", ""), (3, "a", "[Unnamed]")]
    assert tracking.list_experiment_runs(runs, experiments, "r.f ").isEmpty()
    assert "no experiment named 'r.f '" in caplog.text


def test_parses_version_from_run_name(spark):
    valid_suffixes = {
        " v007": 7,
        " v+7": 7,
        " v2 v7": 7,
        " v-2": -2,
        " v 2 ": 2,
        " v" + "9" * 18: 10**18 - 1,
    }
    malformed_suffixes = [
        " v9.0",
        " v1_0",
        " v3 variant",
        " v",
        " v3\n",
        " v\t3",
        " v٣",
        " V3",
        " v" + "1" * 19,
    ]
    expected = valid_suffixes | dict.fromkeys(malformed_suffixes)
    names = make_table(spark, "name string", [(suffix,) for suffix in expected])
    assert dict(collect_sorted_tuples(names, "name", parse_version("name"))) == expected


def test_lookback_limit_is_applied_before_parsing_run_names(spark, experiments):
    names = ["r.f v40", "r.f v3", "r.f extra v007", "r.f v-2", "rxf v99", "r.f"]
    runs = make_table(
        spark,
        RUNS_SCHEMA,
        [run(str(hour), name, start_time=at(hour)) for hour, name in enumerate(names)],
    )
    assert collect_sorted_tuples(next_versions(runs, experiments, lookback=5)) == [
        ("1", 8, "r.f v8", 41),
        ("2", 1, "R.F v1", 1),
    ]
    assert collect_sorted_tuples(
        next_versions(runs, experiments, lookback=3), "next_version"
    ) == [(1,), (1,)]


def test_latest_metric_is_selected_by_step_then_time_then_value(spark):
    points = [
        (1, at(9), 5.0),
        (2, at(0), 7.0),
        (2, at(1), INF),
        (2, at(1), NAN),
        (2, at(1), NAN),
    ]
    latest = logged_metrics.latest_metrics(
        make_table(
            spark, METRIC_POINTS_SCHEMA, [("r", "loss", *point) for point in points]
        )
    )
    assert_same_rows(latest, [("r", "loss", 2, at(1), NAN, 4)])


@pytest.mark.parametrize("patience", [1, 2, 10])
def test_early_stopping_matches_reference_training_loop(spark, patience):
    rng = random.Random(patience)
    rows = []
    expected = []
    for run_id in map(str, range(150)):
        steps = sorted(rng.sample(range(99), rng.randint(1, 45)))
        losses = [
            rng.choice([NAN, INF, 50.0, 50.0, 99.0 - step, float(rng.randint(0, 99))])
            for step in steps
        ]
        losses = [NAN] * len(steps) if run_id.endswith("0") else losses
        rows += [
            (run_id, "val_loss", step, at(1), loss) for step, loss in zip(steps, losses)
        ]
        rows += [
            (run_id, "val_loss", steps[0], at(0), -1.0),
            (run_id, "loss", 0, at(1), -1.0),
        ]
        best_step, best_loss, wait_count = None, INF, 0
        for step, loss in zip(steps, losses):
            best_step, best_loss, wait_count = (
                (step, loss, 0)
                if loss < best_loss
                else (best_step, best_loss, wait_count + 1)
            )
            if wait_count == patience:
                break
        expected.append(
            (
                run_id,
                wait_count == patience,
                step,
                best_step,
                None if best_step is None else best_loss,
            )
        )
    with settings(spark, LARGE_DATA_CONF):
        assert_same_rows(
            logged_metrics.early_stopping(
                make_table(spark, METRIC_POINTS_SCHEMA, rows), patience=patience
            ),
            expected,
        )


@pytest.mark.parametrize("session_settings", [{}, LARGE_DATA_CONF])
def test_run_ancestry_handles_chains_stars_orphans_and_cycles(spark, session_settings):
    edges = (
        [(f"c{n}", f"c{n - 1}") for n in range(33)]
        + [("hub", None)]
        + [(f"s{n}", "hub") for n in range(50)]
    )
    cyclic_edges = [
        ("self", "self"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("below", "x"),
    ]
    expected = [(f"c{n}", "c0", n, 32 - n) for n in range(33)] + [
        (f"s{n}", "hub", 1, 0) for n in range(50)
    ]
    expected += [
        ("hub", "hub", 0, 50),
        *[(run_id, None, None, None) for run_id, _ in cyclic_edges],
    ]
    with settings(spark, session_settings):
        runs = make_table(
            spark, "run_id string, parent_run_id string", edges + cyclic_edges
        )
        assert_same_rows(run_ancestry(runs), expected)


def test_ensure_experiments_is_idempotent_and_uses_earliest_request(
    spark, experiments, output
):
    request_specs = [
        (1, "R.F", "x", 0),
        (4, "new", "late", 1),
        (3, "new", "tied", 0),
        (2, "new", None, 0),
        (5, "new ", "y", 0),
    ]
    request_specs += [(2, "new", None, 0), (6, "", "z", 0), (7, None, "z", 0)]
    requests = make_table(
        spark,
        CREATE_REQUESTS_SCHEMA,
        [(n, "create_experiment", *rest, at(hour)) for n, *rest, hour in request_specs],
    )
    with stopped_at("experiments", after_writes=1):
        tracking.ensure_experiments(experiments, requests, output)
    merged = tracking.ensure_experiments(experiments, requests, output)
    assert collect_sorted_tuples(
        merged, "experiment_name", "artifact_location", "lifecycle_stage", "created"
    ) == [
        ("R.F", None, "deleted", False),
        ("new", None, "active", True),
        ("new ", "y", "active", True),
        ("r.f", "here", "active", False),
    ]
    assert len({row.experiment_id for row in merged.collect()} - {None}) == 4
    assert collect_sorted_tuples(
        tracking.ensure_experiments(experiments, requests, output)
    ) == collect_sorted_tuples(merged)


def test_baseline_is_unchanged_without_retraining(spark, output):
    metric_rows = [
        ("a", f"new_{name}", 0, at(0), 9.0) for name in ("rmse", "r2_score", "mae")
    ]
    points = make_table(
        spark, METRIC_POINTS_SCHEMA, [*metric_rows, ("b", "new_rmse", 0, at(0), 1.0)]
    )
    initial_runs = make_table(spark, RUNS_SCHEMA, [run("a", meter_id=1)])
    later_runs = make_table(
        spark, RUNS_SCHEMA, [run("b", meter_id=1), run("c", meter_id=2), run("d")]
    )
    for runs in (initial_runs, later_runs, later_runs):
        baselines = tracking.update_baselines(runs, points, ["meter_id"], output)
    assert collect_sorted_tuples(baselines) == [
        (1, 9.0, 9.0, 9.0, "a", 1),
        (2, 0.5, 0.8, 0.3, None, 0),
    ]
