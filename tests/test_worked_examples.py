"""Query tests on small synthetic tables with hand-computed results, covering ties, nulls and every outcome."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.plans import classifiers, forecasting, history, registry, series, serving
from modelyard.sources import schemas
from tests.support import INF, NAN, assert_same_rows, at, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as lists of records. Missing keys become null."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[name]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_run(run_id: str, hour: float | None = 0, **overrides) -> dict:
    """Build a training run record that defaults to active, finished and in experiment 1."""
    defaults = {"experiment_id": "1", "status": 3, "lifecycle_stage": "active"}
    return {
        "run_id": run_id,
        "start_time": None if hour is None else at(hour),
        **defaults,
        **overrides,
    }


def make_metric_point(
    run_id: str, value: float, metric: str = "accuracy", step: int = 0, hour: int = 0
) -> dict:
    return {
        "run_id": run_id,
        "metric": metric,
        "metric_value": value,
        "step": step,
        "logged_at": at(hour),
    }


def entries(*pairs: tuple) -> list[dict]:
    return records("key value", *pairs)


def readings(*rows: tuple) -> list[dict]:
    """Build readings from (meter, hour, m1) tuples with an optional arrival hour. Other measures are set to 1."""
    default_measures = dict.fromkeys(("m2", "m3", "m4", "m5", "m6"), 1.0)
    return [
        {
            "reading_id": reading_id,
            "meter_id": meter,
            "dt": None if hour is None else at(hour),
            "m1": value,
            **default_measures,
        }
        | {"received_at": at(arrival[0] if arrival else hour or 0)}
        for reading_id, (meter, hour, value, *arrival) in enumerate(rows)
    ]


def make_hourly_readings(*meter_series: list[float | None]) -> list[dict]:
    return readings(
        *(
            (meter, *row)
            for meter, values in enumerate(meter_series, start=1)
            for row in enumerate(values)
        )
    )


def test_labels_are_aligned_by_id(run):
    scores = [
        (1, 10, 0),
        (1, 10, 0),
        (2, 10, 1),
        (3, 10, None),
        (4, 11, None),
        (5, 12, 0),
    ]
    aligned = run(
        classifiers.align_labels,
        class_scores=records("score_id specimen_id predicted", *scores),
        specimens=records("specimen_id label", (11, None), (10, 0)),
    )
    expected = [
        (0, "correct"),
        (0, "wrong"),
        (0, "no_prediction"),
        (None, "no_label"),
        (None, "no_specimen"),
    ]
    assert collect_sorted_tuples(aligned, "score_id", "label", "outcome") == [
        (n, *row) for n, row in enumerate(expected, start=1)
    ]


def test_model_uris_resolve_to_latest_ready_model_and_version(run):
    requests = [
        (1, "runs:/r/m"),
        (1, "runs:/r/m"),
        (2, "runs:/r/m"),
        (3, "runs:/r/M"),
        (4, "runs://m"),
        (5, None),
    ]
    models = [
        ("a", "r", "m", "A", 2, at(1)),
        ("b", "r", "m", "B", 2, at(1)),
        ("c", "r", "m", "C", 3, at(2)),
    ]
    versions = [
        ("x", 9, "b", at(1)),
        ("X", 1, "b", at(1)),
        ("X", 2, "b", at(1)),
        ("A", 5, "b", at(0)),
    ]
    resolved = run(
        serving.resolve_models,
        scoring_requests=records("request_id model_uri", *requests),
        logged_models=records(
            "model_id run_id model_name artifact_location status created_at", *models
        ),
        model_versions=records(
            "registered_name version_no model_id created_at", *versions
        ),
    )
    assert collect_sorted_tuples(resolved) == [
        ("runs://m", 1, "malformed", None, None, None, None),
        ("runs:/r/M", 1, "not_found", None, None, None, None),
        ("runs:/r/m", 2, "resolved", "b", "B", "X", 2),
    ]


def test_recent_runs_returns_latest_100_with_null_start_times_last(run):
    runs = [
        make_run("b", 500),
        make_run("a", 500, status=4),
        make_run("gone", 600, lifecycle_stage="deleted"),
        make_run("z", None),
    ]
    runs += [make_run(f"old{hour}", hour) for hour in range(98)] + [
        make_run("alone", None, experiment_id="2")
    ]
    points = [
        make_metric_point("a", 0.9, hour=5),
        make_metric_point("a", 0.2, step=1),
        make_metric_point("a", 1.0, "Loss"),
    ]
    points += [make_metric_point("b", 1.0), make_metric_point("b", NAN)]
    recent = run(history.recent_runs, training_runs=runs, run_metrics=points)
    actual = collect_sorted_tuples(
        recent, "experiment_id", "place", "run_id", "metric_names", "accuracy"
    )
    assert actual[:2] == [
        ("1", 1, "a", ["Loss", "accuracy"], 0.2),
        ("1", 2, "b", ["accuracy"], None),
    ]
    assert actual[99:] == [("1", 100, "old0", [], None), ("2", 1, "alone", [], None)]


def test_version_collisions_compare_parsed_version_numbers(run):
    def make_named_run(run_id: str, hour: int | None, *names: str, **overrides) -> dict:
        return make_run(
            run_id,
            hour,
            tags=entries(*(("run_name", name) for name in names)),
            **overrides,
        )

    runs = [
        make_named_run("a", None, "E v7"),
        make_named_run("c", 1, "E v8", "E v1 v+007"),
        make_named_run("b", 1, "Ever v 7 "),
    ]
    runs += [
        make_named_run("d", 0, "e v7"),
        make_named_run("e", 0, "E v7.0"),
        make_named_run("f", 0, "E v7", lifecycle_stage="deleted"),
    ]
    experiments = records("experiment_id experiment_name", ("1", "E"))
    actual = run(
        history.version_collisions,
        training_runs=[*runs, make_named_run("g", 0, "E v8")],
        experiments=experiments,
    )
    assert collect_sorted_tuples(actual) == [("1", 7, 3, ["b", "c", "a"])]


def test_leaderboard_breaks_ties_by_start_time_and_run_id(run):
    tree_params = entries(("n_estimators", "10"), ("n_estimators", " 080"))
    runs = [
        make_run("a", None),
        make_run("c", 1),
        make_run("b", 1, params=tree_params),
        make_run("failed", status=4),
        make_run("infinite"),
    ]
    points = [make_metric_point(run_id, 0.9) for run_id in "abc"] + [
        make_metric_point("failed", 1.0),
        make_metric_point("infinite", INF),
    ]
    points += [
        make_metric_point("b", NAN, "f1_score"),
        make_metric_point("b", 0.5, "training_accuracy_score"),
    ]
    runs = runs + [make_run(str(n)) for n in range(9)]
    points = points + [make_metric_point(str(n), n / 100) for n in range(9)]
    actual = collect_sorted_tuples(
        run(history.run_leaderboard, training_runs=runs, run_metrics=points)
    )
    assert "".join(row[2] for row in actual) == "bca8765432"
    assert actual[0] == ("1", 1, "b", None, " 080", 0.9, None, 0.5)


def test_param_effects_use_last_param_value_per_run(run):
    runs = [
        make_run(
            "a",
            params=entries(
                ("depth", "9"),
                ("depth", "1"),
                (None, "x"),
                ("seed", "3"),
                ("seed", None),
            ),
        ),
        make_run("b", params=entries(("depth", "1"))),
        make_run("c", params=entries(("depth", "1.0"))),
        make_run("unrated", params=entries(("depth", "1"))),
        make_run("bare"),
    ]
    points = [
        make_metric_point("a", 0.5),
        make_metric_point("a", 0.5),
        make_metric_point("b", 1.0),
        make_metric_point("c", 0.25),
        make_metric_point("bare", 1.0),
    ]
    actual = run(history.param_effects, training_runs=runs, run_metrics=points)
    assert collect_sorted_tuples(actual) == [
        ("1", "depth", "1", 2, 0.75, 1.0),
        ("1", "depth", "1.0", 1, 0.25, 0.25),
    ]


def test_retrain_outcomes_use_latest_nested_run(run):
    meter_by_run = {"worse": 1, "equal": 1, "kept": 1, "only": 2, "no meter": None}
    parent_runs = [
        make_run(run_id, meter_id=meter) for run_id, meter in meter_by_run.items()
    ]
    nested_runs = [
        ("w1", 1, "worse", 0.5),
        ("w2", 2, "worse", 4.0),
        ("w3", 2, "worse", 0.1),
        ("e", None, "equal", 1.0),
    ]
    nested_runs += [("k", 1, "kept", NAN), ("deep", 1, "k", 9.0)]
    runs = parent_runs + [
        make_run(run_id, hour, parent_run_id=parent_id)
        for run_id, hour, parent_id, _ in nested_runs
    ]
    points = [
        make_metric_point(parent_run["run_id"], 1.0, "initial_rmse")
        for parent_run in parent_runs
    ]
    points += [
        make_metric_point(run_id, rmse, "new_rmse")
        for run_id, _, _, rmse in nested_runs
    ]
    actual = run(history.retrain_outcomes, training_runs=runs, run_metrics=points)
    assert collect_sorted_tuples(actual) == [
        (1, 3, 2, 1, 1.0, 2.5),
        (2, 1, 0, 0, None, None),
    ]


def test_lineage_reports_first_broken_link(run):
    models = [
        ("m2", "good", 1),
        ("m3", "absent", 2),
        ("m4", "deleted", 2),
        ("m5", "running", 2),
        ("m6", "good", 2),
    ]
    versions = [
        ("A", version_no, f"m{version_no}", "Production") for version_no in range(1, 7)
    ]
    versions += [("A", 7, "m6", "Staging"), ("a", 1, None, "Production")]
    lineage = run(
        registry.production_lineage,
        model_versions=records("registered_name version_no model_id stage", *versions),
        logged_models=records("model_id run_id status", *models),
        training_runs=[
            make_run("good"),
            make_run("deleted", lifecycle_stage="deleted"),
            make_run("running", status=1, experiment_id="9"),
        ],
        experiments=records("experiment_id experiment_name", ("1", "E")),
    )
    assert collect_sorted_tuples(lineage) == [
        ("A", 1, "m1", None, None, "model_missing", 6),
        ("A", 2, "m2", "good", "E", "model_not_ready", 6),
        ("A", 3, "m3", "absent", None, "run_missing", 6),
        ("A", 4, "m4", "deleted", "E", "run_deleted", 6),
        ("A", 5, "m5", "running", None, "run_unfinished", 6),
        ("A", 6, "m6", "good", "E", "ok", 6),
        ("a", 1, None, None, None, "model_missing", 1),
    ]


def test_only_a_strictly_better_candidate_is_promoted(run):
    versions = [
        ("tie", 1, "good", "Production"),
        ("tie", 2, "good", "None"),
        ("tie", 3, "good", "Staging"),
    ]
    versions += [
        ("gain", 1, "poor", "Production"),
        ("gain", 2, "good", "None"),
        ("gain", 3, "nan", "None"),
    ]
    versions += [
        ("new", 1, "poor", "None"),
        ("new", 2, None, "Production"),
        ("old", 1, "good", "Archived"),
    ]
    versions_with_status = [(*version, "READY") for version in versions] + [
        ("new", 3, "good", "None", "FAILED_REGISTRATION")
    ]
    actual = run(
        registry.promotion_candidates,
        model_versions=records(
            "registered_name version_no run_id stage status", *versions_with_status
        ),
        run_metrics=[
            make_metric_point("good", 0.9),
            make_metric_point("poor", 0.5),
            make_metric_point("nan", NAN),
        ],
    )
    assert collect_sorted_tuples(actual) == [
        ("gain", 2, 0.9, 1, 0.5, True),
        ("new", 1, 0.5, None, None, True),
        ("tie", 3, 0.9, 1, 0.9, False),
    ]


def test_preview_interpolates_from_readings_beyond_row_limit(run):
    preview = run(
        series.preview_frame,
        meter_readings=make_hourly_readings(
            [0.0, *[None] * 39, 40.0], [1.0, INF], [1.0]
        ),
    )
    expected = [
        (1, hour, at(hour), hour - 1.0, float(hour)) for hour in range(1, 6)
    ] + [(2, 1, at(1), 1.0, INF)]
    assert (
        collect_sorted_tuples(
            preview, "meter_id", "place", "hour_start", "var1_lag1", "target"
        )
        == expected
    )


def test_coverage_counts_each_type_of_data_loss(run):
    rows = readings(
        (1, 0.5, 1.0, 1.5),
        (1, 0.5, 1.0, 1.6),
        (1, 1, 1.0),
        (1, 4.9, 1.0),
        (1, None, 1.0),
        (2, None, 1.0),
    )
    assert collect_sorted_tuples(run(series.series_coverage, meter_readings=rows)) == [
        (1, 5, 1, 1, 1, 5, 2, 1, False),
        (2, 1, 1, 0, 0, 0, 0, 0, False),
    ]


def test_persistence_forecast_is_evaluated_on_test_rows(run):
    rising = [float(hour) for hour in range(11)]
    constant = [2.0] * 11
    one_row = [1.0, 1.25]
    assert_same_rows(
        run(
            forecasting.persistence_degradation,
            meter_readings=make_hourly_readings(rising, constant, one_row),
        ),
        [
            (1, 3, 1.0, -0.5, 1.0, True),
            (2, 3, 0.0, 1.0, 0.0, False),
            (3, 1, 0.25, None, 0.25, False),
        ],
    )


def test_per_meter_regression_is_fitted_without_test_rows(run):
    doubling = [0.0, 1.0, 3.0, 7.0, 100.0, 0.0]
    constant = [2.0, 2.0, 4.0, 9.0]
    too_short = [1.0, 2.0]
    assert_same_rows(
        run(
            forecasting.forecast_per_series,
            meter_readings=make_hourly_readings(doubling, constant, too_short),
        ),
        [
            (1, at(4), 1.0, 2.0, 100.0, 15.0),
            (1, at(5), 1.0, 2.0, 0.0, 201.0),
            (2, at(3), 3.0, 0.0, 9.0, 3.0),
        ],
    )


def test_short_training_window_excludes_old_outlier(run):
    # Two of the 70 training rows contain the outlier, so fitting on all 70 gives y = (70 - x) / 69.
    actual = run(
        forecasting.training_length_search,
        meter_readings=make_hourly_readings([0.0, 70.0, *[0.0] * 99], [1.0, 2.0]),
    )
    assert_same_rows(
        actual,
        [
            (1, 2, 48, 0.0, 0.0),
            *[(1, days, 70, 70 / 69, 70 / 69) for days in (7, 30, 100, 500)],
        ],
    )


def test_recursive_forecast_uses_previous_prediction_as_input(run):
    actual = run(
        forecasting.recursive_forecast,
        meter_readings=make_hourly_readings([1.0, 2.0, 4.0, INF], [5.0, 3.0], [1.0]),
    )
    doubling = [
        (1, horizon, at(2 + horizon), 4.0 * 2**horizon) for horizon in range(1, 25)
    ]
    assert_same_rows(
        actual,
        doubling + [(2, horizon, at(1 + horizon), 3.0) for horizon in range(1, 25)],
    )


def forecasts(*rows: tuple) -> list[dict]:
    """Build forecast log records for meter 1 from (model, hour, predicted) tuples."""
    forecast_rows = [
        (forecast_id, 1, model, at(hour), predicted, at(0))
        for forecast_id, (model, hour, predicted) in enumerate(rows)
    ]
    return records(
        "forecast_id meter_id model_id target_hour predicted issued_at", *forecast_rows
    )


def test_degradation_baseline_uses_latest_metrics_or_defaults(run):
    points = [
        make_metric_point("r", 9.0, "initial_rmse"),
        make_metric_point("r", 2.0, "new_rmse", step=1),
        make_metric_point("r", NAN, "new_rmse", step=2),
    ]
    points += [
        make_metric_point("r", 1.0, "initial_mae"),
        make_metric_point("r", 2.0, "initial_mae"),
        make_metric_point("r", 0.0, "final_mae", step=5),
    ]
    actual = run(
        forecasting.degradation_check,
        meter_readings=make_hourly_readings([0.0]),
        forecast_log=forecasts(("lenient", 0, 2.0), ("unknown", 0, 2.0)),
        logged_models=records("model_id run_id", ("lenient", "r")),
        run_metrics=points,
    )
    assert collect_sorted_tuples(
        actual,
        "model_id",
        "r2",
        "baseline_rmse",
        "baseline_r2",
        "baseline_mae",
        "degraded",
    ) == [
        ("lenient", None, 2.0, 0.8, 2.0, False),
        ("unknown", None, 0.5, 0.8, 0.3, True),
    ]


def test_approx_quantiles_have_at_most_half_percent_rank_error(run):
    alternating = [("m", hour, (hour + 1.0) * (-1) ** hour) for hour in range(1000)]
    forecast_log = forecasts(("m", 0, 9999.0), *alternating, ("m", 1, NAN))
    meter_readings = make_hourly_readings([0.0] * 1000)
    [actual] = run(
        forecasting.approx_error_quantiles,
        meter_readings=meter_readings,
        forecast_log=forecast_log,
    ).collect()
    assert (actual.pairs, actual.max_error) == (1000, 1000)
    assert all(
        math.isclose(actual[f"p{percentile}"], 10 * percentile, abs_tol=5)
        for percentile in (50, 90, 99)
    )
