"""Tests for the jobs that evaluate, retrain and log forecasters."""

import math

import pytest
from pyspark.sql.functions import lit

from modelyard.jobs import forecasters, retraining
from modelyard.jobs.cycle import baseline_table
from modelyard.operators.splitting import split_by_time
from modelyard.plans import forecasting as queries
from modelyard.plans.forecasting_sql import REGRESSION_METRICS
from modelyard.plans.series_sql import HAS_INFINITE_FEATURES, FRAME_CTES, time_split
from modelyard.sources.schemas import FORECAST_LOG
from modelyard.storage.run_log import RunLog
from modelyard.storage.table import Table
from tests.readings import LAYOUT, SCHEMA, generate_learnable_readings, add_reading_ids
from tests.support import (
    INF,
    assert_same_rows,
    at,
    data_dir,
    make_table,
    run_sql,
    stopped_at,
    collect_sorted_tuples,
)

GOOD, NOISY, INFINITE, TINY = 1, 2, 3, 4


@pytest.fixture(scope="module")
def readings(spark):
    rows = (
        generate_learnable_readings(GOOD, 3000, 0.05)
        + generate_learnable_readings(NOISY, 600, 2.0)
        + generate_learnable_readings(TINY, 2, 0)
    )
    rows += [*generate_learnable_readings(INFINITE, 30, 0), (INFINITE, at(3), 1.0, INF)]
    return make_table(spark, SCHEMA, add_reading_ids(rows))


def train(readings, output: str, cycle_id: str):
    source = readings.withColumn("unwanted", lit(None).cast("double"))
    column_options = {
        "exclude": ["unwanted"],
        "keys": ["meter_id"],
        "row_id": "reading_id",
    }
    return retraining.train_and_retrain(source, output, cycle_id, **column_options)


@pytest.fixture(scope="module")
def trained(readings, tmp_path_factory):
    """Return the outcomes and run log of a training cycle that was interrupted, resumed and then rerun."""
    output = str(tmp_path_factory.mktemp("training"))
    with stopped_at("runs"):
        train(readings, output, "monday")
    train(readings, output, "monday")
    outcomes = {
        row.meter_id: row for row in train(readings, output, "monday").collect()
    }
    return outcomes, RunLog(readings.sparkSession, output)


def test_series_are_kept_retrained_or_rejected(spark, trained):
    outcomes, log = trained
    expected = {GOOD: "kept", NOISY: "retrained", INFINITE: "rejected"}
    assert {meter_id: row.outcome for meter_id, row in outcomes.items()} == expected
    assert outcomes[GOOD].final_rmse is None and outcomes[INFINITE].initial_rmse is None
    assert outcomes[NOISY].final_rmse not in (None, outcomes[NOISY].initial_rmse)
    quarantine = Table(spark, f"{log.folder}/cycles/train-monday/quarantine").read()
    assert collect_sorted_tuples(quarantine, "meter_id", "verdict") == [
        (INFINITE, "bad_features")
    ]


def test_each_trained_series_has_one_parent_run_and_one_nested_run(trained):
    _, log = trained
    runs = log.runs.read().selectExpr(
        "run_id", "meter_id", "parent_run_id", "parent_run_id IS NOT NULL AS nested"
    )
    assert collect_sorted_tuples(runs, "meter_id", "nested") == [
        (GOOD, False),
        (GOOD, True),
        (NOISY, False),
        (NOISY, True),
    ]
    parent_runs = collect_sorted_tuples(runs.where("NOT nested"), "meter_id", "run_id")
    assert (
        collect_sorted_tuples(runs.where("nested"), "meter_id", "parent_run_id")
        == parent_runs
    )
    rmse_metrics = log.read("metrics").join(runs, "run_id").where("metric LIKE '%rmse'")
    assert collect_sorted_tuples(rmse_metrics, "meter_id", "nested", "metric") == [
        (GOOD, False, "initial_rmse"),
        (NOISY, False, "final_rmse"),
        (NOISY, False, "initial_rmse"),
        (NOISY, True, "new_rmse"),
    ]
    assert (
        collect_sorted_tuples(log.read("params").where("key = 'features'"), "value")
        == [("var1_lag1,var2_lag1",)] * 2
    )


def test_retraining_replaces_baseline(spark, trained):
    outcomes, log = trained
    baselines = baseline_table(spark, log.folder, ["meter_id"]).read()
    assert collect_sorted_tuples(baselines, "meter_id", "rmse") == [
        (NOISY, outcomes[NOISY].final_rmse)
    ]


def test_only_degraded_series_are_retrained_and_later_cycles_use_new_baseline(
    spark, readings, output
):
    prediction_expr = "CASE meter_id WHEN 2 THEN 1.3D ELSE m1 END"
    forecasts = readings.selectExpr(
        "reading_id", "meter_id", "'m'", "dt", prediction_expr, "dt"
    ).toDF(*make_table(spark, FORECAST_LOG, []).columns)
    with stopped_at("runs"):
        retraining.evaluate_and_retrain(readings, forecasts, LAYOUT, output, "monday")
    first_cycle = retraining.evaluate_and_retrain(
        readings, forecasts, LAYOUT, output, "monday"
    )
    assert collect_sorted_tuples(first_cycle, "meter_id", "retrained") == [
        (GOOD, False),
        (NOISY, True),
    ]
    second_cycle = retraining.evaluate_and_retrain(
        readings, forecasts, LAYOUT, output, "tuesday"
    )
    assert collect_sorted_tuples(second_cycle, "meter_id", "retrained") == [
        (GOOD, False),
        (NOISY, False),
    ]
    assert collect_sorted_tuples(
        second_cycle, "meter_id", "baseline_rmse"
    ) == collect_sorted_tuples(first_cycle, "meter_id", "baseline_rmse")

    log = RunLog(spark, output)
    runs = log.runs.read().select("run_id", "meter_id")
    assert collect_sorted_tuples(runs, "meter_id") == [
        (GOOD,),
        (GOOD,),
        (NOISY,),
        (NOISY,),
    ]
    assert collect_sorted_tuples(
        log.read("models").join(runs, "run_id"), "meter_id", "model_name"
    ) == [(NOISY, "retrained_model")]
    assert collect_sorted_tuples(
        log.read("metrics").where("metric = 'new_rmse'").join(runs, "run_id"),
        "meter_id",
    ) == [(NOISY,)]


def test_trained_forecasters_outperform_persistence_baseline(spark):
    data_path = data_dir("sf0.01")
    reference_sql = f"""
        WITH {FRAME_CTES}
        SELECT meter_id, train_rows, frame_rows - train_rows, bool_or({HAS_INFINITE_FEATURES} OR isinf(target)) AS rejected,
               if(rejected, 0, sum((target - var1_lag1) ^ 2) FILTER (WHERE split = 'test')) AS squared_error
        FROM ({time_split("frame")}) WHERE train_rows > 0 GROUP BY meter_id, train_rows, frame_rows"""
    expected = run_sql(data_path, reference_sql)
    outcomes = queries.forecast_train_and_retrain(spark, data_path)
    split_sizes = outcomes.selectExpr(
        "meter_id", "train_rows", "test_rows", "outcome = 'rejected'"
    )
    assert_same_rows(split_sizes, expected.drop_columns("squared_error"))
    fitted_series = outcomes.where("outcome <> 'rejected'").collect()
    assert sum(
        row.initial_rmse**2 * row.test_rows for row in fitted_series
    ) < math.fsum(expected["squared_error"].to_pylist())
    for row in fitted_series:
        r2_below_threshold = row.initial_r2 is not None and row.initial_r2 < 0.75
        needs_retraining = (
            row.initial_rmse > 0.6 or row.initial_mae > 0.35 or r2_below_threshold
        )
        assert (
            needs_retraining
            == (row.outcome == "retrained")
            == (row.final_rmse is not None)
        )


def test_recorded_evaluations_match_computed_metrics(spark):
    data_path = data_dir("sf0.01")
    expected = []
    for row in run_sql(data_path, REGRESSION_METRICS).to_pylist():
        entries = [("param", "pairs", str(row["pairs"]), None)]
        entries += [("tag", "run_name", f"Evaluate {row['model_id']}", None)]
        entries += [
            ("metric", name, None, row[name.removesuffix("_score")])
            for name in ("rmse", "r2_score", "mae")
        ]
        expected += [(row["meter_id"], row["model_id"], *entry) for entry in entries]
    recorded = queries.record_evaluation_runs(spark, data_path)
    assert_same_rows(recorded.drop("run_id", "parent_run_id"), expected)
    for key_columns, id_column in (
        ("meter_id, model_id", "run_id"),
        ("meter_id", "parent_run_id"),
    ):
        column_sets = (key_columns, id_column, f"{key_columns}, {id_column}")
        distinct_counts = recorded.selectExpr(
            *[f"count(DISTINCT {columns})" for columns in column_sets]
        )
        assert len(set(distinct_counts.first())) == 1


def test_evaluations_are_recorded_once_per_cycle(spark, output):
    rows = [(1, "a", 1.0, 2.0), (1, "b", 1.0, 1.0)]
    pairs = make_table(
        spark,
        "meter_id bigint, model_id string, target double, prediction double",
        rows,
    )
    with stopped_at("tags"):
        retraining.record_evaluations(pairs, ["meter_id"], output, "monday")
    for cycle_id, expected_run_count in (("monday", 3), ("monday", 3), ("tuesday", 6)):
        assert (
            retraining.record_evaluations(pairs, ["meter_id"], output, cycle_id).count()
            == 10
        )
        assert RunLog(spark, output).runs.read().count() == expected_run_count
