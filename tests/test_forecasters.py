"""Tests for fitted forecasters against brute-force implementations and on holdout data."""

import math

import numpy as np
import pandas as pd
import pytest

from modelyard.jobs import forecasters
from modelyard.operators import networks
from modelyard.operators.external_models import apply_predictor
from modelyard.operators.framing import feature_names, prepare_frame
from modelyard.operators.splitting import split_by_time
from modelyard.plans import forecasting as queries
from modelyard.plans.catalog import METER_FEATURES
from modelyard.plans.series_sql import SPLIT_CTES
from modelyard.runtime.scratch import materialize
from modelyard.storage.table import Table
from tests.readings import LAYOUT, SCHEMA, generate_learnable_readings, add_reading_ids
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    make_table,
    read_records,
    run_sql,
    collect_sorted_tuples,
)

FEATURES = feature_names(LAYOUT)
NETWORKS_SCHEMA = """
    model_id string, run_id string, status int, created_at timestamp_ntz, head array<double>,
    layers array<array<struct<w_in: array<double>, w_cell: array<double>, w_out: array<double>>>>"""


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def frame(folder) -> pd.DataFrame:
    return run_sql(
        folder, f"WITH {SPLIT_CTES} SELECT * FROM split_frame ORDER BY meter_id, row_no"
    ).to_pandas()


@pytest.fixture(scope="module")
def curved(spark):
    """Build a train/test split with a nonlinear series, a constant series and one too short for validation."""
    rows = generate_learnable_readings(1, 3000, 0.05) + generate_learnable_readings(
        2, 3, 0.05
    )
    rows += [(3, at(hour), 0.1, 0.7) for hour in range(40)]
    return materialize(
        split_by_time(
            prepare_frame(make_table(spark, SCHEMA, add_reading_ids(rows)), LAYOUT),
            LAYOUT.keys,
        )
    )


def compute_regression_metrics(target, prediction) -> tuple[float, float | None, float]:
    error = np.asarray(target - prediction)
    r2 = (
        float(not error.any())
        if len(set(target)) == 1
        else 1 - (error**2).mean() / np.var(target)
    )
    return (
        math.sqrt((error**2).mean()),
        float(r2) if len(error) > 1 else None,
        float(np.abs(error).mean()),
    )


def test_pooled_model_matches_least_squares_on_all_training_rows(spark, folder, frame):
    design_matrix = frame[METER_FEATURES].assign(constant=1.0)
    is_train = frame["split"] == "train"
    predictions_pdf = frame.assign(
        prediction=design_matrix
        @ np.linalg.lstsq(design_matrix[is_train], frame["target"][is_train])[0]
    )
    expected = [
        (
            meter_id,
            len(meter_pdf),
            *compute_regression_metrics(meter_pdf["target"], meter_pdf["prediction"]),
        )
        for meter_id, meter_pdf in predictions_pdf[~is_train].groupby("meter_id")
    ]
    assert_same_rows(queries.forecast_pooled_linear(spark, folder), expected)


def test_walk_forward_retraining_matches_reference_loop(spark, folder, frame):
    def fit(train_pdf):
        x, y = train_pdf["var1_lag1"], train_pdf["target"]
        return np.poly1d(np.polyfit(x, y, 1) if x.nunique() > 1 else [y.mean()])

    expected = []
    for meter_id, meter_pdf in frame.assign(
        week=frame["hour_start"].dt.to_period("W").dt.start_time
    ).groupby("meter_id"):
        (_, first_week_pdf), *later_weeks = meter_pdf.groupby("week")
        model = fit(first_week_pdf)
        baseline = (0.5, 0.8, 0.3)
        for week, week_pdf in later_weeks:
            rmse, r2, mae = compute_regression_metrics(
                week_pdf["target"], model(week_pdf["var1_lag1"])
            )
            r2_degraded = (
                r2 is not None and baseline[1] is not None and r2 < baseline[1] - 0.05
            )
            retrained = (
                rmse > baseline[0] + 0.1 or r2_degraded or mae > baseline[2] + 0.05
            )
            if retrained:
                model = fit(meter_pdf[meter_pdf["week"] < week])
                baseline = compute_regression_metrics(
                    week_pdf["target"], model(week_pdf["var1_lag1"])
                )
            expected.append((meter_id, week.date(), rmse, r2, mae, retrained))
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(queries.walk_forward_retrain(spark, folder), expected)


def test_walk_forward_saves_final_model_and_baseline_per_series(spark, output):
    points = [(1, 0, 1, 2), (1, 1, 2, 4), (1, 30, 3, 9), (2, 0, 5, 5)]
    rows = [(meter_id, at(hour), float(x), float(y)) for meter_id, hour, x, y in points]
    features_df = make_table(
        spark,
        "meter_id bigint, hour_start timestamp_ntz, var1_lag1 double, target double",
        rows,
    )
    checks_df = forecasters.replay_retraining(features_df, ["meter_id"], output)
    assert collect_sorted_tuples(checks_df) == [
        (1, at(24).date(), 3.0, None, 3.0, True)
    ]
    final_models_df = Table(spark, f"{output}/final_models").read().drop("week_start")
    assert collect_sorted_tuples(final_models_df) == [
        (1, 0.0, 2.0, 3.0, None, 3.0),
        (2, 5.0, 0.0, 0.5, 0.8, 0.3),
    ]


def test_saved_network_predictions_match_numpy_forward_pass(spark, folder, frame):
    def affine(weights, inputs):
        return inputs @ weights[:-1] + weights[-1]

    def sigmoid_gate(weights, inputs):
        return np.exp(-np.logaddexp(0, -affine(weights, inputs)))

    meter_by_run = {
        run["run_id"]: run["meter_id"] for run in read_records(folder, "training_runs")
    }
    models = sorted(
        read_records(folder, "logged_models"),
        key=lambda model: (model["created_at"], model["model_id"]),
    )
    latest_model_by_meter = {
        meter_by_run.get(m["run_id"]): m
        for m in models
        if m["status"] == 2 and m["layers"] and m["head"]
    }
    expected = []
    for meter_id, meter_pdf in frame[
        frame["meter_id"].isin(latest_model_by_meter)
    ].groupby("meter_id"):
        model, x = latest_model_by_meter[meter_id], meter_pdf[METER_FEATURES].to_numpy()
        for layer in model["layers"]:
            activations = [
                sigmoid_gate(u["w_out"], x)
                * np.tanh(sigmoid_gate(u["w_in"], x) * np.tanh(affine(u["w_cell"], x)))
                for u in layer
            ]
            x = np.column_stack(activations)
        forecasts = zip(meter_pdf["hour_start"], affine(model["head"], x).tolist())
        expected += [
            (meter_id, hour.to_pydatetime(), model["model_id"], value)
            for hour, value in forecasts
        ]
    assert_same_rows(queries.batch_score_network(spark, folder), expected)


def test_series_without_a_usable_network_are_reported(spark, output):
    def make_network(model_id, run_id, hour, num_inputs):
        unit = dict.fromkeys(("w_in", "w_cell", "w_out"), [0.0] * (num_inputs + 1))
        return model_id, run_id, 2, at(hour), [1.0, float(hour)], [[unit]]

    rows = add_reading_ids(
        row
        for meter_id in (1, 2, 3)
        for row in generate_learnable_readings(meter_id, 2, 0)
    )
    runs_df = make_table(
        spark,
        "run_id string, meter_id bigint",
        [("r1", 1), ("r2", 2), ("r9", 9), ("r0", None)],
    )
    model_specs = [
        ("old", "r1", 1, 2),
        ("new", "r1", 2, 2),
        ("wide", "r2", 1, 6),
        ("idle", "r9", 1, 2),
    ]
    models_df = make_table(
        spark, NETWORKS_SCHEMA, [make_network(*spec) for spec in model_specs]
    )
    forecasts_df = forecasters.forecast_with_saved_networks(
        make_table(spark, SCHEMA, rows), LAYOUT, runs_df, models_df, output
    )
    assert collect_sorted_tuples(forecasts_df) == [(1, at(1), "new", 2.0)]
    unserved_df = Table(spark, f"{output}/unserved").read()
    assert collect_sorted_tuples(unserved_df) == [
        (2, "wide", "weights_do_not_fit"),
        (3, None, "no_model"),
    ]


def test_external_sequence_model_receives_lags_oldest_first(spark):
    class WeightedSumModel:
        def predict(self, features_pdf):
            return (
                features_pdf.to_numpy().reshape(-1, 2, 2)
                * [[1.0, 10.0], [100.0, 1000.0]]
            ).sum(axis=(1, 2))

    readings_df = make_table(
        spark,
        SCHEMA,
        add_reading_ids(
            (1, at(hour), 2.0 * hour + 1, 2.0 * hour + 2) for hour in range(4)
        ),
    )
    scored_df = apply_predictor(
        prepare_frame(readings_df, LAYOUT, lags=2),
        WeightedSumModel(),
        feature_names(LAYOUT, 2),
        "double",
    )
    assert collect_sorted_tuples(scored_df, "hour_start", "predicted") == [
        (at(2), 4321.0),
        (at(3), 6543.0),
    ]


def test_global_network_outperforms_persistence_baseline(spark, folder, frame):
    forecasts_pdf = queries.forecast_fleet_model(spark, folder).toArrow().to_pandas()
    test_pdf = frame[frame["split"] == "test"].merge(
        forecasts_pdf.drop(columns="target"), how="outer"
    )
    assert (
        len(test_pdf) == len(forecasts_pdf)
        and np.isfinite(test_pdf["prediction"]).all()
    )
    assert (
        compute_regression_metrics(test_pdf["target"], test_pdf["prediction"])[0]
        < compute_regression_metrics(test_pdf["target"], test_pdf["var1_lag1"])[0]
    )
    assert test_pdf.groupby(METER_FEATURES)["prediction"].nunique().max() == 1


def test_networks_learn_nonlinear_signal(curved):
    models_df = networks.fit_per_series(curved, LAYOUT.keys, FEATURES)
    forecasts_df = networks.predict_per_series(
        curved.where("split = 'test'"), models_df, LAYOUT.keys, FEATURES
    )
    test_pdf = forecasts_df.toArrow().to_pandas()
    metrics_by_meter = {
        meter_id: compute_regression_metrics(
            meter_pdf["target"], meter_pdf["prediction"]
        )
        for meter_id, meter_pdf in test_pdf.groupby("meter_id")
    }
    assert (
        metrics_by_meter[1][1] > 0.9
        and math.isfinite(metrics_by_meter[2][0])
        and metrics_by_meter[3][0] < 1e-12
    )


def test_distributed_training_matches_single_task_training(curved):
    series_df = curved.where("meter_id = 1")
    distributed_model = networks.fit_global_model(
        series_df.repartition(5), FEATURES
    ).first()
    single_task_model = networks.fit_per_series(
        series_df, LAYOUT.keys, FEATURES
    ).first()
    assert distributed_model["head"] == pytest.approx(
        single_task_model["head"], rel=1e-6, abs=1e-8
    )


def test_best_iteration_has_lowest_validation_loss(spark, curved, output):
    corrupted_df = curved.where("meter_id = 1").selectExpr(
        "* EXCEPT (target)", "IF(split = 'test', 1e6, target) AS target"
    )
    forecasters.forecast_with_fleet_network(corrupted_df, FEATURES, output)
    model = Table(spark, f"{output}/fleet_model").read().first()
    validation_df = corrupted_df.where(
        "split = 'train' AND row_no > train_rows - train_rows DIV 5"
    )
    scored_df = validation_df.withColumn(
        "prediction", networks.prediction_column(model, FEATURES)
    )
    loss = scored_df.selectExpr("avg(pow(target - prediction, 2))").first()[0]
    assert len(model["val_losses"]) <= 50
    assert (
        model["val_losses"][model["best_iteration"] - 1]
        == min(model["val_losses"])
        == pytest.approx(loss)
    )


def test_early_stopping_after_ten_iterations_without_improvement(curved):
    inverted_target_expr = (
        "IF(row_no > train_rows * 0.8, 2.7 - target, target) AS target"
    )
    series_df = curved.where("meter_id = 1").selectExpr(
        "* EXCEPT (target)", inverted_target_expr
    )
    model = networks.fit_per_series(series_df, LAYOUT.keys, FEATURES).first()
    assert (model["best_iteration"], len(model["val_losses"])) == (1, 11)
