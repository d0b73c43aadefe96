"""Queries that train, apply and evaluate the meters' next-hour forecasters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.jobs import forecasters, retraining
from modelyard.operators import forecast_errors, linear, regression
from modelyard.operators.logged_metrics import recorded_baselines
from modelyard.plans.catalog import EXCLUDED_MEASURE, METERS, METER_FEATURES
from modelyard.plans.series import (
    read_readings_with_inferred_schema,
    finite_frame,
    read_readings,
    split_frame,
)
from modelyard.runtime.scratch import new_scratch_path
from modelyard.sources.tables import read_table

MODEL_KEYS = ("meter_id", "model_id")
TRAINING_DAYS = (2, 7, 30, 100, 500)


def read_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the logged forecasts to the actual meter readings."""
    forecasts = read_table(spark, data_dir, "forecast_log")
    return forecast_errors.join_forecasts_to_actuals(
        forecasts, read_readings(spark, data_dir), METERS
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, R-squared and MAE for each deployed model."""
    return regression.regression_metrics(
        read_forecast_pairs(spark, data_dir), MODEL_KEYS
    )


def degradation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deployed models that have degraded relative to the baseline metrics recorded at training time."""
    models = read_table(spark, data_dir, "logged_models")
    run_metrics = read_table(spark, data_dir, "run_metrics")
    metrics = regression_metrics(spark, data_dir).drop("pairs")
    return regression.check_against_baselines(
        metrics, recorded_baselines(models, run_metrics), ["model_id"]
    )


def persistence_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag meters whose persistence forecast (the previous hour's value) breaches the degradation thresholds."""
    forecasts = (
        split_frame(spark, data_dir)
        .where("split = 'test'")
        .withColumn("prediction", col(linear.LAST_VALUE))
    )
    metrics = regression.regression_metrics(forecasts, METERS.keys).withColumnRenamed(
        "pairs", "test_rows"
    )
    return metrics.withColumn("degraded", regression.is_degraded())


def rolling_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and day over a trailing seven-day window."""
    metrics = forecast_errors.rolling_metrics(
        read_forecast_pairs(spark, data_dir), MODEL_KEYS
    )
    return metrics.withColumn("degraded", regression.is_degraded())


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's models pairwise on the hours that both forecast."""
    return forecast_errors.compare_models(
        read_forecast_pairs(spark, data_dir), METERS.keys
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of each model's absolute error."""
    return forecast_errors.error_quantiles(
        read_forecast_pairs(spark, data_dir), MODEL_KEYS
    )


def record_evaluation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each model's evaluation as a nested run and read it back."""
    pairs = read_forecast_pairs(spark, data_dir)
    return retraining.record_evaluations(
        pairs, METERS.keys, new_scratch_path(spark, "evaluations"), cycle_id="first"
    )


def evaluate_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each meter's production forecasts, retrain degraded models and update their baselines."""
    readings = read_readings(spark, data_dir)
    forecasts = read_table(spark, data_dir, "forecast_log")
    return retraining.evaluate_and_retrain(
        readings, forecasts, METERS, new_scratch_path(spark, "checks"), cycle_id="first"
    )


def forecast_train_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forecaster per meter from raw readings, evaluate it and retrain it if it is degraded."""
    return retraining.train_and_retrain(
        read_readings_with_inferred_schema(spark, data_dir),
        new_scratch_path(spark, "training"),
        cycle_id="first",
        exclude=[EXCLUDED_MEASURE],
        keys=METERS.keys,
        row_id=METERS.row_id,
    )


def forecast_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test hours with a separate linear model for each meter."""
    forecasts = forecasters.forecast_with_linear_models(
        split_frame(spark, data_dir), METERS.keys, new_scratch_path(spark, "lines")
    )
    return forecasts.select(
        "meter_id", "hour_start", "intercept", "slope", "target", "prediction"
    )


def forecast_pooled_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one pooled linear model on all meters and compute its test metrics per meter."""
    split_df = split_frame(spark, data_dir)
    output_dir = new_scratch_path(spark, "pooled")
    forecasts = forecasters.forecast_with_pooled_model(
        split_df, METER_FEATURES, output_dir
    )
    return regression.regression_metrics(forecasts, METERS.keys).withColumnRenamed(
        "pairs", "test_rows"
    )


def forecast_fleet_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all test hours with one neural network trained on all meters with early stopping."""
    split_df = split_frame(spark, data_dir)
    output_dir = new_scratch_path(spark, "fleet")
    forecasts = forecasters.forecast_with_fleet_network(
        split_df, METER_FEATURES, output_dir
    )
    return forecasts.select("meter_id", "hour_start", "target", "prediction")


def batch_score_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every preprocessed hour with the meter's latest saved neural network."""
    runs = read_table(spark, data_dir, "training_runs")
    models = read_table(spark, data_dir, "logged_models")
    readings = read_readings(spark, data_dir)
    return forecasters.forecast_with_saved_networks(
        readings, METERS, runs, models, new_scratch_path(spark, "forecasts")
    )


def training_length_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's test error for several training window lengths."""
    return linear.search_training_length(
        split_frame(spark, data_dir), METERS.keys, TRAINING_DAYS
    )


def walk_forward_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the evaluate-and-retrain loop week by week over each meter's history."""
    return forecasters.replay_retraining(
        finite_frame(spark, data_dir), METERS.keys, new_scratch_path(spark, "walk")
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 24 hours after each meter's last observation, feeding each prediction back as input."""
    return linear.forecast_ahead(finite_frame(spark, data_dir), METERS.keys, horizon=24)
