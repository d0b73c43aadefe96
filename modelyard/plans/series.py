"""Queries that prepare and profile meter readings."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from modelyard.jobs import frames
from modelyard.operators import audits, gaps, resampling
from modelyard.operators.framing import (
    filter_finite_rows,
    prepare_frame,
    build_supervised_frame,
)
from modelyard.operators.ordering import top_n_per_group
from modelyard.operators.splitting import split_by_time
from modelyard.plans.catalog import EXCLUDED_MEASURE, METERS, METER_FEATURES
from modelyard.runtime.scratch import materialize_as_files, new_scratch_path
from modelyard.sources.tables import (
    read_table_with_inferred_schema,
    read_table,
    without_columns,
)

INITIAL_LOAD_CUTOFF = datetime(2024, 9, 9)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def read_readings_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_with_inferred_schema(spark, data_dir, "meter_readings")


def finite_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each meter's supervised frame, dropping rows with infinite values."""
    return filter_finite_rows(
        prepare_frame(read_readings(spark, data_dir), METERS), METER_FEATURES
    )


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the finite frame chronologically into training and test rows."""
    return split_by_time(finite_frame(spark, data_dir), METERS.keys)


def scan_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings without the excluded measure. Names are case-sensitive and unknown ones are ignored."""
    return without_columns(
        read_readings_with_inferred_schema(spark, data_dir),
        [EXCLUDED_MEASURE, "M1", "no_such_column"],
    )


def interpolate_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped readings with up to ten rows of each gap interpolated."""
    interpolated = gaps.interpolate(read_readings(spark, data_dir), METERS)
    return interpolated.select("reading_id", "meter_id", "dt", *METERS.measures)


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps in each measure and how many of their rows can be filled."""
    return gaps.gap_report(read_readings(spark, data_dir), METERS)


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to hourly means, omitting hours with no readings."""
    return resampling.hourly_means(read_readings(spark, data_dir), METERS)


def resample_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to hourly means on a dense grid that includes hours with no readings."""
    return resampling.dense_hourly_means(read_readings(spark, data_dir), METERS)


def supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current and lag-1 means for each complete hour, so any measure can be the forecast target."""
    return build_supervised_frame(
        resampling.interpolated_hourly_means(read_readings(spark, data_dir), METERS),
        METERS,
    )


def supervised_multistep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a supervised frame with three lags and a two-hour horizon, keeping and flagging incomplete rows."""
    hourly = resampling.interpolated_hourly_means(
        read_readings(spark, data_dir), METERS
    )
    return build_supervised_frame(
        hourly, METERS, lags=3, horizon=2, drop_incomplete=False
    )


def prepare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each meter's supervised frame to a table and read it back."""
    return frames.write_frame(
        read_readings_with_inferred_schema(spark, data_dir),
        METERS,
        new_scratch_path(spark, "frame"),
    )


def prepare_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all readings as a single unkeyed series and split it chronologically."""
    frame = prepare_frame(read_readings(spark, data_dir), replace(METERS, keys=()))
    return split_by_time(frame, keys=()).drop("row_no", "train_rows")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to train or test, training on the first 500 days' worth or 70% of a shorter series."""
    return split_frame(spark, data_dir).select(
        "meter_id", "hour_start", "row_no", "split", "target"
    )


def feature_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export feature tensors for a sequence model by train/test split and read them back."""
    return frames.export_tensors(
        read_readings(spark, data_dir), METERS, new_scratch_path(spark, "tensors")
    )


def finite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag meters with an empty frame or with infinite features or targets."""
    return frames.audit_readings(read_readings(spark, data_dir), METERS)


def preview_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five frame rows for each meter."""
    preview = top_n_per_group(
        prepare_frame(read_readings(spark, data_dir), METERS),
        METERS.keys,
        ["hour_start"],
        5,
    )
    return preview.select("meter_id", "place", "hour_start", *METER_FEATURES, "target")


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each meter's data is retained after preprocessing."""
    return audits.series_coverage(
        read_readings(spark, data_dir), METERS, arrival="received_at"
    )


def approx_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw measures by month to help detect drift and failing sensors."""
    profile = audits.monthly_measure_profile(read_readings(spark, data_dir), METERS)
    return profile.withColumnRenamed("series", "meters")


def refresh_frame_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving readings into a stored frame and return it alongside its previous targets."""
    readings = read_readings(spark, data_dir)
    output_path = new_scratch_path(spark, "frame")
    initial = frames.refresh_frame(
        readings, METERS, output_path, "received_at", arrived_before=INITIAL_LOAD_CUTOFF
    )
    previous = materialize_as_files(
        initial.selectExpr("meter_id", "hour_start", "target AS previous_target")
    )
    merged = frames.refresh_frame(readings, METERS, output_path, "received_at")
    return merged.join(previous, ["meter_id", "hour_start"], "left")
