"""Jobs that write supervised learning frames and refresh them incrementally."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from modelyard.operators.audits import audit_finite_values, require_finite
from modelyard.operators.frame_updates import compute_frame_changes
from modelyard.operators.framing import (
    feature_names,
    feature_tensor,
    filter_finite_rows,
    prepare_frame,
)
from modelyard.operators.series import SeriesLayout
from modelyard.operators.splitting import split_by_time
from modelyard.runtime.scratch import Scratch, materialize
from modelyard.storage.table import Table, partition_by_week
from modelyard.validation import TIME_TYPES, require_columns

HIGH_WATERMARK_KEY = "read_up_to"


def frame_table(spark: SparkSession, output: str, layout: SeriesLayout) -> Table:
    """Return the frame table, partitioned by week to support incremental updates."""
    return Table(
        spark,
        f"{output}/frame",
        key=[*layout.keys, "hour_start"],
        partition_by=partition_by_week("hour_start"),
    )


def write_frame(
    readings: DataFrame, layout: SeriesLayout, output: str, lags: int = 1
) -> DataFrame:
    """Build the frame and overwrite ``<output>/frame``."""
    table = Table(readings.sparkSession, f"{output}/frame")
    table.replace(prepare_frame(readings, layout, lags), {HIGH_WATERMARK_KEY: ""})
    return table.read()


def refresh_frame(
    readings: DataFrame,
    layout: SeriesLayout,
    output: str,
    arrival_col: str,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Incrementally update ``<output>/frame`` with the readings that arrived since the last refresh.

    The first call performs a full load. The high watermark of ``arrival_col`` is committed with
    the data, so a refresh is idempotent and safe to retry. If more rows can still arrive with
    the latest arrival times, use ``arrived_before`` to defer those times to a later refresh.
    """
    require_columns(readings, [arrival_col], TIME_TYPES)
    readings, layout = layout.keyed(readings)
    table = frame_table(readings.sparkSession, output, layout)
    arrival_time = col(arrival_col)
    time_type = readings.schema[arrival_col].dataType
    if arrived_before:
        readings = readings.where(
            arrival_time < lit(arrived_before.isoformat()).cast(time_type)
        )

    previous_watermark = table.notes.get(HIGH_WATERMARK_KEY)
    is_new = (
        arrival_time > lit(previous_watermark).cast(time_type)
        if previous_watermark
        else lit(True)
    )
    new_watermark = (
        readings.where(is_new).agg(F.max(arrival_time).cast("string")).first()[0]
    )
    if new_watermark:
        # A live source may grow while the job runs; every scan must see the same rows.
        readings = readings.where(arrival_time <= lit(new_watermark).cast(time_type))
    if not previous_watermark:
        table.replace(
            prepare_frame(readings, layout), {HIGH_WATERMARK_KEY: new_watermark or ""}
        )
    elif new_watermark:
        with Scratch(table.spark) as scratch:
            changes_df = compute_frame_changes(
                table.scan(), readings, readings.where(is_new), layout, scratch
            )
            table.upsert(changes_df, {HIGH_WATERMARK_KEY: new_watermark})
    return table.read()


def export_tensors(
    readings: DataFrame, layout: SeriesLayout, output: str, lags: int = 1
) -> DataFrame:
    """Write samples for a sequence model to ``<output>/samples``, partitioned by split."""
    frame = filter_finite_rows(
        prepare_frame(readings, layout, lags), feature_names(layout, lags)
    )
    samples_df = split_by_time(frame, layout.keys).select(
        *layout.keys,
        "hour_start",
        "split",
        feature_tensor(layout, lags).alias("features"),
        "target",
    )
    table = Table(readings.sparkSession, f"{output}/samples", partition_by="split")
    table.replace(samples_df)
    return table.read()


def audit_readings(
    readings: DataFrame, layout: SeriesLayout, strict: bool = False
) -> DataFrame:
    """Report which series' frames are invalid for training. If ``strict``, raise on the first failure type found."""
    audit_df = audit_finite_values(
        prepare_frame(readings, layout),
        layout.keys,
        feature_names(layout),
        series=readings,
    )
    if strict:
        audit_df = materialize(audit_df)
        require_finite(audit_df)
    return audit_df
