"""Compute incremental updates to a stored frame from newly arrived readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from modelyard.functions.columns import as_column, quoted
from modelyard.functions.times import hour_start, week_start
from modelyard.operators.framing import feature_names, prepare_frame
from modelyard.operators.joins import skew_safe_join
from modelyard.operators.series import SeriesLayout
from modelyard.runtime.scratch import Scratch, materialize
from modelyard.storage.table import DELETED_COLUMN, WEEK

# A rebuild starts from the last complete reading this many hours older than the new readings. The search
# starts in the week before the earliest such cutoff; a series with no match there is read in full.
LOOKBACK_HOURS = 48
# Maximum number of full-history series to push down as an IN filter, which lets the scan skip other series.
MAX_SERIES_IN_FILTER = 1000


def compute_frame_changes(
    stored_frame: DataFrame,
    readings: DataFrame,
    new_readings: DataFrame,
    layout: SeriesLayout,
    scratch: Scratch,
) -> DataFrame:
    """Return the upserts and deletes that bring ``stored_frame`` up to date with ``readings``.

    ``new_readings`` is the subset of ``readings`` not yet reflected in ``stored_frame``. Only the affected
    series are recomputed, starting at the first hour that could have changed. Both tables are filtered
    on a literal start date, which enables partition pruning if they are partitioned by week.
    """
    if not layout.keys:
        raise ValueError(
            "Updating a frame needs a series key; give a single series a constant one."
        )
    keys = list(layout.keys)
    row_key = [*layout.keys, "hour_start"]
    time_col = quoted(layout.time)
    affected_series = scratch.store(
        new_readings.groupBy(keys).agg(expr(f"min({time_col}) AS first_new")).dropna()
    )
    start_date = affected_series.agg(
        week_start(expr(f"min(first_new) - INTERVAL {LOOKBACK_HOURS} HOURS")) - 7
    ).first()[0]

    def is_recent(df: DataFrame, column: str) -> Column:
        start_time = lit(start_date).cast(df.schema[column].dataType)
        return (
            col(WEEK) >= start_date
            if WEEK in df.columns
            else as_column(column) >= start_time
        )

    recent_readings = layout.dated(readings.where(is_recent(readings, layout.time)))
    scope = scratch.store(_rebuild_scope(recent_readings, affected_series, layout))
    full_scan_keys = (
        scope.where("read_from IS NULL")
        .select(keys[0])
        .limit(MAX_SERIES_IN_FILTER + 1)
        .toArrow()[0]
        .to_pylist()
    )

    def prune_scan(df: DataFrame, column: str) -> DataFrame:
        if len(full_scan_keys) > MAX_SERIES_IN_FILTER:
            return df
        time_filter = is_recent(df, column)
        key_filter = col(keys[0]).isin(full_scan_keys) if full_scan_keys else lit(False)
        if WEEK not in df.columns:
            return df.where(time_filter | key_filter)
        # An OR across the week partition column and a data column prevents both partition pruning
        # and row group skipping, so scan separately for each predicate.
        return df.where(time_filter).union(df.where(~time_filter & key_filter))

    def select_in_scope(frame: DataFrame, alias: str) -> DataFrame:
        scoped_df = frame.join(scope, keys).where(
            "rebuild_from IS NULL OR hour_start >= rebuild_from"
        )
        return scoped_df.select(
            *row_key, struct(*feature_names(layout), "target").alias(alias)
        )

    source_df = skew_safe_join(
        layout.dated(prune_scan(readings, layout.time)),
        scope,
        keys,
        layout.order,
        "inner",
    )
    # Materialize because preparing a frame takes three passes, each of which would repeat the scan and join.
    source_df = materialize(
        source_df.where(f"read_from IS NULL OR {time_col} >= read_from").drop(
            "read_from", "rebuild_from"
        )
    )
    return (
        select_in_scope(prepare_frame(source_df, layout), "new")
        .join(
            select_in_scope(prune_scan(stored_frame, "hour_start"), "old"),
            row_key,
            "full",
        )
        .where("NOT (new <=> old)")
        .select(*row_key, "new.*", col("new").isNull().alias(DELETED_COLUMN))
    )


def _rebuild_scope(
    dated_readings: DataFrame, affected_series: DataFrame, layout: SeriesLayout
) -> DataFrame:
    """Return the first hour to rebuild and first timestamp to read per affected series; null means full history.

    Gap filling never crosses a complete reading (one with every measure), so changes begin in the
    hour of the last complete reading before the new ones. Rebuilding that hour requires the
    previous hour, which in turn requires the readings back to an even earlier complete one.
    """
    keys = list(layout.keys)
    time_col = quoted(layout.time)
    complete_df = dated_readings.dropna(
        subset=[quoted(name) for name in layout.measures]
    ).select(*keys, *layout.order)
    boundaries = (
        skew_safe_join(complete_df, affected_series, keys, layout.order, "inner")
        .groupBy(keys)
        .agg(
            expr(f"max({time_col}) FILTER (WHERE {time_col} < first_new) AS nearest"),
            expr(
                f"max({time_col}) FILTER (WHERE {time_col} < first_new - INTERVAL {LOOKBACK_HOURS} HOURS) AS earlier"
            ),
        )
        .withColumn("rebuild_from", hour_start("nearest"))
    )
    read_from_sql = (
        "IF(earlier < rebuild_from - INTERVAL 1 HOUR, earlier, NULL) AS read_from"
    )
    return affected_series.join(boundaries, keys, "left").select(
        *keys, "rebuild_from", expr(read_from_sql)
    )
