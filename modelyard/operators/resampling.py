"""Resample time series to hourly means.

Resampling reduces a series to at most 8,784 rows per year, regardless of its sampling rate. This
bound makes it safe for downstream steps to use a plain window or group per series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, lead, window, zeroifnull

from modelyard.functions.columns import quoted
from modelyard.functions.times import hour_start, hours, hours_between
from modelyard.operators.gaps import FILL_LIMIT, interpolate_gaps
from modelyard.operators.series import SeriesLayout

# Generate missing hours in blocks so that an outlier timestamp centuries away cannot create a huge array.
HOURS_PER_BLOCK = 10_000


def measure_means(measures: Sequence[str]) -> list[Column]:
    """Build a mean aggregate per measure, which is null if there are no values or both +inf and -inf occur."""
    return [
        expr(f"nanvl(avg({name}), NULL) AS {name}") for name in map(quoted, measures)
    ]


def hourly_means(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return the reading count and the mean of each measure per series and non-empty clock hour.

    Also supports streaming DataFrames, honouring any watermark on the time column.
    """
    return (
        layout.dated(readings)
        .groupBy(*layout.keys, window(layout.time, "1 hour"))
        .agg(count("*").alias("readings"), *measure_means(layout.measures))
        .select(
            *layout.keys,
            col("window.start").alias("hour_start"),
            "readings",
            *map(quoted, layout.measures),
        )
    )


def interpolated_hourly_means(
    readings: DataFrame, layout: SeriesLayout, limit: int = FILL_LIMIT
) -> DataFrame:
    """Compute hourly means after interpolating gaps.

    Averages ignore nulls, so interpolated values are unioned in as extra rows, which avoids a join.
    """
    valid_readings = layout.dated(readings)
    combined = valid_readings.union(interpolate_gaps(valid_readings, layout, limit))
    return combined.groupBy(
        *layout.keys, hour_start(layout.time).alias("hour_start")
    ).agg(*measure_means(layout.measures))


def with_empty_hours(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row of nulls for every missing hour between the first and last hour of each series."""
    next_hour = lead("hour_start").over(Window.partitionBy(*keys).orderBy("hour_start"))
    value_columns = [
        quoted(name) for name in hourly.columns if name not in (*keys, "hour_start")
    ]
    return (
        hourly.withColumn(
            "_empty", zeroifnull(hours_between("hour_start", next_hour) - 1)
        )
        .withColumn("_block", expr(f"explode(sequence(0L, _empty, {HOURS_PER_BLOCK}))"))
        .withColumn(
            "_offset",
            expr(
                f"explode(sequence(_block, least(_empty, _block + {HOURS_PER_BLOCK - 1})))"
            ),
        )
        .select(
            *keys,
            (col("hour_start") + hours(col("_offset"))).alias("hour_start"),
            *[
                expr(f"IF(_offset = 0, {name}, NULL) AS {name}")
                for name in value_columns
            ],
        )
    )


def dense_hourly_means(readings: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return ``hourly_means`` on a complete hourly grid, with 0 readings and null means for missing hours."""
    return with_empty_hours(hourly_means(readings, layout), layout.keys).fillna(
        {"readings": 0}
    )
