"""Convert hourly time series into supervised learning frames of lagged features and a target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, sequence

from modelyard.functions.columns import over, quoted
from modelyard.functions.numeric import all_finite
from modelyard.functions.times import epoch_hour
from modelyard.operators.gaps import FILL_LIMIT
from modelyard.operators.resampling import interpolated_hourly_means, with_empty_hours
from modelyard.operators.series import SeriesLayout

HOURS_PER_BLOCK = 7 * 24


def shifted_column_names(measures: int, offset: int) -> list[str]:
    """Return each measure's column name ``offset`` hours ahead, e.g. ``var1_lag2``, ``var1_now``, ``var1_lead1``."""
    suffix = f"lag{-offset}" if offset < 0 else f"lead{offset}" if offset else "now"
    return [f"var{i}_{suffix}" for i in range(1, measures + 1)]


def feature_names(layout: SeriesLayout, lags: int = 1) -> list[str]:
    """Return a frame's feature column names, oldest lag first."""
    return [
        name
        for offset in range(-lags, 0)
        for name in shifted_column_names(len(layout.measures), offset)
    ]


def build_supervised_frame(
    hourly_df: DataFrame,
    layout: SeriesLayout,
    lags: int = 1,
    horizon: int = 1,
    drop_incomplete: bool = True,
) -> DataFrame:
    """Build columns for the means of the previous ``lags`` hours and the ``horizon`` hours starting at each hour.

    Offsets are in clock hours, not rows. Rows with missing values are dropped by default. If
    ``drop_incomplete`` is false, they are kept on a full hourly grid with a ``complete`` flag.
    """
    if lags < 0 or horizon < 1:
        raise ValueError("lags must be at least 0 and horizon at least 1")
    if not drop_incomplete:
        shifted_df = _with_shifted_columns(
            with_empty_hours(hourly_df, layout.keys), layout, lags, horizon
        ).drop("_span")
        complete_sql = " AND ".join(
            f"{name} IS NOT NULL" for name in shifted_df.columns[len(layout.keys) + 1 :]
        )
        return shifted_df.selectExpr("*", f"{complete_sql} AS complete")

    # No hourly grid is needed: a window of complete rows is valid if its hours are consecutive.
    windowed_df = _with_shifted_columns(
        hourly_df.dropna(subset=list(map(quoted, layout.measures))),
        layout,
        lags,
        horizon,
    )
    return windowed_df.where(f"_span = INTERVAL {lags + horizon - 1} HOURS").drop(
        "_span"
    )


def prepare_frame(
    readings: DataFrame,
    layout: SeriesLayout,
    lags: int = 1,
    fill_limit: int = FILL_LIMIT,
) -> DataFrame:
    """Build the training frame for forecasting models from raw readings.

    Short gaps are filled and readings are averaged by hour. Each complete hour gets the lagged
    hourly means as features and its own mean of the first measure as ``target``.
    """
    frame = build_supervised_frame(
        interpolated_hourly_means(readings, layout, fill_limit), layout, lags
    )
    return frame.selectExpr(
        *map(quoted, layout.keys),
        "hour_start",
        *feature_names(layout, lags),
        "var1_now AS target",
    )


def filter_finite_rows(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep only the rows whose features and target are all finite."""
    return frame.where(all_finite([*features, "target"]))


def feature_tensor(layout: SeriesLayout, lags: int = 1) -> Column:
    """Return a row's features as a ``[timesteps][measures]`` array, the input shape for sequence models."""
    return array(
        *[
            array(*shifted_column_names(len(layout.measures), offset))
            for offset in range(-lags, 0)
        ]
    )


def _with_shifted_columns(
    hourly_df: DataFrame, layout: SeriesLayout, lags: int, horizon: int
) -> DataFrame:
    """Build the lag and lead columns, plus the time ``_span`` between each window's first and last row."""
    over_clause = over(layout.keys or ["_block"], "hour_start")
    select_exprs = [*map(quoted, layout.keys), "hour_start"]
    for offset in range(-lags, horizon):
        for name, measure in zip(
            shifted_column_names(len(layout.measures), offset),
            map(quoted, layout.measures),
        ):
            select_exprs.append(
                f"lead({measure}, {offset}) {over_clause} AS {name}"
                if offset
                else f"{measure} AS {name}"
            )
    select_exprs.append(
        f"lead(hour_start, {horizon - 1}) {over_clause} - lag(hour_start, {lags}) {over_clause} AS _span"
    )
    if layout.keys:
        return hourly_df.selectExpr(*select_exprs)

    # A single series has no partition key, so partition it into time blocks and replicate
    # each row to every block that needs it for a lag or lead.
    def block_id(offset: int) -> Column:
        return floor((epoch_hour("hour_start") + offset) / HOURS_PER_BLOCK)

    replicated_df = hourly_df.withColumn(
        "_block", explode(sequence(block_id(1 - horizon), block_id(lags)))
    )
    return (
        replicated_df.selectExpr("_block", *select_exprs)
        .where(col("_block") == block_id(0))
        .drop("_block")
    )
