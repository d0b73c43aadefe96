"""Time series gap detection and interpolation.

A gap is a maximal run of consecutive readings in which one measure is missing. The next valid
value can be any number of rows away, and a single series can be too large for one task. Readings
are therefore range-partitioned by series and time, which balances the tasks regardless of skew.
Each task finds the runs in its own batches (pieces), and runs that touch a batch boundary are
then merged. Later stages shuffle only the gaps, not the readings.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, least, lit, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from modelyard.functions.columns import over, quoted
from modelyard.operators.series import SeriesLayout
from modelyard.runtime.scratch import materialize_as_files

# Maximum number of rows to fill per gap.
FILL_LIMIT = 10
# Approximate number of rows a task scans for gaps at a time, which bounds its memory usage.
PIECE_ROWS = 500_000

# Interpolating from an infinite value yields NaN, so fall back to the sum of the endpoints.
# The sum is that infinity, or NaN again if the endpoints are opposite infinities.
_INTERPOLATION_EXPR = """
    CASE WHEN after IS NULL THEN before
         ELSE nanvl(before + (after - before) * (earlier_rows + row_in_run + 1) / (gap_rows + 1),
                    nanvl(before + after, NULL))
    END"""


def gap_report(
    readings: DataFrame, layout: SeriesLayout, limit: int = FILL_LIMIT
) -> DataFrame:
    """Return one row per gap and measure with its location, length and number of fillable rows.

    The ``first_<column>`` columns hold the time and id of the gap's first row, and ``last_<time>``
    holds the time of its last row.
    """
    gaps = (
        _find_missing_runs(layout.dated(readings), layout, head_rows=1)
        .groupBy(*layout.keys, "measure", "lane", "gap_no")
        .agg(
            F.min(get("head", 0)).alias("first"),
            F.max("last_time").alias("last_time"),
            F.sum("rows").alias("gap_rows"),
            F.max("before").isNull().alias("leading"),
            F.max("after").isNull().alias("trailing"),
        )
    )
    return gaps.where("gap_rows > 0").select(
        *layout.keys,
        lit(list(layout.measures))[col("measure")].alias("measure"),
        *[col("first")[name].alias(f"first_{name}") for name in reversed(layout.order)],
        col("last_time").alias(f"last_{layout.time}"),
        "gap_rows",
        when(col("leading"), "leading")
        .when(col("trailing"), "trailing")
        .otherwise("inner")
        .alias("kind"),
        when(col("leading"), 0)
        .otherwise(least("gap_rows", lit(limit)))
        .alias("fillable_rows"),
    )


def interpolate_gaps(
    dated_df: DataFrame, layout: SeriesLayout, limit: int = FILL_LIMIT
) -> DataFrame:
    """Return the interpolated values for ``layout.dated`` readings, one row per reading and measure.

    The first ``limit`` rows of each gap are interpolated linearly by row position, not by time,
    between the values on either side of the whole gap. Trailing gaps are forward-filled and leading
    gaps are left unfilled. Note that interpolation looks ahead to the first value after the gap.
    """
    return _interpolate_runs(
        _find_missing_runs(dated_df, layout, head_rows=limit), layout, limit
    )


def interpolate(
    readings: DataFrame, layout: SeriesLayout, limit: int = FILL_LIMIT
) -> DataFrame:
    """Return the dated readings with gaps filled as in ``interpolate_gaps``; unfilled values are null.

    The readings are shuffled once. Gaps contained in a batch are filled locally. Only the first
    rows of runs at batch boundaries are deferred and joined with their interpolated values.
    """
    dated_df = layout.dated(readings)
    join_keys = [*layout.keys, *layout.order]
    field_types = {
        "reading": _alias_measures_by_index(dated_df, layout).schema,
        "pending": BooleanType(),
        "run": _run_schema(dated_df, layout),
    }
    schema = StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    ).toNullable()

    def fill_batch(piece: pa.RecordBatch, offset: int) -> Iterator[pa.RecordBatch]:
        pending_mask = np.zeros(len(piece), bool)
        tables = []
        for col_index, runs in enumerate(
            _batch_missing_runs(piece, offset, layout, limit), len(join_keys)
        ):
            values, boundary_rows = _fill_inner_runs(piece[col_index], runs, offset)
            piece, pending_mask[boundary_rows] = (
                piece.set_column(col_index, piece.field(col_index).name, values),
                True,
            )
            tables.append(
                pa.table({"run": runs.filter(runs["at_edge"]).to_struct_array()})
            )
        tables.append(
            pa.table({"reading": piece.to_struct_array(), "pending": pending_mask})
        )
        return iter(
            pa.concat_tables(tables, promote_options="default")
            .select(schema.names)
            .to_batches()
        )

    materialized_df = materialize_as_files(
        _map_sorted_batches(dated_df, layout, fill_batch, schema)
    )
    resolved_df = (
        materialized_df.where("NOT pending").select("reading.*").toDF(*dated_df.columns)
    )
    pending_df = (
        materialized_df.where("pending").select("reading.*").toDF(*dated_df.columns)
    )
    fill_values_df = (
        _interpolate_runs(
            _assign_gap_ids(
                materialized_df.where("pending IS NULL").select("run.*"), layout
            ),
            layout,
            limit,
        )
        .groupBy(*join_keys)
        .agg(*[expr(f"max({name}) AS {name}") for name in map(quoted, layout.measures)])
    )
    join_condition = expr(
        " AND ".join(
            f"given.{name} <=> filled.{name}" for name in map(quoted, join_keys)
        )
    )
    interpolated_df = (
        pending_df.alias("given")
        .join(fill_values_df.alias("filled"), join_condition, "left")
        .selectExpr(
            *[f"given.{name}" for name in map(quoted, join_keys)],
            *[
                f"coalesce(given.{name}, filled.{name}) AS {name}"
                for name in map(quoted, layout.measures)
            ],
        )
    )
    return resolved_df.union(interpolated_df)


def _interpolate_runs(runs: DataFrame, layout: SeriesLayout, limit: int) -> DataFrame:
    keys = list(map(quoted, layout.keys))
    gap_keys = [*layout.keys, "measure", "lane", "gap_no"]
    gap_window = over(gap_keys, "position", whole=True)
    measure_exprs = [
        f"IF(measure = {index}, fill, NULL) AS {quoted(name)}"
        for index, name in enumerate(layout.measures)
    ]
    return (
        runs.selectExpr(
            *keys,
            "measure",
            "head",
            f"sum(rows) {over(gap_keys, 'position')} - rows AS earlier_rows",
            f"sum(rows) {gap_window} AS gap_rows",
            f"max(before) {gap_window} AS before",
            f"max(after) {gap_window} AS after",
        )
        .selectExpr("*", "posexplode(head) AS (row_in_run, reading)")
        .where(f"earlier_rows + row_in_run < {limit} AND before IS NOT NULL")
        .selectExpr("*", f"{_INTERPOLATION_EXPR} AS fill")
        .selectExpr(*keys, "reading.*", *measure_exprs)
    )


def _fill_inner_runs(
    measure: pa.Array, runs: pa.RecordBatch, offset: int
) -> tuple[pa.Array, np.ndarray]:
    """Fill the gaps fully contained in a batch, using the same logic as ``_INTERPOLATION_EXPR``.

    Return the filled measure and the indices of the first rows of the runs at the batch boundaries.
    """
    run_indices = runs["head"].value_parent_indices().to_numpy()
    position, at_edge, gap_rows, before, after = (
        runs[name].to_numpy(zero_copy_only=False)[run_indices]
        for name in ("position", "at_edge", "rows", "before", "after")
    )
    row_in_run = (
        np.arange(len(run_indices)) - runs["head"].offsets.to_numpy()[run_indices]
    )
    with np.errstate(invalid="ignore", over="ignore"):
        interpolated = before + (after - before) * (row_in_run + 1) / (gap_rows + 1)
        fill_values = np.where(
            np.isnan(after),
            before,
            np.where(np.isnan(interpolated), before + after, interpolated),
        )
    values = measure.to_numpy(zero_copy_only=False, writable=True)
    rows = position - offset + row_in_run
    values[rows[~at_edge]] = fill_values[~at_edge]
    return pa.array(values, mask=np.isnan(values)), rows[at_edge]


def _find_missing_runs(
    dated_df: DataFrame, layout: SeriesLayout, head_rows: int
) -> DataFrame:
    """Find runs of missing values. Runs in the same gap share a series, measure index, lane and gap_no.

    ``before`` and ``after`` are the values adjacent to the run, if they are in the same batch, and
    ``head`` identifies the run's first rows.
    """
    find_runs = partial(_batch_missing_runs, layout=layout, head_rows=head_rows)
    return _assign_gap_ids(
        _map_sorted_batches(dated_df, layout, find_runs, _run_schema(dated_df, layout)),
        layout,
    )


def _assign_gap_ids(runs: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Add the ``lane`` and ``gap_no`` columns that identify each run's gap.

    Each run inside a batch gets its own lane. Runs at batch boundaries share one lane, in which
    every non-null ``before`` starts a new gap.
    """
    runs = runs.selectExpr("*", "IF(at_edge, -1, position) AS lane")
    return runs.selectExpr(
        "*",
        f"count(before) {over([*layout.keys, 'measure', 'lane'], 'position')} AS gap_no",
    )


def _run_schema(dated_df: DataFrame, layout: SeriesLayout) -> StructType:
    fields = dated_df.schema.toNullable()
    return (
        StructType([fields[name] for name in layout.keys])
        .add("measure", LongType())
        .add("position", LongType())
        .add("at_edge", BooleanType())
        .add("rows", LongType())
        .add("before", DoubleType())
        .add("after", DoubleType())
        .add("head", ArrayType(StructType([fields[name] for name in layout.order])))
        .add("last_time", fields[layout.time].dataType)
    )


def _batch_missing_runs(
    piece: pa.RecordBatch, offset: int, layout: SeriesLayout, head_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch of missing-value runs per measure."""
    boundaries = _series_boundaries(piece, layout.keys)
    for measure, values in enumerate(piece.columns[-len(layout.measures) :]):
        start, stop, before, after = _find_nan_runs(
            values.to_numpy(zero_copy_only=False), boundaries
        )
        last_row = np.maximum(stop - 1, 0)
        columns = {
            **{name: piece[name].take(last_row) for name in layout.keys},
            "measure": pa.repeat(measure, len(start)),
            "position": offset + start,
            "at_edge": (start == 0) | (stop == len(piece)),
            "rows": stop - start,
            "before": pa.array(before, mask=np.isnan(before)),
            "after": pa.array(after, mask=np.isnan(after)),
            "head": _row_lists(
                piece.select(layout.order), start, np.minimum(stop - start, head_rows)
            ),
            "last_time": piece[layout.time].take(
                pa.array(last_row, mask=start == stop)
            ),
        }
        yield pa.record_batch(columns)


def _map_sorted_batches(
    dated_df: DataFrame,
    layout: SeriesLayout,
    batch_fn: Callable[[pa.RecordBatch, int], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Call ``batch_fn`` with each batch of sorted readings and the position of its first row."""
    sort_cols = [*layout.keys, *layout.order]
    batch_size = PIECE_ROWS

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Range partition ids follow the sort order, so positions increase within every series.
        offset = TaskContext.get().partitionId() << 40
        for piece in _pieces(batches, batch_size):
            yield from batch_fn(piece, offset)
            offset += len(piece) + 1

    sorted_df = (
        _alias_measures_by_index(dated_df, layout)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _alias_measures_by_index(dated_df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Rename the measure columns by index, since mapInArrow does not support dots in column names."""
    return dated_df.toDF(
        *layout.keys,
        *layout.order,
        *[f"_{index}" for index in range(len(layout.measures))],
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Combine a task's input batches into non-empty batches of about ``batch_size`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= batch_size:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def _series_boundaries(piece: pa.RecordBatch, keys: tuple[str, ...]) -> np.ndarray:
    """Return a mask of the n + 1 positions around a batch's rows, true where the series key changes."""
    boundaries = np.zeros(len(piece) + 1, bool)
    for name in keys:
        codes = piece[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        boundaries[1:-1] |= codes[1:] != codes[:-1]
    return boundaries


def _find_nan_runs(
    values: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, stop and adjacent values of each NaN run within a series.

    Both ends of the batch always get a run, possibly empty, so that their values are available
    to gaps in neighbouring batches.
    """
    missing = np.pad(np.isnan(values), 1)
    start = np.flatnonzero(missing[1:] & (boundaries | ~missing[:-1]))
    stop = np.flatnonzero(missing[:-1] & (boundaries | ~missing[1:]))
    empty_runs = np.array([0, len(values)])[~missing[[1, -2]]]
    start = np.append(start, empty_runs)
    stop = np.append(stop, empty_runs)
    padded = np.pad(values, 1, constant_values=np.nan)
    before = np.where(boundaries[start], np.nan, padded[start])
    after = np.where(boundaries[stop], np.nan, padded[stop + 1])
    return start, stop, before, after


def _row_lists(
    rows: pa.RecordBatch, start: np.ndarray, count: np.ndarray
) -> pa.ListArray:
    """Return ``count`` rows from each ``start`` index as a list of structs."""
    offsets = np.append(0, np.cumsum(count))
    row_indices = np.repeat(start - offsets[:-1], count) + np.arange(offsets[-1])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), rows.take(row_indices).to_struct_array()
    )
