"""Tests for gap filling, resampling and supervised framing, checked against pandas and hand-computed results."""

from dataclasses import replace
from datetime import datetime
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, strategies
from hypothesis import settings as search_settings

from modelyard.operators import audits, framing, gaps
from modelyard.operators.framing import (
    feature_tensor,
    prepare_frame,
    build_supervised_frame,
)
from modelyard.operators.resampling import dense_hourly_means, hourly_means
from modelyard.operators.series import SeriesLayout
from modelyard.plans import series as queries
from modelyard.validation import SchemaError
from tests.readings import LAYOUT, SCHEMA, generate_messy_readings, add_reading_ids
from tests.support import (
    LARGE_DATA_CONF,
    INF,
    NAN,
    assert_same_rows,
    at,
    data_dir,
    make_table,
    settings,
    collect_sorted_tuples,
)


def interpolate_series(spark, *series) -> list[list[float | None]]:
    """Interpolate each list as a separate meter, with increasing intervals between readings."""
    rows = [
        (meter_id, at(n * n), value, None)
        for meter_id, values in enumerate(series)
        for n, value in enumerate(values)
    ]
    result = collect_sorted_tuples(
        gaps.interpolate(make_table(spark, SCHEMA, add_reading_ids(rows)), LAYOUT),
        "meter_id",
        "reading_id",
        "m1",
    )
    return [
        [value for *_, value in rows] for _, rows in groupby(result, lambda row: row[0])
    ]


def replace_nan_with_none(values) -> list[float | None]:
    return [None if pd.isna(value) else value for value in values]


def build_expected_frame_with_pandas(rows, lags: int = 1) -> list[tuple]:
    readings_pdf = pd.DataFrame(
        rows, columns=["reading_id", "meter_id", "dt", "m1", "m2"]
    ).dropna(subset="dt")
    expected = []
    for meter_id, series in readings_pdf.sort_values(["dt", "reading_id"]).groupby(
        "meter_id"
    ):
        hourly = (
            series.set_index("dt")[["m1", "m2"]]
            .interpolate(limit=10)
            .resample("h")
            .mean()
        )
        frame = (
            pd.concat([hourly.shift(lag) for lag in range(lags, -1, -1)], axis=1)
            .dropna()
            .iloc[:, :-1]
        )
        expected += [
            (meter_id, hour.to_pydatetime(), *values)
            for hour, *values in frame.itertuples()
        ]
    return expected


def test_interpolation_is_positional_and_limited_to_ten_rows(spark):
    long_gap = [0.0, *[None] * 12, 13.0]
    edge_gaps = [None, NAN, 1.0, None, 3.0, *[NAN] * 12]
    assert interpolate_series(spark, long_gap, edge_gaps, [None, NAN]) == [
        [*map(float, range(11)), None, None, 13.0],
        [None, None, 1.0, 2.0, *[3.0] * 11, None, None],
        [None, None],
    ]


def test_interpolation_propagates_infinity_except_between_opposite_infinities(spark):
    endpoints = [(INF, 1.0), (1.0, -INF), (INF, INF), (INF, -INF), (-INF, None)]
    midpoints = [
        values[1]
        for values in interpolate_series(
            spark, *[[left, None, right] for left, right in endpoints]
        )
    ]
    assert midpoints == [INF, -INF, INF, None, -INF]


series_segments = strategies.one_of(
    strategies.lists(strategies.integers(-99, 99).map(float), min_size=1, max_size=3),
    strategies.integers(1, 25).map(lambda length: [None] * length),
)
series_with_gaps = strategies.lists(series_segments, min_size=1, max_size=8).map(
    lambda segments: sum(segments, [])
)


@search_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(strategies.lists(series_with_gaps, min_size=2, max_size=5))
def test_interpolation_matches_pandas_across_partition_boundaries(spark, series):
    with settings(spark, LARGE_DATA_CONF):
        actual = interpolate_series(spark, *series)
    expected = [
        replace_nan_with_none(pd.Series(values, dtype=float).interpolate(limit=10))
        for values in series
    ]
    assert_same_rows(enumerate(actual), enumerate(expected))


@pytest.mark.parametrize("piece_rows", [1, 7])
@pytest.mark.parametrize("operator", [gaps.interpolate, gaps.gap_report, prepare_frame])
def test_gaps_are_merged_across_chunk_boundaries(
    spark, monkeypatch, operator, piece_rows
):
    readings = make_table(spark, SCHEMA, generate_messy_readings(seed=1))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_chunk_result = operator(readings, LAYOUT).toArrow()
    monkeypatch.setattr(gaps, "PIECE_ROWS", piece_rows)
    with settings(
        spark,
        {
            **LARGE_DATA_CONF,
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(piece_rows),
        },
    ):
        assert_same_rows(operator(readings, LAYOUT), single_chunk_result)


@pytest.mark.parametrize("lags", [1, 3])
def test_frame_matches_pandas(spark, lags):
    rows = [
        row
        for row in generate_messy_readings(seed=2)
        if INF not in row and -INF not in row
    ]
    assert_same_rows(
        prepare_frame(make_table(spark, SCHEMA, rows), LAYOUT, lags),
        build_expected_frame_with_pandas(rows, lags),
    )


def test_single_series_without_key_or_id_supports_special_characters_in_column_names(
    spark,
):
    rows = [(at(0), 1, "a"), (at(1), None, "b"), (at(2), 5, None)]
    readings = make_table(
        spark, "`taken at` timestamp_ntz, `power (k.W)` int, note string", rows
    )
    layout = SeriesLayout.discover(readings, time="taken at")
    assert layout.measures == ("power (k.W)",)
    assert collect_sorted_tuples(prepare_frame(readings, layout)) == [
        (at(1), 1.0, 3.0),
        (at(2), 3.0, 5.0),
    ]


def test_gap_report_classifies_leading_inner_and_trailing_gaps(spark):
    values = [None, 1.0, *[NAN] * 11, INF, None]
    rows = add_reading_ids(
        (1, at(hour), value, None) for hour, value in enumerate(values)
    )
    assert collect_sorted_tuples(
        gaps.gap_report(make_table(spark, SCHEMA, rows), LAYOUT)
    ) == [
        (1, "m1", 0, at(0), at(0), 1, "leading", 0),
        (1, "m1", 2, at(2), at(12), 11, "inner", 10),
        (1, "m1", 14, at(14), at(14), 1, "trailing", 1),
        (1, "m2", 0, at(0), at(14), 15, "leading", 0),
    ]


def test_empty_hour_stays_null_and_drops_two_frame_rows(spark):
    layout = replace(LAYOUT, measures=("m1",))
    points = [
        (0.2, 1.0),
        (0.99, 3.0),
        (1, None),
        (1.5, 5.0),
        (3, 7.0),
        (4, 9.0),
        (5, INF),
        (5, -INF),
    ]
    readings = make_table(
        spark,
        SCHEMA,
        add_reading_ids((1, at(hour), value, None) for hour, value in points),
    )
    grid = collect_sorted_tuples(
        dense_hourly_means(readings, layout), "hour_start", "readings", "m1"
    )
    assert grid == list(
        zip(map(at, range(6)), [2, 2, 0, 1, 1, 2], [2.0, 5.0, None, 7.0, 9.0, None])
    )
    assert collect_sorted_tuples(
        build_supervised_frame(hourly_means(readings, layout), layout)
    ) == [(1, at(1), 2.0, 5.0), (1, at(4), 7.0, 9.0)]


def test_hourly_grid_handles_multi_year_gaps_and_pre_epoch_timestamps(spark):
    rows = add_reading_ids(
        [
            (1, datetime(1968, 1, 1, 0, 30), 1.0, 1.0),
            (1, datetime(1971, 1, 1), 2.0, 2.0),
        ]
    )
    grid = dense_hourly_means(make_table(spark, SCHEMA, rows), LAYOUT)
    summary = grid.selectExpr(
        "count(*)", "count(DISTINCT hour_start)", "min(hour_start)", "sum(readings)"
    ).first()
    assert tuple(summary) == (1096 * 24 + 1, 1096 * 24 + 1, datetime(1968, 1, 1), 2)


def test_dropping_incomplete_rows_matches_filtering_full_grid(spark):
    hourly = hourly_means(
        make_table(spark, SCHEMA, generate_messy_readings(seed=3)), LAYOUT
    )
    full_frame = build_supervised_frame(
        hourly, LAYOUT, lags=2, horizon=3, drop_incomplete=False
    )
    assert_same_rows(
        build_supervised_frame(hourly, LAYOUT, lags=2, horizon=3),
        full_frame.where("complete").drop("complete"),
    )


@pytest.mark.parametrize("drop_incomplete", [True, False])
def test_blockwise_keyless_frame_matches_keyed_frame(
    spark, monkeypatch, drop_incomplete
):
    monkeypatch.setattr(framing, "HOURS_PER_BLOCK", 2)
    hourly = hourly_means(
        make_table(spark, SCHEMA, generate_messy_readings(seed=3)), LAYOUT
    ).where("meter_id = 1")
    keyless_frame = build_supervised_frame(
        hourly.drop("meter_id"), replace(LAYOUT, keys=()), 3, 2, drop_incomplete
    )
    assert_same_rows(
        keyless_frame,
        build_supervised_frame(hourly, LAYOUT, 3, 2, drop_incomplete).drop("meter_id"),
    )


def test_tensors_have_one_timestep_per_lag(spark):
    readings = make_table(
        spark,
        SCHEMA,
        add_reading_ids((1, at(hour), hour + 0.0, hour + 0.5) for hour in range(3)),
    )
    frame = prepare_frame(readings, LAYOUT, lags=2)
    assert collect_sorted_tuples(frame, feature_tensor(LAYOUT, lags=2), "target") == [
        ([[0.0, 0.5], [1.0, 1.5]], 2.0)
    ]


def test_frame_is_empty_without_timestamped_readings(spark):
    assert prepare_frame(
        make_table(spark, SCHEMA, [(0, 1, None, 1.0, 1.0)]), LAYOUT
    ).isEmpty()


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        (
            SCHEMA.replace("dt timestamp_ntz", "dt string"),
            "'dt' has the unusable type string",
        ),
        (SCHEMA.replace("m2 double", "m2 string"), "'m2' has the unusable type string"),
        (SCHEMA.replace("m2", "M2"), "'m2' is missing"),
    ],
)
def test_schema_error_names_invalid_column(spark, schema, complaint):
    with pytest.raises(SchemaError, match=complaint):
        prepare_frame(make_table(spark, schema, []), LAYOUT)


def test_require_finite_reports_features_before_target(spark):
    rows = [(1, at(0), 1.0, 1.0), (2, at(1), 1.0, INF), (3, at(2), NAN, INF)]
    frame = make_table(
        spark,
        "meter_id bigint, hour_start timestamp_ntz, x double, target double",
        rows,
    )
    audit = audits.audit_finite_values(frame, ["meter_id"], ["x"])
    assert collect_sorted_tuples(audit, "meter_id", "verdict") == [
        (1, "ok"),
        (2, "bad_target"),
        (3, "bad_features"),
    ]
    with pytest.raises(audits.NonFiniteError, match="features"):
        audits.require_finite(audit)
    with pytest.raises(audits.NonFiniteError, match="target"):
        audits.require_finite(audit.where("meter_id < 3"))
    audits.require_finite(audit.where("meter_id = 1"))


def test_monthly_profile_is_within_error_bounds(spark):
    data_path = data_dir("sf0.01")
    readings = pd.read_parquet(f"{data_path}/meter_readings.parquet").dropna(
        subset="dt"
    )
    readings_by_month = {
        month.start_time.date(): rows
        for month, rows in readings.groupby(readings["dt"].dt.to_period("M"))
    }
    profile = queries.approx_measure_profile(spark, data_path).collect()
    assert len(profile) == 6 * len(readings_by_month)
    for row in profile:
        month = readings_by_month[row.month_start]
        finite_readings = month[np.isfinite(month[row.measure])]
        values = np.sort(finite_readings[row.measure])
        count = len(finite_readings)
        assert (row.finite_values, row.bad_values) == (count, len(month) - count)
        assert row.meters == pytest.approx(
            finite_readings["meter_id"].nunique(), rel=0.05, abs=1
        )
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            rank_bounds = np.clip(
                [
                    np.floor((quantile - 0.002) * count),
                    np.ceil((quantile + 0.002) * count),
                ],
                1,
                count,
            ).astype(int)
            assert (
                values[rank_bounds[0] - 1] <= estimate <= values[rank_bounds[1] - 1]
                if count
                else estimate is None
            )
