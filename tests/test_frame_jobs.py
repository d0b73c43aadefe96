"""Tests for writing, incrementally refreshing and exporting feature frames."""

from unittest import mock

import numpy as np
import pytest

from modelyard.jobs import frames
from modelyard.operators import frame_updates
from modelyard.operators.audits import NonFiniteError
from modelyard.operators.frame_updates import compute_frame_changes
from modelyard.operators.framing import prepare_frame
from modelyard.runtime.scratch import Scratch, materialize
from modelyard.storage.table import DELETED_COLUMN, WEEK, Table, partition_by_week
from tests.readings import (
    LAYOUT,
    SCHEMA,
    generate_learnable_readings,
    generate_messy_readings,
    add_reading_ids,
)
from tests.support import (
    LARGE_DATA_CONF,
    INF,
    assert_same_rows,
    at,
    with_read_counter,
    make_table,
    get_executed_plan,
    settings,
    stopped_at,
    collect_sorted_tuples,
)


def test_rerun_overwrites_frame(spark, output):
    frames.write_frame(
        make_table(
            spark, SCHEMA, add_reading_ids(generate_learnable_readings(1, 9, 0))
        ),
        LAYOUT,
        output,
    )
    features_df = frames.write_frame(
        make_table(
            spark, SCHEMA, add_reading_ids(generate_learnable_readings(2, 3, 0))
        ),
        LAYOUT,
        output,
    )
    assert collect_sorted_tuples(features_df, "meter_id", "hour_start") == [
        (2, at(1)),
        (2, at(2)),
    ]


def test_incremental_refresh_matches_full_rebuild_after_failure_and_is_idempotent(
    spark, output
):
    rows = generate_messy_readings(seed=4)
    delays = (
        np.random.default_rng(4).choice([0, 30], size=len(rows), p=[0.9, 0.1]).tolist()
    )
    received_rows = [
        (*row, (row[2] or at(0)) + (at(delay) - at(0)))
        for row, delay in zip(rows, delays)
    ]
    readings_df = make_table(
        spark, f"{SCHEMA}, received_at timestamp_ntz", received_rows
    )

    frames.refresh_frame(
        readings_df, LAYOUT, output, "received_at", arrived_before=at(60)
    )
    with stopped_at("frame"):
        frames.refresh_frame(
            readings_df, LAYOUT, output, "received_at", arrived_before=at(100)
        )
    with settings(spark, LARGE_DATA_CONF):
        merged_df = frames.refresh_frame(readings_df, LAYOUT, output, "received_at")
    assert_same_rows(merged_df, prepare_frame(readings_df, LAYOUT))
    assert set(
        frames.refresh_frame(readings_df, LAYOUT, output, "received_at").inputFiles()
    ) == set(merged_df.inputFiles())


def test_merged_changes_match_full_rebuild_wherever_late_data_starts(spark):
    rng = np.random.default_rng(0)
    existing_rows = []
    late_rows = []
    for seed in range(60):
        rows = [
            (reading_id, 10 * seed + meter_id, *rest)
            for reading_id, meter_id, *rest in generate_messy_readings(seed, count=400)
        ]
        late_start = at(rng.uniform(0, 110))
        outage = at(rng.choice([0, 46, 47, 48, 49]).item()) - at(0)
        for row in (
            row
            for row in rows
            if row[2] and not late_start - outage < row[2] < late_start
        ):
            (
                late_rows
                if row[2] >= late_start and rng.random() < 0.3
                else existing_rows
            ).append(row)
    readings_df = make_table(spark, SCHEMA, existing_rows + late_rows)
    join_keys = ["meter_id", "hour_start"]
    stored_df = materialize(
        prepare_frame(make_table(spark, SCHEMA, existing_rows), LAYOUT)
    )
    changes_df = materialize(
        compute_frame_changes(
            stored_df,
            readings_df,
            make_table(spark, SCHEMA, late_rows),
            LAYOUT,
            Scratch(spark),
        )
    )
    merged_df = stored_df.join(changes_df, join_keys, "left_anti").union(
        changes_df.where(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
    )
    assert_same_rows(merged_df, prepare_frame(readings_df, LAYOUT))


def test_late_readings_insert_update_and_delete_only_affected_rows(spark):
    values = [1.0, 2.0, 3.0, 4.0, None, None]
    existing_rows = [
        (meter_id, at(hour), value, 0.0)
        for meter_id in (1, 2)
        for hour, value in enumerate(values)
    ]
    existing_rows += [(3, at(0), 1.0, 0.0), (3, at(1), INF, 0.0)]
    rows = add_reading_ids(
        [*existing_rows, (1, at(6), 7.0, 0.0), (3, at(1), -INF, 0.0)]
    )
    readings_df = make_table(spark, SCHEMA, rows)
    stored_df = prepare_frame(make_table(spark, SCHEMA, rows[:-2]), LAYOUT)
    changes_df = compute_frame_changes(
        stored_df,
        readings_df,
        make_table(spark, SCHEMA, rows[-2:]),
        LAYOUT,
        Scratch(spark),
    )
    assert collect_sorted_tuples(
        changes_df, "meter_id", "hour_start", DELETED_COLUMN, "target"
    ) == [
        (1, at(4), False, 5.0),
        (1, at(5), False, 6.0),
        (1, at(6), False, 7.0),
        (3, at(1), True, None),
    ]


def test_readings_are_scanned_once_to_find_rebuild_start_and_once_to_rebuild(spark):
    rows = add_reading_ids(generate_learnable_readings(1, 100, 0))
    stored_df = prepare_frame(make_table(spark, SCHEMA, rows[:-1]), LAYOUT)
    late_df = make_table(spark, SCHEMA, rows[-1:])
    readings_df, rows_read = with_read_counter(make_table(spark, SCHEMA, rows))
    assert collect_sorted_tuples(
        compute_frame_changes(stored_df, readings_df, late_df, LAYOUT, Scratch(spark)),
        "hour_start",
    ) == [(at(99),)]
    assert rows_read.value == 2 * len(rows)


def test_older_partitions_are_scanned_only_for_series_that_need_them(spark, output):
    inactive_meter, new_meter, active_meter = 1, 2, 3
    existing_rows = [
        (inactive_meter, at(0), 1.0, 0.0),
        (inactive_meter, at(1), None, 0.0),
        (None, at(0), 9.0, 9.0),
        (active_meter, None, 9.0, 9.0),
    ]
    existing_rows += [(active_meter, at(hour), 4.0, 0.0) for hour in (0, 1, 900, 999)]
    late_rows = [
        (inactive_meter, at(1000), 3.0, 0.0),
        (new_meter, at(999), 5.0, 0.0),
        (new_meter, at(1000), 6.0, 0.0),
    ]
    rows = add_reading_ids(
        [
            *existing_rows,
            *late_rows,
            (None, at(1000), 9.0, 9.0),
            (active_meter, at(1000), 7.0, 0.0),
        ]
    )
    rows.append(rows[-1])
    readings_table = Table(
        spark, f"{output}/readings", ["meter_id"], partition_by_week("dt")
    )
    readings_table.replace(make_table(spark, SCHEMA, rows))
    frame_table = frames.frame_table(spark, output, LAYOUT)
    late_df = make_table(spark, SCHEMA, rows[len(existing_rows) :])
    frame_table.replace(
        prepare_frame(make_table(spark, SCHEMA, rows[: len(existing_rows)]), LAYOUT)
    )

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with mock.patch.object(frame_updates, "materialize", lambda df: df):
            changes_df = compute_frame_changes(
                frame_table.scan(),
                readings_table.scan(),
                late_df,
                LAYOUT,
                Scratch(spark),
            )
        scans = [
            line
            for line in get_executed_plan(changes_df).splitlines()
            if "FileScan" in line and WEEK in line
        ]
    filters = [
        scan.split("PartitionFilters")[1].split("PushedFilters") for scan in scans
    ]
    assert filters and all(
        ">=" in partition_filters or "In(meter_id, [1,2])" in pushed_filters
        for partition_filters, pushed_filters in filters
    )
    assert collect_sorted_tuples(
        changes_df, "meter_id", "hour_start", "target", DELETED_COLUMN
    ) == [
        (inactive_meter, at(1), 2.0, False),
        (new_meter, at(1000), 6.0, False),
        (active_meter, at(1000), 7.0, False),
    ]


def test_exported_tensors_are_partitioned_by_split(spark, output):
    samples_df = frames.export_tensors(
        make_table(
            spark, SCHEMA, add_reading_ids(generate_learnable_readings(1, 11, 0))
        ),
        LAYOUT,
        output,
    )
    test_files = [path for path in samples_df.inputFiles() if "/split=test/" in path]
    assert collect_sorted_tuples(spark.read.parquet(*test_files), "hour_start") == [
        (at(8),),
        (at(9),),
        (at(10),),
    ]


def test_strict_audit_raises_on_non_finite_values(spark):
    readings_df = make_table(
        spark, SCHEMA, add_reading_ids([(1, at(0), 1.0, 1.0), (1, at(1), INF, 1.0)])
    )
    with pytest.raises(NonFiniteError, match="target"):
        frames.audit_readings(readings_df, LAYOUT, strict=True)
