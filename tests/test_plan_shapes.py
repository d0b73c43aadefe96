"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from modelyard.plans import (
    classifiers,
    forecasting,
    history,
    registry,
    series,
    serving,
    store,
)
from tests.support import LARGE_DATA_CONF, data_dir, settings

JVM_ONLY_QUERIES = [
    series.interpolate_limited,
    series.resample_dense,
    series.approx_measure_profile,
    forecasting.degradation_check,
    forecasting.rolling_forecast_error,
    forecasting.compare_forecast_models,
    classifiers.classification_metrics,
    classifiers.random_split,
    history.next_run_version,
    history.retrain_outcomes,
    registry.production_lineage,
    serving.conform_to_signature,
    store.artifact_inventory,
    store.run_dataset_lineage,
    store.audit_store_models,
]
PYTHON_UDF_QUERIES = [
    series.gap_report,
    series.series_coverage,
    forecasting.training_length_search,
    store.artifact_usage,
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query) -> str:
        with settings(spark, LARGE_DATA_CONF):
            query(spark, data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + PYTHON_UDF_QUERIES)
def test_plan_has_no_single_partition_cross_join_broadcast_or_non_arrow_udf(
    plan_of, query
):
    plan = plan_of(query)
    assert not re.search("SinglePartition|Cartesian|Broadcast|BatchEvalPython", plan)
    assert ("Arrow" in plan) == (query in PYTHON_UDF_QUERIES)


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (series.scan_excluding, "global_intensity"),
        (series.chronological_split, "global_intensity"),
        (forecasting.regression_metrics, "m2"),
        (serving.resolve_models, "forest"),
        (store.artifact_inventory, "file_text"),
    ],
)
def test_unused_columns_are_pruned(plan_of, query, unread):
    scans = re.findall("ReadSchema: .*", plan_of(query))
    assert scans and not any(unread in scan for scan in scans)


def test_filters_are_pushed_down_and_top_n_is_applied_before_shuffle(plan_of):
    plan = plan_of(history.run_leaderboard)
    assert "EqualTo(status,3)" in plan and "In(metric" in plan
    assert "row_number(), 10, Partial" in plan


def test_random_split_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of(classifiers.random_split)


def test_chained_lookups_have_bounded_table_scan_counts(plan_of):
    plan = plan_of(registry.production_lineage)
    assert [
        plan.count(f"/{table}.parquet")
        for table in ("experiments", "training_runs", "logged_models")
    ] == [1, 2, 2]


def test_interpolation_joins_only_chunk_boundary_readings(plan_of):
    plan_lines = plan_of(series.interpolate_limited).split("\n\n")[0].splitlines()
    first_scan_index = next(
        index for index, line in enumerate(plan_lines) if "Scan" in line
    )
    assert "Union" in plan_lines[2] and not any(
        "Exchange" in line for line in plan_lines[:first_scan_index]
    )
