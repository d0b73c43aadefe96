"""Tests for promoting and registering model versions."""

import pytest

from modelyard.jobs import tracking
from modelyard.operators import registry
from modelyard.storage.table import Table
from tests.support import (
    LARGE_DATA_CONF,
    at,
    make_table,
    settings,
    stopped_at,
    collect_sorted_tuples,
)

VERSIONS_SCHEMA = """
    registered_name string, version_no bigint, model_id string, run_id string, stage string, status string,
    aliases array<string>, created_at timestamp_ntz, updated_at timestamp_ntz"""
REQUESTS_SCHEMA = """
    request_id bigint, kind string, target_name string, version_no bigint, stage string, model_id string,
    requested_at timestamp_ntz"""


@pytest.fixture
def versions(spark):
    stages = {1: "Production", 4: "None"}
    rows = [
        ("Bloom", version_no, "m", "r", stage, "READY", None, at(0), at(5))
        for version_no, stage in stages.items()
    ]
    return make_table(spark, VERSIONS_SCHEMA, rows)


@pytest.fixture
def models(spark):
    rows = [("m", "r", 2, "here"), ("pending", "r", 1, "there")]
    return make_table(
        spark,
        "model_id string, run_id string, status int, artifact_location string",
        rows,
    )


def make_transition_requests(spark, *transitions):
    rows = [
        (request_id, "transition", "Bloom", version, stage, None, at(hour))
        for request_id, version, stage, hour in transitions
    ]
    return make_table(spark, REQUESTS_SCHEMA, rows + rows)


def test_applies_latest_valid_transition_without_archiving_other_versions(
    spark, versions, output
):
    valid_transitions = [
        (1, 4, "Staging", 1),
        (2, 4, "PRODUCTION", 1),
        (3, 4, "Archived", 0),
    ]
    requests = make_transition_requests(
        spark,
        *valid_transitions,
        (4, 4, "Archived ", 9),
        (5, 2, "Archived", 9),
        (6, 4, None, 9),
    )
    with stopped_at("registry", after_writes=1):
        tracking.apply_transitions(versions, requests, output)
    for batch in (
        requests,
        requests,
        make_transition_requests(spark, valid_transitions[0]),
    ):
        updated_versions = tracking.apply_transitions(versions, batch, output)
        assert collect_sorted_tuples(
            updated_versions,
            "version_no",
            "moved_from",
            "stage",
            "updated_at",
            "moved_by",
        ) == [
            (1, None, "Production", at(5), None),
            (4, "None", "Production", at(1), 2),
        ]
    rejected = collect_sorted_tuples(
        Table(spark, f"{output}/rejected_transitions").read(), "request_id", "reason"
    )
    assert rejected == [
        (4, "unknown_stage"),
        (5, "unknown_version"),
        (6, "unknown_stage"),
    ]


def test_transitions_single_version_by_name(versions, output):
    assert collect_sorted_tuples(
        tracking.transition_version(versions, "Bloom", 4, "staging", output), "stage"
    ) == [("Staging",)]
    with pytest.raises(ValueError, match="cannot be moved"):
        tracking.transition_version(versions, "bloom", 4, "Staging", output)


def test_registration_increments_version_numbers_and_is_idempotent(
    spark, versions, models, output
):
    request_specs = [
        (2, "Bloom", "m", 1),
        (1, "Bloom", "m", 1),
        (3, "bloom", "m", 0),
        (3, "bloom", "m", 0),
    ]
    request_specs += [
        (4, "", "m", 0),
        (5, "Bloom", "pending", 0),
        (6, "Bloom", None, 0),
        (7, "Bloom", "m", 0),
    ]
    rows = [
        (request_id, "register", name, None, None, model_id, at(hour))
        for request_id, name, model_id, hour in request_specs
    ]
    for batch in (rows[:-1], rows, rows):
        stored_versions = tracking.register_versions(
            versions, make_table(spark, REQUESTS_SCHEMA, batch), models, output
        )
    new_versions = collect_sorted_tuples(
        stored_versions.where("registered_by IS NOT NULL"),
        "registered_name",
        "version_no",
        "registered_by",
    )
    assert new_versions == [
        ("Bloom", 5, 1),
        ("Bloom", 6, 2),
        ("Bloom", 7, 7),
        ("bloom", 1, 3),
    ]
    assert collect_sorted_tuples(
        stored_versions.where("registered_by IS NULL"), *versions.columns
    ) == collect_sorted_tuples(versions)
    rejected = collect_sorted_tuples(
        Table(spark, f"{output}/rejected_registrations").read(), "request_id", "reason"
    )
    assert rejected == [(4, "no_name"), (5, "model_not_ready"), (6, "unknown_model")]


def test_stage_history_starts_from_registry_and_skips_consecutive_duplicates(
    spark, versions
):
    requests = make_transition_requests(
        spark,
        (1, 4, "none", 1),
        (2, 4, "Staging", 2),
        (3, 4, "Archived", 2),
        (4, 4, "archived", 3),
    )
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_tuples(
            registry.stage_history(versions, requests).drop("registered_name")
        ) == [
            (1, 1, "Production", at(5), None),
            (4, 1, "None", at(5), at(2)),
            (4, 2, "Staging", at(2), at(2)),
            (4, 3, "Archived", at(2), None),
        ]


def test_search_versions_matches_exact_name(versions, models):
    matches = registry.search_versions(versions, models, "Bloom")
    assert collect_sorted_tuples(matches, "version_no", "artifact_location") == [
        (1, "here"),
        (4, "here"),
    ]
    assert registry.search_versions(versions, models, "Bloom ").isEmpty()
