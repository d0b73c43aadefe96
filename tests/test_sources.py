"""Tests for file and JDBC sources. The database is Derby, embedded in the test JVM."""

import uuid

import pytest
from modelyard.sources.tables import without_columns
from tests.support import at, make_table

SCHEMA = "id bigint, dt timestamp_ntz, m1 double, current double"


def create_database(spark, rows) -> str:
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    make_table(spark, SCHEMA, rows).write.jdbc(f"{url};create=true", "readings")
    return url


def test_without_columns_drops_only_exact_name_matches(spark):
    assert without_columns(
        make_table(spark, SCHEMA, []), ["current", "M1", "unknown"]
    ).columns == ["id", "dt", "m1"]
