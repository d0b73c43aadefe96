"""Helpers shared by the tests."""

import math
import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.storage.table import Table

NAN, INF = math.nan, math.inf
# Disable automatic broadcast joins and partition coalescing so small tables use the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def read_records(input_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts for brute-force checks."""
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def make_table(spark, schema: str, rows):
    """Create a DataFrame from tuples or dicts; missing dict keys become nulls."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def at(hours: float) -> datetime:
    """Add ``hours`` to a base timestamp shortly before daylight saving time starts in the session time zone."""
    return datetime(2024, 3, 10) + timedelta(hours=hours)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(table_name: str, after_writes: int = 0):
    """Inject and expect a failure between writing and publishing a table, after ``after_writes`` successful writes."""
    original_publish = Table._publish
    remaining_writes = [after_writes]

    def publish_or_fail(table, *args, **kwargs):
        if table.path.endswith(f"/{table_name}"):
            remaining_writes[0] -= 1
            if remaining_writes[0] < 0:
                raise SimulatedJobFailure(f"stopped at {table_name}")
        original_publish(table, *args, **kwargs)

    with mock.patch.object(Table, "_publish", publish_or_fail), pytest.raises(
        Exception, match="stopped at"
    ):
        yield


def corrupt_parquet_files(directory: str | Path) -> None:
    """Deliberately corrupt a test's own Parquet files, so that any job that reads one of them fails."""
    files = list(Path(directory).rglob("*.parquet"))
    assert files
    for path in files:
        path.write_bytes(bytes(path.stat().st_size))


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting the rows read from it across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def same(left, right) -> bool:
    """Compare values with a float tolerance, treating NaNs as equal and recursing into lists and tuples."""
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(same, left, right))
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames, Arrow tables or lists of tuples have the same rows, ignoring order."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    differences = [
        (left, right) for left, right in zip(actual, expected) if not same(left, right)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {differences[:1]}"
    assert not differences, f"{len(differences)} rows differ, such as {differences[0]}"


def assert_matches_sql(df, input_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(input_dir, query)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{format_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(rows) -> list[tuple]:
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return sorted(map(tuple, rows), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot reorder rows."""
    values = list(_flatten(row))
    non_float_key = [
        (value is not None, type(value).__name__, value)
        for value in values
        if not isinstance(value, float)
    ]
    return non_float_key, [
        (math.isnan(value), round(value, 6))
        for value in values
        if isinstance(value, float)
    ]


def _flatten(values):
    for value in values:
        if isinstance(value, dict):
            value = list(value.items())
        if isinstance(value, (list, tuple)):
            yield from _flatten(value)
        else:
            yield value
