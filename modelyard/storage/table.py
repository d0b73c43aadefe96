"""Output tables stored as plain Parquet directories with crash-safe writes.

Any Parquet reader can read a table's directory. A write stages its files in a hidden directory and
then publishes a small commit record, which is the only atomic step. After the commit, new files are
moved into place and replaced files are archived; if the job stops during these moves, they are completed
the next time the table is opened. No files are deleted. A table supports one writer at a time, and a
DataFrame must be re-read after any of its underlying files are replaced.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from modelyard.functions.columns import as_column, quoted
from modelyard.runtime.files import HadoopFolder
from modelyard.runtime.scratch import materialize

# Tombstone flag: upserting a row with this flag set deletes its key from the table.
DELETED_COLUMN = "_deleted"
WEEK, BUCKET = "stored_week", "stored_bucket"
DEFAULT_NUM_BUCKETS = 16

CommitMetadata = Mapping[str, str | int]


class Partitioning(NamedTuple):
    """A table's partition column, with a SQL expression to derive it if it is not an input column."""

    column: str
    derived_by: str | None = None


def partition_by_week(timestamp_col: str) -> Partitioning:
    return Partitioning(WEEK, f"trunc(date({quoted(timestamp_col)}), 'week')")


def partition_by_hash(
    key_col: str, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> Partitioning:
    return Partitioning(BUCKET, f"pmod(hash({quoted(key_col)}), {num_buckets})")


class Table:
    """A Parquet table at ``path``; rows with the same non-null ``key`` share a partition and are upserted together.

    Every write accepts ``notes``: small metadata values, such as input offsets, that
    are committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Partitioning | str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._declared = (
            Partitioning(partition_by)
            if isinstance(partition_by, str)
            else partition_by
        )
        self._partitioning = self._declared
        self._folder, self._commits = HadoopFolder(spark, self.path), HadoopFolder(
            spark, f"{self.path}/_commits"
        )
        self._commit = {"number": 0, "notes": {}}

    def exists(self) -> bool:
        return self._latest()["number"] > 0

    @property
    def notes(self) -> CommitMetadata:
        return self._latest()["notes"]

    def scan(self) -> DataFrame:
        """Read all stored columns, including any derived partition column, to allow partition pruning."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        schema = StructType.fromJson(self._commit["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .selectExpr(*map(quoted, schema.names))
        )

    def read(self) -> DataFrame:
        return self.scan().drop(WEEK, BUCKET)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` would be written to."""
        return self._within(self._partitions_of(df))

    def read_or_create(self, df: DataFrame) -> DataFrame:
        """Read the table, creating it from ``df`` if it does not exist."""
        if not self.exists():
            self.replace(df)
        return self.read()

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        replaced_paths = self._folder.names() if self.exists() else []
        self._partitioning = self._declared
        self._write(df, notes, replaced_paths, keep_columns=False)

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append rows without rewriting existing files. New columns are allowed, but type changes are not."""
        self._write(df, notes, [], keep_columns=self.exists())

    def upsert(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Replace all rows whose key appears in ``df`` and insert new keys, rewriting only the affected partitions."""
        changes_df = materialize(df)
        if not self.exists():
            self.replace(_drop_deleted_rows(changes_df), notes)
            return
        if not self.key:
            raise ValueError(f"Upserting into {self.path} needs a key.")
        if self._partitioning:
            partition_values = self._partitions_of(changes_df)
            catalog_utils = (
                self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
            )
            affected_paths = {
                catalog_utils.getPartitionPathString(self._partitioning.column, value)
                for value in partition_values
            }
            existing_df = self._within(partition_values)
            replaced_paths = sorted(affected_paths.intersection(self._folder.names()))
        else:
            existing_df = self.read()
            replaced_paths = self._folder.names()
        unchanged_df = existing_df.join(changes_df, self.key, "left_anti").selectExpr(
            *map(quoted, existing_df.columns)
        )
        self._write(
            unchanged_df.unionByName(
                _drop_deleted_rows(changes_df), allowMissingColumns=True
            ),
            notes,
            replaced_paths,
            keep_columns=True,
        )

    def _partitions_of(self, df: DataFrame) -> list[str | None]:
        partition_col, partition_expr = self._partitioning
        return [
            value
            for (value,) in df.selectExpr(
                f"string({partition_expr or quoted(partition_col)})"
            )
            .distinct()
            .collect()
        ]

    def _within(self, partition_values: list[str | None]) -> DataFrame:
        df = self.scan()
        partition_col = col(self._partitioning.column).cast("string")
        return df.where(
            partition_col.isin(partition_values)
            | partition_col.isNull() & lit(None in partition_values)
        ).drop(WEEK, BUCKET)

    def _write(
        self,
        df: DataFrame,
        notes: CommitMetadata | None,
        replaced_paths: list[str],
        keep_columns: bool,
    ) -> None:
        if not self.exists() and self._folder.names():
            raise FileExistsError(f"{self.path} holds files that no job has written.")
        partition_col, partition_expr = self._partitioning or (None, None)
        if partition_expr:
            df = df.withColumn(partition_col, expr(partition_expr))
        if partition_expr or partition_col in self.key:
            # With many partitions, range partitioning limits files per partition, splits skewed ones and enables row group skipping.
            sort_cols = [
                as_column(name) for name in dict.fromkeys([partition_col, *self.key])
            ]
            num_partitions = self.spark.sparkContext.defaultParallelism
            df = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
                *sort_cols
            )
        schema = self._widened(df.schema) if keep_columns else df.schema
        staging_dir = f"_writes/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{staging_dir}/new", partitionBy=partition_col)
        self._publish(
            notes, schema=schema.jsonValue(), draft=staging_dir, replaced=replaced_paths
        )
        self._latest()

    def _widened(self, incoming_schema: StructType) -> StructType:
        schema = StructType.fromJson(self._commit["schema"])
        for field in incoming_schema:
            if field.name not in schema.names:
                schema.add(field)
            elif (
                existing_type := schema[field.name].dataType.simpleString()
            ) != field.dataType.simpleString():
                raise TypeError(
                    f"Column {field.name} of {self.path} is {existing_type}, not {field.dataType.simpleString()}."
                )
        return schema

    def _publish(self, notes: CommitMetadata | None, **commit_fields) -> None:
        commit_number = self._commit["number"] + 1
        notes = {**self._commit["notes"], **(notes or {})}
        commit = {
            "number": commit_number,
            "notes": notes,
            "partitioning": self._partitioning,
            **commit_fields,
        }
        self._commits.publish_text(
            _format_commit_filename(commit_number), json.dumps(commit)
        )

    def _latest(self) -> dict:
        """Return the latest commit after completing any pending file moves."""
        if self._commits.contains(_format_commit_filename(self._commit["number"] + 1)):
            commit = json.loads(self._commits.read_text(self._newest_commit_name()))
            self._put_in_place(commit["draft"], commit["replaced"])
            self._commit, self._partitioning = commit, commit[
                "partitioning"
            ] and Partitioning(*commit["partitioning"])
        return self._commit

    def _newest_commit_name(self) -> str:
        """Return the latest commit's filename, listing the directory only when more than one commit behind."""
        next_name, after_next_name = (
            _format_commit_filename(self._commit["number"] + offset)
            for offset in (1, 2)
        )
        return (
            self._commits.names()[-1]
            if self._commits.contains(after_next_name)
            else next_name
        )

    def _put_in_place(self, staging_dir: str, replaced_paths: list[str]) -> None:
        """Swap in the staged files. Each step is idempotent, and the last marks the commit as complete."""
        if not self._folder.contains(f"{staging_dir}/new"):
            return
        for name in replaced_paths:
            if not self._folder.contains(f"{staging_dir}/old/{name}"):
                self._folder.move(name, f"{staging_dir}/old/{name}")
        self._folder.move_contents(f"{staging_dir}/new", ".")
        self._folder.move(f"{staging_dir}/new", f"{staging_dir}/done")


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return (
        df.where(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)
        if DELETED_COLUMN in df.columns
        else df
    )


def _format_commit_filename(commit_number: int) -> str:
    return f"{commit_number:010d}.json"
