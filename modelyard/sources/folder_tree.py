"""Distributed listing of a directory tree as a DataFrame of files.

Spark's built-in file sources skip empty files and names that start with '_' or '.', and they keep
the whole listing in one process. A run store contains such names, and millions of files.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.runtime.files import HadoopFolder
from modelyard.runtime.scratch import materialize_as_files
from modelyard.sources.records import create_single_row_df

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_folder": pa.bool_(),
    }
)
ENTRIES_PER_BATCH = 10_000
FILES_PER_READ = 100


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file's ``file_path`` (relative to ``root``), ``size_bytes`` and ``modified_at`` without opening it.

    Directories are repartitioned at each level, so a large subtree is spread across all tasks
    regardless of its depth. An empty or missing directory returns no rows.
    """
    uri = HadoopFolder(spark, root).uri()
    num_partitions = spark.sparkContext.defaultParallelism
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    folders_df = create_single_row_df(spark, file_path="")
    level_dfs = []
    while not folders_df.isEmpty():
        level_dfs.append(
            materialize_as_files(
                folders_df.repartition(num_partitions).mapInArrow(
                    partial(_list_folder_entries, uri), schema
                )
            )
        )
        folders_df = level_dfs[-1].where("is_folder").select("file_path")
    return reduce(DataFrame.union, level_dfs).where("NOT is_folder").drop("is_folder")


def with_file_text(files_df: DataFrame, root: str, should_read: Column) -> DataFrame:
    """Add ``file_text`` for files matching ``should_read``; it is null for skipped, unreadable or non-UTF-8 files."""
    uri = HadoopFolder(files_df.sparkSession, root).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for start in range(0, len(batch), FILES_PER_READ):
                chunk = batch.slice(start, FILES_PER_READ)
                texts = [
                    path and _read_text(filesystem, f"{base_path}/{path}")
                    for path in chunk["file_text"].to_pylist()
                ]
                yield chunk.drop_columns("file_text").append_column(
                    "file_text", pa.array(texts, pa.string())
                )

    paths_df = files_df.withColumn("file_text", when(should_read, col("file_path")))
    return paths_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(read_files, paths_df.schema)


def _list_folder_entries(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the immediate children of the given directories as Arrow batches."""
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    base_path = base_path.rstrip("/") + "/"

    def iter_entries(folder: str) -> Iterator[dict]:
        for info in filesystem.get_file_info(
            fs.FileSelector(base_path + folder, allow_not_found=True)
        ):
            values = (
                info.path.removeprefix(base_path),
                info.size,
                info.mtime,
                info.type == fs.FileType.Directory,
            )
            yield dict(zip(_ENTRY_SCHEMA.names, values))

    entries = (
        entry
        for batch in batches
        for folder in batch["file_path"].to_pylist()
        for entry in iter_entries(folder)
    )
    for chunk in batched(entries, ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_SCHEMA)


def _read_text(filesystem: fs.FileSystem, path: str) -> str | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read().decode()
    except (UnicodeDecodeError, FileNotFoundError, PermissionError):
        return None
