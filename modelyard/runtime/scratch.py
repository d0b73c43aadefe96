"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

EVENT_WAIT_MILLIS = 2000


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root directory configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only local mode falls back to a temporary directory:
    on a cluster, that directory would not be shared between nodes.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root_dir = tempfile.mkdtemp(prefix="modelyard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so it can be reused without recomputation."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_files(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so downstream plans can use pruning and size statistics."""
    return Scratch(rows.sparkSession).store(rows)


class Scratch:
    """A unique directory under the scratch root for intermediate Parquet tables.

    When used as a context manager, it deletes its directory on exit. Otherwise the
    tables are retained so that a lazily evaluated result can still read them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
        return self.spark.read.schema(rows.schema).parquet(path)

    def store_bucketed(self, rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Write rows bucketed by ``key`` so grouping on it avoids a shuffle. No catalog entry is retained."""
        table_name = f"bucketed_{uuid.uuid4().hex}"
        writer = rows.write.format("parquet").bucketBy(num_buckets, key)
        writer.saveAsTable(
            table_name, path=f"{self._folder}/{table_name}", compression="zstd"
        )
        bucketed_df = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection, which Spark relies on to clean up unreferenced shuffle files."""
    # A query cannot be garbage collected until its listener events have been delivered.
    with suppress(Py4JJavaError):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(EVENT_WAIT_MILLIS)
    spark._jvm.System.gc()
