"""Convert caller-supplied records to DataFrames for use as job inputs."""

import time
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelyard.functions.times import utc_now


def create_single_row_df(spark: SparkSession, **values) -> DataFrame:
    """Create a single-row DataFrame from Python literals or literal columns."""
    return spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in values.items()]
    )


def create_records_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from a small batch of records to score, using the union of their keys as columns."""
    column_names = dict.fromkeys(name for record in records for name in record)
    return spark.createDataFrame(
        pa.table(
            {name: [record.get(name) for record in records] for name in column_names}
        )
    )


def create_tracking_request(
    spark: SparkSession,
    kind: str,
    target_name: str,
    version_no: int | None = None,
    stage: str | None = None,
    model_id: str | None = None,
    artifact_location: str | None = None,
) -> DataFrame:
    """Create a single experiment or registry change request with the current timestamp."""
    return create_single_row_df(
        spark,
        request_id=lit(time.time_ns()).cast("bigint"),
        kind=kind,
        target_name=target_name,
        version_no=lit(version_no).cast("bigint"),
        stage=lit(stage).cast("string"),
        model_id=lit(model_id).cast("string"),
        artifact_location=lit(artifact_location).cast("string"),
        requested_at=utc_now(),
    )
