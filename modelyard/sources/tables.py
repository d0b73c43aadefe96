"""Parquet table readers."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.columns import quoted
from modelyard.sources import schemas


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table with its declared schema; columns missing from older files are null."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def without_columns(df: DataFrame, excluded_cols: Collection[str]) -> DataFrame:
    """Drop ``excluded_cols``, preserving column order; dropped columns are pruned from the scan.

    Unlike ``DataFrame.drop``, matching is case-sensitive. Unknown names are ignored.
    """
    return df.selectExpr(
        *[quoted(name) for name in df.columns if name not in excluded_cols]
    )
