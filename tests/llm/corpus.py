"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "block",
    "row",
    "score",
    "label",
    "digest",
    "kept",
    "start",
    "length",
    "other0",
    "copy",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return with_colliding_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS]
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, with almost no vocabulary overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def read_table_rows(scale: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir(scale)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
