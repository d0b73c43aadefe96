"""Pipeline that turns raw documents into a packing manifest of training sequences.

Each stage takes a Spark session, the documents output by the previous stage, and the directory
that contains the ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from modelyard.llm.decontamination import drop_contaminated
from modelyard.llm.near_duplicates import drop_near_duplicates
from modelyard.llm.queries import packing_manifest, training_labels
from modelyard.llm.repeated_bytes import strip_repeated_bytes
from modelyard.llm.toxicity import drop_toxic, fit_toxicity
from modelyard.runtime.scratch import materialize_as_files
from modelyard.sources.tables import read_table_with_inferred_schema


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. All others, including null and empty texts, pass through unchanged."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a lower id, and recompute ``n_chars``.

    Documents with no remaining text are dropped. A null text stays null and gets a null ``n_chars``.
    """
    return strip_repeated_bytes(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_table_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a 2,048-token sequence. A null or empty text counts as one token."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", reject_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared directory.

    All stages but the last preserve their input columns. Empty input produces empty output.
    """
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_files(stage(spark, docs, sf_dir))
    return docs
