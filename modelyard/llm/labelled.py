"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    crc32,
    expr,
    lit,
    sha2,
    unhex,
    xxhash64,
)

from modelyard.llm.texts import select_id_and_text
from modelyard.operators.ordering import top_n_per_group


def is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag rows in the evaluation fold, using the CRC-32 of ``doc_id`` as a string. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(True))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and a boolean ``label``.

    Null ids and labels are ignored. An id is positive if any of its labels is 1. If an id has
    several texts, the one that sorts first is used.
    """
    matched_labels = _label_by_id(labels, label_col).join(
        docs[["doc_id"]], "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return top_n_per_group(
        select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id"),
        ["doc_id"],
        ["text"],
        1,
    ).drop("place")


def deduplicate_labels_by_text(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return the smallest labelled ``doc_id`` and the majority ``label_col`` for each distinct text.

    A text is positive if at least half of its labelled ids are. Ids with several texts are
    duplicates only if they have the same set of texts.
    """
    digests = select_id_and_text(docs).select(
        "doc_id", unhex(sha2("text", 256)).alias("digest")
    )
    labelled = digests.join(_label_by_id(labels, label_col), "doc_id")
    by_id = labelled.groupBy("doc_id", "label").agg(
        array_sort(collect_set("digest")).alias("digests")
    )
    majority_label = expr("2 * count_if(label) >= count(*)").alias("label")
    by_text = by_id.groupBy("digests").agg(
        F.min("doc_id").alias("doc_id"), majority_label
    )
    return by_text.select("doc_id", col("label").alias(label_col))


def _label_by_id(labels: DataFrame, label_col: str) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col(label_col).cast("boolean").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
