"""Predefined corpus queries. Each takes a SparkSession and the directory containing the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from modelyard.llm.decontamination import find_benchmark_passages
from modelyard.llm.html_extraction import extract_main_text
from modelyard.llm.labelled import is_held_out
from modelyard.llm.language_id import fit_languages, identify_languages
from modelyard.llm.near_duplicates import cluster_near_duplicates
from modelyard.llm.packing import pack_pieces
from modelyard.llm.quality import fit_quality, score_quality
from modelyard.llm.repeated_bytes import remove_repeated_bytes
from modelyard.llm.repeated_words import remove_repeated_words
from modelyard.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from modelyard.llm.toxicity import fit_toxicity, score_toxicity
from modelyard.llm.vector_search import quantize, top_inner_products
from modelyard.sources.tables import read_table_with_inferred_schema

TOKENIZER_FILENAME = "word_bpe_49k.json"


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by weighted Jaccard similarity of at least 0.8 over five-word shingles."""
    return cluster_near_duplicates(
        read_table_with_inferred_schema(spark, data_dir, "documents")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    extracted = extract_main_text(
        read_table_with_inferred_schema(spark, data_dir, "pages").select(
            "page_id", "url", "html"
        )
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match."""
    docs, benchmark = (
        read_table_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    best_match_expr = (
        "array_min(transform(matches, m -> struct(m.edits, m.item_id, m.start, m.end)))"
    )
    return find_benchmark_passages(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(array_distinct(matches.item_id)) AS n_items",
        *[
            f"{best_match_expr}.{field} AS {field}"
            for field in ("item_id", "start", "end", "edits")
        ],
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout set."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    return _apply_threshold(
        score_quality(docs, fit_quality(docs, training_labels(spark, data_dir))),
        threshold=0.3,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    deduplicated = remove_repeated_words(
        read_table_with_inferred_schema(spark, data_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token ID checksum."""
    return packing_manifest(
        read_table_with_inferred_schema(spark, data_dir, "documents")
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every 20th vector, with components quantized to 1/64."""
    vectors = read_table_with_inferred_schema(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    return _apply_threshold(
        score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir))),
        threshold=0.5,
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings seen in earlier documents and hash the remaining bytes."""
    return remove_repeated_bytes(
        read_table_with_inferred_schema(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the holdout set."""
    return read_table_with_inferred_schema(spark, data_dir, "labels").where(
        ~is_held_out()
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing the token IDs with a CRC-32 to avoid shuffling them."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(TOKENIZER_FILENAME))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
