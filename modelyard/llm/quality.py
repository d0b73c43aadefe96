"""Document quality scoring with a weighted k-nearest-neighbours classifier.

Texts are compared in a latent semantic space: the leading singular vectors of the labelled texts'
TF-IDF matrix. Terms are hashed words, word shapes and shape bigrams, since low-quality text differs
from prose in capitalization, symbols and repetition more than in vocabulary.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modelyard.llm.arrays import Ragged, mix64, run_start_mask
from modelyard.llm.labelled import sample_labelled_docs
from modelyard.llm.texts import (
    select_id_and_text,
    map_texts,
    rebatch_by_size,
    split_words,
)
from modelyard.runtime.sizing import repartition_if_small

MAX_LABELLED = 8000
WORD_TERMS, SHAPE_TERMS = 512, 256
NUM_TERMS = WORD_TERMS + 2 * SHAPE_TERMS
DOCUMENTS_PER_BLOCK = 256
# Unit vectors quantized at this scale have exact float32 dot products, regardless of summation order.
_QUANTIZATION_SCALE = 2**11


class QualityModel(NamedTuple):
    """IDF weights, the latent space projection, and the training embeddings with their labels."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    dimensions: int = 48,
) -> QualityModel:
    """Fit IDF weights on all texts and embed up to ``max_labelled`` whose ``labels.quality`` is 0 or 1.

    Null labels are ignored. The stored embeddings hold at most ``max_labelled * dimensions`` values.
    """
    idf = _inverse_document_frequencies(docs)

    def encode_tf_idf(texts: pa.Array) -> pa.Array:
        return Ragged(
            _tf_idf(texts, idf).astype(np.float32).ravel(),
            np.arange(len(texts) + 1) * NUM_TERMS,
        ).to_binary()

    sample = sample_labelled_docs(docs, labels, "quality", max_labelled)
    examples = sample.select(
        "doc_id", "label", map_texts(encode_tf_idf, "binary").alias("terms")
    ).toArrow()
    examples = examples.sort_by("doc_id")
    features = (
        Ragged.from_bytes(examples["terms"])
        .values.view(np.float32)
        .reshape(-1, NUM_TERMS)
    )
    basis = np.linalg.eigh(features.T @ features).eigenvectors[:, -dimensions:]
    return QualityModel(
        idf,
        basis,
        _quantize_embeddings(features @ basis),
        examples["label"].to_numpy().astype(float),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Return ``doc_id`` and ``score`` per input row: the weighted share of label 1 among its nearest neighbours.

    Cosine similarity to every training vector is computed exactly, one block of documents at a time. A neighbour
    with similarity ``c > 0`` has weight ``c / (1.05 - c)``, and all ties for the k-th neighbour are included.
    A text with no words or no such neighbour gets the model's positive label rate, or 0.5 if the model
    is empty. IDs are passed through. Texts are not truncated; empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        idf, basis, vectors, labels = broadcast_model.value
        embeddings = _quantize_embeddings(_tf_idf(texts, idf) @ basis)
        blocks = np.split(
            embeddings, range(DOCUMENTS_PER_BLOCK, len(embeddings), DOCUMENTS_PER_BLOCK)
        )
        return pa.array(
            np.concatenate(
                [_knn_vote(block @ vectors.T, labels, neighbours) for block in blocks]
            )
        )

    return repartition_if_small(select_id_and_text(docs)).select(
        "doc_id", map_texts(score_batch, "double").alias("score")
    )


def _knn_vote(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    if not len(labels):
        return np.full(len(similarities), 0.5)
    kth = max(len(labels) - neighbours, 0)
    min_similarity = np.maximum(
        np.partition(similarities, kth, axis=1)[:, [kth]],
        np.float32(_QUANTIZATION_SCALE**-2),
    )
    row_idx, neighbour_idx = np.divmod(
        np.flatnonzero(similarities >= min_similarity), len(labels)
    )
    top_similarities = similarities[row_idx, neighbour_idx].astype(float)
    weights = top_similarities / (1.05 - top_similarities)
    total_weight, positive_weight = (
        np.bincount(row_idx, votes, len(similarities))
        for votes in (weights, weights * labels[neighbour_idx])
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(similarities), labels.mean()),
        where=total_weight > 0,
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(NUM_TERMS, np.int64)
        num_docs = np.zeros(NUM_TERMS, np.int64)
        for batch in rebatch_by_size(batches):
            doc_freq += np.count_nonzero(_term_counts(batch["text"]), axis=0)
            num_docs += len(batch)
        yield pa.record_batch(
            {"term": np.arange(NUM_TERMS), "holders": doc_freq, "documents": num_docs}
        )

    partial_counts = repartition_if_small(select_id_and_text(docs)).mapInArrow(
        count_documents, "term bigint, holders bigint, documents bigint"
    )
    weights = (
        partial_counts.groupBy("term")
        .agg(expr("1 + ln((1 + sum(documents)) / (1 + sum(holders))) AS idf"))
        .toArrow()
    )
    idf = np.ones(NUM_TERMS)
    idf[weights["term"].to_numpy()] = weights["idf"].to_numpy()
    return idf


def _term_counts(texts: pa.Array) -> np.ndarray:
    """Count hashed terms. A word shape encodes first and last byte class, a consecutive-repeat flag and a length bucket."""
    words = split_words(texts)
    byte_classes = np.minimum(np.arange(256, dtype=np.uint64), 128)
    for charset in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        byte_classes[list(charset.encode())] = ord(charset[0])
    row_idx = words.keys.owners()
    is_repeat = ~run_start_mask(row_idx, words.keys.values)
    shapes = (
        byte_classes.take(words.data[words.starts]) << 9
        | byte_classes.take(words.data[words.ends - 1]) << 1
        | is_repeat
    )
    length_buckets = np.minimum((words.ends - words.starts) >> 2, 7).view(np.uint64)
    terms = (
        words.keys.values % WORD_TERMS,
        WORD_TERMS + mix64(shapes << 3 | length_buckets) % SHAPE_TERMS,
        WORD_TERMS
        + SHAPE_TERMS
        + mix64(shapes << 17 | np.roll(shapes, 1) * ~run_start_mask(row_idx))
        % SHAPE_TERMS,
    )
    flat_idx = np.concatenate(
        [row_idx * NUM_TERMS + term_ids.view(np.int64) for term_ids in terms]
    )
    return np.bincount(flat_idx, minlength=len(texts) * NUM_TERMS).reshape(
        -1, NUM_TERMS
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _normalize_rows(np.sqrt(_term_counts(texts)) * idf)


def _quantize_embeddings(embeddings: np.ndarray) -> np.ndarray:
    return (
        np.round(_normalize_rows(embeddings) * _QUANTIZATION_SCALE)
        / _QUANTIZATION_SCALE
    ).astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)
