"""Document language identification using hyperdimensional computing.

Each letter has a random bipolar (+1/-1) vector. An n-gram's vector is the element-wise product of
its letter vectors, each rotated by its position. Text vectors and language prototypes are sums of
n-gram vectors. A text is assigned the language whose prototype has the highest cosine similarity.
N-grams are weighted by the square root of their count so that repeated words do not dominate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from modelyard.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64
from modelyard.llm.texts import (
    select_id_and_text,
    extract_letters,
    map_texts,
    rebatch_by_size,
    text_or_empty,
)
from modelyard.runtime.sizing import repartition_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
# Three 21-bit code points fit in one 64-bit integer.
_GRAM_LETTERS, _LETTER_BITS = 3, 21
_NGRAMS_PER_MATMUL = 512


class LanguageModel(NamedTuple):
    """The languages in alphabetical order, and one prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def fit_languages(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Fit one prototype per language from the letter trigrams of all texts with a non-null ``lang``."""
    if dimensions < 64 or dimensions % 64:
        raise ValueError("The number of dimensions is a multiple of 64.")

    def build_partial_prototypes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            columns = (
                column.to_numpy()
                for column in (languages.indices, batch["gram"], batch["count"])
            )
            sums = bundle_trigrams(*columns, len(languages.dictionary), dimensions)
            partial_prototypes = Ragged(
                sums.ravel(), np.arange(len(sums) + 1) * dimensions
            ).to_lists()
            yield pa.record_batch(
                {"lang": languages.dictionary, "part": partial_prototypes}
            )

    examples = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    partial_counts = repartition_if_small(examples).mapInArrow(
        _count_trigrams, "lang string, gram bigint, count bigint"
    )
    trigram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    partial_sums = trigram_counts.mapInArrow(
        build_partial_prototypes, "lang string, part array<double>"
    ).select("lang", posexplode("part"))
    sums = (
        partial_sums.groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
    )
    if len(sums) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    sums = sums.sort_by([("lang", "ascending"), ("pos", "ascending")])
    return LanguageModel(
        sums["lang"].unique().to_pylist(),
        sums["sum"].to_numpy().reshape(-1, dimensions),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the cosine similarity to the predicted language's prototype, clipped at 0.
    Null texts and texts without letters get 'und' with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Ids are passed through, so they may be null or
    duplicated. Texts are not truncated. Empty input returns no rows.
    """
    labels = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        trigrams, counts = _extract_trigrams(texts).tally()
        best_indices = np.full(trigrams.rows, -1)
        scores = np.zeros(trigrams.rows)
        if model.languages:
            vectors = bundle_trigrams(
                trigrams.owners(),
                trigrams.values,
                counts,
                trigrams.rows,
                model.prototypes.shape[1],
            )
            norm_products = np.outer(
                np.linalg.norm(vectors, axis=1),
                np.linalg.norm(model.prototypes, axis=1),
            )
            cosines = vectors @ model.prototypes.T / np.maximum(norm_products, 1)
            best_indices = np.where(trigrams.lengths > 0, cosines.argmax(axis=1), -1)
            scores = cosines.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [labels[best_indices], scores], ["lang_pred", "score"]
        )

    prediction = map_texts(
        predict_batch, "struct<lang_pred: string, score: double>"
    ).alias("found")
    return (
        repartition_if_small(select_id_and_text(docs))
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's bit-packed vector, where a set bit means -1. Vectors are hashed on demand, not stored."""
    counters = letters.astype(np.uint64)[:, None] << 32 | np.arange(
        1, dimensions // 64 + 1, dtype=np.uint64
    )
    return mix64(counters * GOLDEN_RATIO_64).view(np.uint8)


def bundle_trigrams(
    row_indices: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    num_rows: int,
    dimensions: int,
) -> np.ndarray:
    """Return the weighted sum of distinct trigram vectors for each of ``num_rows`` rows."""
    col_indices, unique_trigrams = pd.factorize(trigrams)
    chunk_order = np.argsort(
        (col_indices // _NGRAMS_PER_MATMUL).astype(np.uint16), kind="stable"
    )
    chunks = np.split(
        chunk_order, np.cumsum(np.bincount(col_indices // _NGRAMS_PER_MATMUL))[:-1]
    )
    weights = np.ceil(np.sqrt(counts))
    negative_sums = np.zeros((num_rows, dimensions))
    for start, chunk in zip(range(0, len(unique_trigrams), _NGRAMS_PER_MATMUL), chunks):
        bits = np.unpackbits(
            _bind_trigrams(
                unique_trigrams[start : start + _NGRAMS_PER_MATMUL], dimensions
            ),
            axis=1,
        )
        weight_matrix = np.zeros((num_rows, len(bits)), np.float32)
        weight_matrix[row_indices[chunk], col_indices[chunk] - start] = weights[chunk]
        negative_sums += weight_matrix @ bits.astype(np.float32)
    return np.bincount(row_indices, weights, num_rows)[:, None] - 2 * negative_sums


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind letter vectors with XOR (equivalent to multiplying signs), rotating each by one byte per following letter."""
    vectors = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for shift in range(_GRAM_LETTERS):
        letters, inverse = np.unique(
            trigrams >> (_LETTER_BITS * shift) & (2**_LETTER_BITS - 1),
            return_inverse=True,
        )
        vectors ^= np.roll(letter_vectors(letters, dimensions), shift, axis=1)[inverse]
    return vectors


def _extract_trigrams(texts: pa.Array) -> Ragged:
    letters = extract_letters(texts)
    trigrams = np.zeros(len(letters.values), np.int64)
    for offset in range(_GRAM_LETTERS):
        trigrams = trigrams << _LETTER_BITS | np.roll(letters.values, -offset)
    return Ragged(trigrams, letters.bounds).where(letters.fits(_GRAM_LETTERS))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for language_index, language in enumerate(languages.dictionary):
            for chunk in rebatch_by_size(
                [batch.filter(languages.indices.to_numpy() == language_index)], 2**20
            ):
                trigrams, counts = np.unique(
                    _extract_trigrams(chunk["text"]).values, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(trigrams)),
                        "gram": trigrams,
                        "count": counts,
                    }
                )
