"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from modelyard.llm.arrays import Ragged, lengths_to_offsets, ranges
from modelyard.llm.texts import select_id_and_text, rebatch_by_size
from modelyard.runtime.sizing import repartition_if_small

SEQUENCE_TOKENS = 2048
# Uses about 110 MB per task.
WORD_CACHE_SIZE = 750_000
WORDS_PER_CALL = 100
# Synthetic text for detecting whether whitespace, case or adjacent words affect a tokenizer's output.
_PROBE_TEXT = (
    " It's  a TEST,\tof 12 New York!!\r\nspaces\x0b. .\x0cÉté... e\u0301 \u0301 "
)


class CachedWordEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so does not change the output.

    Caching is safe for tokenizers that drop whitespace, ignore case and split letters from punctuation.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known: dict[str, bytes] = {}
        probe = pa.array([_PROBE_TEXT])
        self.is_wordwise = np.array_equal(
            self._encode_wordwise(probe).values, self._encode_each(probe).values
        )

    def encode(self, texts: pa.Array) -> Ragged:
        return (
            self._encode_wordwise(texts)
            if self.is_wordwise
            else self._encode_each(texts)
        )

    def _encode_wordwise(self, texts: pa.Array) -> Ragged:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        segments = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        ids_by_segment = self._recall(segments.dictionary).take(
            segments.indices.to_numpy()
        )
        ids = Ragged(ids_by_segment.values, ids_by_segment.bounds[::2]).take(
            words.indices.to_numpy()
        )
        return Ragged(
            ids.values,
            ids.bounds[lengths_to_offsets(word_lists.value_lengths().to_numpy())],
        )

    def _recall(self, unique_segments: pa.Array) -> Ragged:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        packed_ids = pa.array(
            list(map(self._known.get, _as_list(unique_segments))), pa.binary()
        )
        is_alpha = pc.utf8_is_alpha(unique_segments)
        for mask, encode in (
            (is_alpha, self._encode_together),
            (pc.invert(is_alpha), self._encode_each),
        ):
            is_cache_miss = pc.and_(mask, packed_ids.is_null())
            encoded = encode(unique_segments.filter(is_cache_miss)).to_binary()
            self._known.update(
                zip(_as_list(unique_segments.filter(is_cache_miss)), _as_list(encoded))
            )
            packed_ids = pc.replace_with_mask(packed_ids, is_cache_miss, encoded)
        data, bounds = Ragged.from_bytes(packed_ids)
        return Ragged(data.view(np.uint32), bounds // 4)

    def _encode_together(self, words: pa.Array) -> Ragged:
        """Encode alphabetic words in batches, which is twice as fast, and split the result on end-of-word tokens."""
        batches = Ragged(
            words, np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        ).to_lists()
        ids = self._encode_each(pc.binary_join(batches, " ")).values
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            Ragged(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in _as_list(texts)
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split results over ``max_tokens`` into pieces of that size.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (packed little-endian uint32). A null or empty text yields one piece containing
    only ``eos_id``. Document ids are passed through, so duplicate rows are each encoded. Empty input yields
    no rows. The tokenizer file is read on the driver and shipped with the tasks, so executors do not need it.
    """
    if max_tokens < 1:
        raise ValueError("A sequence holds at least one token.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in rebatch_by_size(batches, 2**21):
            encoder = encoder or CachedWordEncoder(tokenizer_json)
            encoded = encoder.encode(batch["text"])
            lengths = encoded.lengths + 1
            num_pieces = -(-lengths // max_tokens)
            row_idx = np.repeat(np.arange(len(batch)), num_pieces)
            piece_idx = ranges(np.zeros_like(num_pieces), num_pieces)
            sizes = np.minimum(lengths[row_idx] - piece_idx * max_tokens, max_tokens)
            columns = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * max_tokens,
                "length": sizes,
                "ids": Ragged(
                    np.insert(encoded.values, encoded.bounds[1:], eos_id),
                    lengths_to_offsets(sizes),
                ).to_binary(),
            }
            yield pa.record_batch(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return repartition_if_small(select_id_and_text(docs)).mapInArrow(
        tokenize_partition, schema
    )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Return two strings per word: its lowercased letters and trailing punctuation, or the word and an empty string.

    Words are split only after an ASCII letter. Other letters, such as İ, may normalize to a letter
    plus a combining mark, which the tokenizer then merges with the punctuation.
    """
    stems, (data, bounds) = pc.ascii_rtrim(
        words, string.punctuation
    ), Ragged.from_bytes(words)
    ends_in_ascii = pc.string_is_ascii(pc.utf8_slice_codeunits(stems, -1))
    can_split = pc.and_(pc.utf8_is_alpha(stems), ends_in_ascii).to_numpy(
        zero_copy_only=False
    )
    split_points = np.where(
        can_split, bounds[:-1] + pc.binary_length(stems).to_numpy(), bounds[1:]
    )
    segments = (
        Ragged(
            data, np.append(np.column_stack([bounds[:-1], split_points]), bounds[-1])
        )
        .to_binary()
        .view(pa.string())
    )
    return pc.if_else(pc.utf8_is_alpha(segments), pc.ascii_lower(segments), segments)


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()
