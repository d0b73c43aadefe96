"""Normalize leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

Each character of a suspicious word has several candidate substitutions, each with a cost reflecting how
unlikely that obfuscation is. Viterbi decoding finds the path through this lattice with the lowest combined
channel and character language model cost. All other words are left unchanged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import Ragged
from modelyard.llm.texts import (
    letter_mask,
    pad_with_spaces,
    lower_case_code_points,
    rebatch_by_size,
    text_or_empty,
)
from modelyard.runtime.sizing import repartition_if_small

# The letters that a character may stand for in leetspeak; an asterisk masks a vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Homoglyphs treated as punctuation at the end of a word, and separators allowed between spaced-out letters.
PUNCTUATION = "!|+*"
SEPARATORS, WIDEST_GAP = " .,-_/~", 3
# The soft hyphen and zero-width characters, which split a word invisibly.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Channel costs, as negative natural log probabilities.
LOOK_ALIKE_COST = 2.0
REPETITION_COST = 1.0
SEPARATOR_COST = 0.5
STRAY_SYMBOL_COST = 4.0

# Model alphabet: 0 for a word boundary, the 26 ASCII letters, and five buckets for all other letters.
_SYMBOLS, _BASIC_LETTERS, _ORDER = 32, 26, 4
# Pseudo-count given to the next lower-order model in each context.
_SMOOTHING = 5
# Prune paths that cost this much more than the best one; they are three million times less likely.
_BEAM_THRESHOLD = 15.0
# A single doubled letter is suspicious above this model cost, a probability of about one in a thousand.
_DOUBLE_LETTER_COST_THRESHOLD = 7.0
_WORD_CACHE_SIZE = 100_000


class Deobfuscator:
    """Restores obfuscated words using within-word character 4-gram counts from a corpus."""

    def __init__(self, ngram_counts: np.ndarray):
        probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, _ORDER + 1):
            counts = ngram_counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            probabilities = (counts + _SMOOTHING * probabilities) / (
                counts.sum(axis=-1, keepdims=True) + _SMOOTHING
            )
        self._costs = -np.log(probabilities).astype(np.float32).ravel()
        self._decoded: dict[str, str] = {}

    def restore(self, texts: pa.Array) -> pa.Array:
        """Remove invisible characters and replace each suspicious span with its most likely decoding."""
        texts = pc.replace_substring_regex(texts, f"[{INVISIBLE}]", "")
        code_points = lower_case_code_points(pad_with_spaces(texts))
        starts, ends = _find_suspicious_spans(code_points, self._costs)
        row_offsets = code_points.bounds[code_points.owners_of(starts)] + 1
        spans = Ragged(
            np.column_stack([starts - row_offsets, ends - row_offsets]),
            np.searchsorted(starts, code_points.bounds),
        )
        restored = [
            self._rewrite(text, spans.row(row))
            for row, text in enumerate(texts.to_pylist())
        ]
        return pa.array(restored, pa.string())

    def decode(self, span_text: str) -> str:
        """Return the lowest-cost decoding of ``span_text`` using Viterbi beam search.

        A state is the word's last three symbols. Its best path is stored as a cost and a linked list of substitutions.
        """
        costs, paths, min_cost = self._costs.data, {0: (0.0, None)}, 0.0
        for previous, observed in zip(" " + span_text, span_text):
            beam, paths = [
                (state, *path)
                for state, path in paths.items()
                if path[0] < min_cost + _BEAM_THRESHOLD
            ], {}
            for candidate, channel_cost in _candidate_substitutions(previous, observed):
                symbol = _encode_symbol(candidate)
                for state, cost, backpointer in beam:
                    cost += channel_cost
                    if symbol or (candidate and state):
                        ngram = state * _SYMBOLS + symbol
                        cost, state = cost + costs[ngram], (
                            ngram % _SYMBOLS ** (_ORDER - 1) if symbol else 0
                        )
                    if state not in paths or cost < paths[state][0]:
                        paths[state] = (cost, (backpointer, candidate))
            min_cost = min(cost for cost, _ in paths.values())
        _, backpointer = paths[
            min(
                paths,
                key=lambda state: paths[state][0] + (state and costs[state * _SYMBOLS]),
            )
        ]
        reversed_chars = []
        while backpointer:
            backpointer, candidate = backpointer
            reversed_chars.append(candidate)
        return "".join(reversed(reversed_chars))

    def _rewrite(self, text: str, spans: np.ndarray) -> str:
        if len(self._decoded) > _WORD_CACHE_SIZE:
            self._decoded.clear()
        parts, cursor = [], 0
        for start, end in spans.tolist():
            span_text = text[start:end].rstrip(PUNCTUATION)
            if span_text not in self._decoded:
                self._decoded[span_text] = (
                    self.decode(span_text)
                    if any(map(str.isalpha, span_text))
                    else span_text
                )
            parts += [text[cursor:start], self._decoded[span_text]]
            cursor = start + len(span_text)
        return "".join([*parts, text[cursor:]])


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit the language model on all texts. The fixed-size n-gram table bounds the data collected to the driver."""
    texts = repartition_if_small(docs.select(text_or_empty().alias("text")))
    partial_counts = texts.mapInArrow(_count_ngrams, "gram bigint, count bigint")
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return Deobfuscator(counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
    for batch in rebatch_by_size(batches):
        np.add.at(
            counts,
            _ngram_ids(lower_case_code_points(pad_with_spaces(batch["text"])).values),
            1,
        )
    counts[0] = 0
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})


def _ngram_ids(code_points: np.ndarray) -> np.ndarray:
    """Return the ID of the 4-gram ending at each character. Context does not cross word boundaries."""
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.int32)
    lookup[distinct_code_points] = [
        _encode_symbol(chr(code_point)) for code_point in distinct_code_points
    ]
    ngrams = symbols = lookup.take(code_points)
    for _ in range(_ORDER - 1):
        ngrams = np.roll(ngrams * (symbols > 0), 1) * _SYMBOLS + symbols
    return ngrams


def _encode_symbol(character: str) -> int:
    if not character.isalpha():
        return 0
    offset = ord(character.lower()[0]) - ord("a")
    return 1 + (
        offset
        if offset < _BASIC_LETTERS
        else _BASIC_LETTERS + offset % (_SYMBOLS - _BASIC_LETTERS - 1)
    )


def _candidate_substitutions(previous: str, observed: str) -> list[tuple[str, float]]:
    """Return the (replacement, channel cost) candidates for a character. An empty replacement is a deletion."""
    candidates = [
        (
            observed,
            0.0 if observed.isalpha() or observed in SEPARATORS else STRAY_SYMBOL_COST,
        )
    ]
    candidates += [(letter, LOOK_ALIKE_COST) for letter in HOMOGLYPHS.get(observed, "")]
    if observed.lower() == previous.lower():
        candidates.append(("", REPETITION_COST))
    elif observed in SEPARATORS or observed in PUNCTUATION:
        candidates.append(("", SEPARATOR_COST))
    return candidates


def _find_suspicious_spans(
    texts: Ragged, ngram_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find elongated words, words with a homoglyph next to a letter, and runs of three or more single characters."""
    code_points = texts.values

    def char_mask(charset) -> np.ndarray:
        lookup = np.zeros(129, bool)
        lookup[[ord(character) for character in charset]] = True
        return lookup.take(code_points, mode="clip")

    is_letter = letter_mask(code_points)
    is_homoglyph = char_mask(HOMOGLYPHS)
    is_punctuation = char_mask(PUNCTUATION)
    word_bounds = np.flatnonzero(np.diff(is_letter | is_homoglyph)) + 1
    starts, ends = word_bounds[::2], word_bounds[1::2]

    is_doubled = is_letter & (code_points == np.roll(code_points, 1))
    is_elongated = is_doubled & (
        np.roll(is_doubled, 1) | np.roll(is_doubled, 2) & np.roll(is_doubled, 4)
    )
    doubled_positions = np.flatnonzero(is_doubled)
    doubled_ngrams = _ngram_ids(
        code_points[doubled_positions[:, None] + np.arange(1 - _ORDER, 1)].ravel()
    )[_ORDER - 1 :: _ORDER]
    is_elongated[
        doubled_positions[ngram_costs[doubled_ngrams] > _DOUBLE_LETTER_COST_THRESHOLD]
    ] = True
    is_leetspeak = is_homoglyph & (
        np.roll(is_letter, -1) | np.roll(is_letter, 1) & ~is_punctuation
    )
    is_suspicious = np.zeros(len(starts), bool)
    is_suspicious[
        np.searchsorted(ends, np.flatnonzero(is_elongated | is_leetspeak), "right")
    ] = True

    is_single_char = (ends - starts == 1) | (ends - starts <= 4) & is_punctuation[
        starts + 1
    ]
    is_separator = char_mask(SEPARATORS)
    gaps = np.roll(starts, -1) - ends
    is_separator[texts.bounds[:-1]] = False
    # A single wide gap among narrow ones marks a word boundary.
    is_evenly_spaced = (
        (gaps == 1) | (gaps == np.roll(gaps, 1)) | (gaps == np.roll(gaps, -1))
    )
    joins_next = (
        is_single_char
        & np.roll(is_single_char, -1)
        & is_evenly_spaced
        & (gaps > 0)
        & (gaps <= WIDEST_GAP)
    )
    for offset in range(WIDEST_GAP):
        joins_next &= (gaps <= offset) | is_separator.take(ends + offset, mode="clip")
    joins_next &= np.roll(joins_next, 1) | np.roll(joins_next, -1)
    joins_previous = np.roll(joins_next, 1)
    return (
        starts[(is_suspicious | joins_next) & ~joins_previous],
        ends[(is_suspicious | joins_previous) & ~joins_next],
    )
