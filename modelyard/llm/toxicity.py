"""Scoring documents for toxicity after undoing the disguises of their words.

A few insults make a text toxic whatever else it says, so the classifier learns a short list of
cues: whole words, or stems that stand for all their forms. Each distinct word of a restored text
that starts with a cue adds that cue's weight to the evidence. A logistic model then sets the
evidence against the text's length, in which a harmless look-alike turns up sooner or later.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, desc, expr

from modelyard.llm.arrays import Ragged
from modelyard.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from modelyard.llm.labelled import sample_labelled_docs, deduplicate_labels_by_text
from modelyard.llm.texts import select_id_and_text, extract_letters, map_texts
from modelyard.runtime.scratch import Scratch
from modelyard.runtime.sizing import repartition_if_small

MAX_LABELLED = 20_000
THRESHOLD = 0.5
# A cue is the start of a word; a space after the last letter makes it the whole word.
SHORTEST_CUE, LONGEST_CUE = 3, 10
# Most uses of a cue are in toxic documents, and the log-likelihood ratio of that against chance reaches this value.
LEAST_PRECISION, LEAST_SURPRISE = 0.55, 10
# A toxic document counts this much less for each chosen cue it has; a cue must explain this much.
EXPLAINED_DISCOUNT, LEAST_GAIN = 0.65, 1.4
# Candidates are fetched this many at a time, which has no bearing on the cues chosen.
CANDIDATES_PER_BATCH = 5000
_RIDGE, _NEWTON_STEPS = 0.1, 40


class ToxicityModel(NamedTuple):
    """The weight of each cue, and the logistic model's intercept and slopes for evidence and length."""

    deobfuscator: Deobfuscator
    cues: dict[str, float]
    coefficients: np.ndarray

    def score(self, column: str = "text") -> Column:
        """The probability that the text in ``column`` is toxic."""

        def probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _features(self.deobfuscator.restore(texts), self.cues)
                    @ self.coefficients
                )
            )

        return map_texts(probabilities, "double", column)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Learn spelling from all texts, and the rest from at most ``max_labelled`` that ``labels.toxic`` marks 0 or 1.

    Copies of a text count once, also towards ``max_labelled``, and as toxic if at least half are marked so.
    Null labels are ignored. If no cue is found, as without toxic examples, the model scores everything 0.
    """
    deobfuscator = fit_deobfuscator(docs)
    with Scratch(docs.sparkSession) as scratch:
        sample = sample_labelled_docs(
            docs,
            deduplicate_labels_by_text(docs, labels, "toxic"),
            "toxic",
            max_labelled,
        )
        restored = scratch.store(
            sample.withColumn("text", map_texts(deobfuscator.restore, "string"))
        )
        cues = _select_cues(restored, scratch)
        if not cues:
            return ToxicityModel(deobfuscator, cues, np.array([-np.inf, 0, 0]))
        features = map_texts(
            lambda texts: pa.array(_features(texts, cues).tolist()), "array<double>"
        )
        examples = (
            restored.select("doc_id", "label", features.alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
    inputs = np.array(examples["features"].to_pylist())
    outcomes = examples["label"].to_numpy()
    coefficients = _fit_logistic(inputs, outcomes)
    # Length may excuse a cue, but never counts against a text.
    if coefficients[-1] > 0:
        coefficients = np.append(_fit_logistic(inputs[:, :-1], outcomes), 0)
    return ToxicityModel(deobfuscator, cues, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per input row, ``doc_id`` and a ``score`` from 0 to 1 that depends on its whole text alone.

    A null or empty text is scored as one without cues. Ids are only carried along, so they may be
    null or repeated. An empty table gives no rows.
    """
    return repartition_if_small(select_id_and_text(docs)).select(
        "doc_id", model.score().alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows that score below ``threshold``, unchanged and with all their columns."""
    return repartition_if_small(docs).where(model.score() < threshold)


def _features(texts: pa.Array, cues: Mapping[str, float]) -> np.ndarray:
    """Per text: 1, the logarithm of its evidence, and that of its number of words if it has any evidence."""
    letters = extract_letters(texts)
    characters = np.maximum(np.pad(letters.values, (0, SHORTEST_CUE)), ord(" "))
    breaks = np.flatnonzero(letters.values == 0)
    openings = characters[breaks[:-1, None] + 1 + np.arange(SHORTEST_CUE)]
    cue_openings = (
        np.array(list(cues), f"U{SHORTEST_CUE}")
        .view(np.uint32)
        .reshape(-1, SHORTEST_CUE)
    )
    digits = 2 ** (21 * np.arange(SHORTEST_CUE))
    suspects = np.flatnonzero(np.isin(openings @ digits, cue_openings @ digits))

    joined = characters.tobytes().decode("utf-32-le")
    starts = breaks[suspects] + 1
    words = (
        joined[start : end + 1]
        for start, end in zip(starts.tolist(), breaks[suspects + 1].tolist())
    )
    evidence = np.zeros(letters.rows)
    for row, word in dict.fromkeys(zip(letters.owners_of(starts).tolist(), words)):
        evidence[row] += max(
            cues.get(word[:length], 0)
            for length in range(SHORTEST_CUE, LONGEST_CUE + 1)
        )
    length = np.log(np.diff(np.searchsorted(breaks, letters.bounds)))
    return np.column_stack(
        [np.ones(letters.rows), np.log1p(evidence), length * (evidence > 0)]
    )


def _select_cues(restored: DataFrame, scratch: Scratch) -> dict[str, float]:
    """Count in how many documents each word is used, and sum these uses over the words with each start."""
    words = restored.selectExpr(
        "doc_id",
        "label",
        r"explode(array_distinct(regexp_extract_all(lower(text), r'\p{L}+', 0))) AS word",
    ).where(F.length("word") + 1 >= SHORTEST_CUE)
    lengths = f"sequence({SHORTEST_CUE}, least(length(word) + 1, {LONGEST_CUE}))"
    cue = expr(f"explode(transform({lengths}, letters -> left(word || ' ', letters)))")
    counts = [F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")]
    holders = [F.min("first").alias("first"), F.max("last").alias("last")]
    holder = "IF(label, doc_id, NULL)"
    uses = words.selectExpr(
        "word",
        "1 AS uses",
        "int(label) AS toxic",
        f"{holder} AS first",
        f"{holder} AS last",
    )
    by_cue = (
        uses.groupBy("word")
        .agg(*counts, *holders)
        .withColumn("cue", cue)
        .groupBy("cue")
        .agg(*counts, *holders)
    )
    share = (
        restored.selectExpr(
            "(1 + sum(length(text) * int(label))) / (2 + sum(length(text)))"
        ).first()[0]
        or 0.5
    )
    sides = (("toxic", share), ("(uses - toxic)", 1 - share))
    surprise = " + ".join(
        f"{seen} * ln(greatest({seen}, 1) / (uses * {chance}D))"
        for seen, chance in sides
    )
    telling = by_cue.where(
        f"first < last AND toxic >= {LEAST_PRECISION} * uses AND {surprise} >= {LEAST_SURPRISE}"
    )
    # Once stored, their size is known, so they are broadcast only if they are few.
    precisions = scratch.store(
        telling.selectExpr("cue", "toxic / (uses + 1) AS precision")
    )
    in_toxic = words.where("label").withColumn("cue", cue).join(precisions, "cue")
    candidates = scratch.store(
        in_toxic.groupBy("cue", "precision").agg(
            collect_list("doc_id").alias("holders")
        )
    )
    return _greedy_set_cover(
        candidates,
        np.sort(
            restored.where("label").select("doc_id").toArrow()["doc_id"].to_numpy()
        ),
    )


class _CueCandidates:
    """Some word starts with their ``holders``: a toxic document's id for each of its words that starts so."""

    def __init__(
        self,
        names: pa.Array,
        precision: pa.Array,
        holders: pa.Array,
        toxic_ids: np.ndarray,
    ):
        self.names = np.array(names.to_pylist(), str)
        self.precision = precision.to_numpy()
        ids, forms = Ragged.from_lists(holders).tally()
        self._cues = ids.owners()
        self._documents = np.searchsorted(toxic_ids, ids.values)
        self._weights = np.log2(1 + forms)
        self._eligible = np.ones(ids.rows, bool)

    def gains(self, unexplained: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self._cues, self._weights * unexplained[self._documents])
            * self.precision
            * self._eligible
        )

    def rule_out(self, chosen: Iterable[str]) -> None:
        for name in chosen:
            self._eligible &= ~(
                np.strings.startswith(self.names, name)
                | np.strings.startswith(name, self.names)
            )

    def discount(self, cue: int, unexplained: np.ndarray) -> None:
        own = self._cues == cue
        unexplained[self._documents[own]] *= EXPLAINED_DISCOUNT ** self._weights[own]


def _greedy_set_cover(candidates: DataFrame, toxic_ids: np.ndarray) -> dict[str, float]:
    """Greedily choose the cues that explain most of the toxic documents, none of them the start of another.

    Discounting explained documents keeps out the harmless words that merely accompany insults.
    Of two cues that explain the same, the later in the alphabet wins, so a word beats its own start.

    Gains only fall, so the best of a batch is the best of all while it ranks no lower than the batch's
    last did when it was fetched. Then all candidates are ranked anew, until none reaches ``LEAST_GAIN``.
    """
    unexplained, chosen = np.ones(len(toxic_ids)), {}
    while len(
        rows := _next_candidate_batch(candidates, toxic_ids, unexplained, list(chosen))
    ):
        batch = _CueCandidates(
            rows["cue"], rows["precision"], rows["holders"], toxic_ids
        )
        gains = batch.gains(unexplained)
        is_last = len(rows) < CANDIDATES_PER_BATCH
        lowest = (LEAST_GAIN, "") if is_last else min(zip(gains, batch.names))
        while (gains[best := gains.argmax()], name := str(batch.names[best])) >= lowest:
            chosen[name] = float(-np.log1p(-batch.precision[best]))
            batch.rule_out([name])
            batch.discount(best, unexplained)
            gains = batch.gains(unexplained)
        if is_last:
            break
    return chosen


def _next_candidate_batch(
    candidates: DataFrame,
    toxic_ids: np.ndarray,
    unexplained: np.ndarray,
    chosen: list[str],
) -> pa.Table:
    """The candidates that gain most beside the ``chosen`` cues, in falling order of their names."""

    @arrow_udf("double")
    def gain(names: pa.Array, precision: pa.Array, holders: pa.Array) -> pa.Array:
        some = _CueCandidates(names, precision, holders, toxic_ids)
        some.rule_out(chosen)
        return pa.array(some.gains(unexplained))

    # Declared so, the gains are not computed again for the filter.
    rated = candidates.withColumn(
        "gain", gain.asNondeterministic()("cue", "precision", "holders")
    )
    ranked = rated.where(col("gain") >= LEAST_GAIN).orderBy(desc("gain"), desc("cue"))
    return ranked.limit(CANDIDATES_PER_BATCH).toArrow().sort_by([("cue", "descending")])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge-penalized maximum likelihood, by Newton steps of bounded size."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        expected = _sigmoid(features @ coefficients)
        curvature = features.T * (
            expected * (1 - expected)
        ) @ features + _RIDGE * np.eye(len(coefficients))
        step = np.linalg.solve(
            curvature, features.T @ (labels - expected) - _RIDGE * coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(odds / 2)) / 2
