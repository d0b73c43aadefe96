"""Metrics for predicted class probabilities: log loss and one-vs-one ROC AUC.

The AUC follows Hand and Till (2001), with each class pair weighted by its row count. It is computed
without enumerating row pairs or class pairs. With k classes, N rows and n(c) rows of class c,
the weighted mean equals

    sum over classes a, rows i labeled a and rows j labeled b != a that i outscores on class a
    of (1 / n(a) + 1 / n(b)), with ties counting half, divided by 2 (k - 1) N.

Each negative row for class a thus has a weight, and one running sum in score order gives the total.

The optional ``weight`` column holds frequency weights: each row counts as that many identical rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    zeroifnull,
)

from modelyard.operators.joins import skew_safe_join
from modelyard.operators.ordering import running_sum, with_running_aggregates
from modelyard.runtime.scratch import materialize_as_files

# Probabilities are clipped to [CLIP_EPSILON, 1 - CLIP_EPSILON] before taking the logarithm.
CLIP_EPSILON = 2.0**-52

# The approximate AUC splits each class's positive scores into NUM_BINS quantile bins. Only rows in the
# same bin can be misranked, which bounds the error by (1 / NUM_BINS + 2 / BIN_QUANTILE_ACCURACY) / 2 < 0.0045.
BIN_BITS = 7
NUM_BINS = 2**BIN_BITS
BIN_QUANTILE_ACCURACY = 2_000

# A group's class statistics and bin edges are replicated once per roughly this many of its rows.
ROWS_PER_COPY = 20_000


def log_loss(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the mean negative log probability of the true ``label`` per group."""
    clipped = least(
        greatest(_class_probability("label"), lit(CLIP_EPSILON)), lit(1 - CLIP_EPSILON)
    )
    total_weight = F.sum("_weight")
    total_loss = F.sum(-log(clipped) * col("_weight"))
    groups = _filter_valid_scores(rows, weight).groupBy(*keys)
    return groups.agg(
        zeroifnull(total_weight).alias("scored_rows"),
        (total_loss / total_weight).alias("log_loss"),
    )


def roc_auc(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``classes``, ``scored_rows`` and the exact ``roc_auc`` (null with fewer than two classes) per group."""
    group_cols = _group_columns(keys)
    levels = _aggregate_by_score_level(
        _class_scores(rows, keys, lit(None), weight), group_cols, col("score")
    )
    return _auc(
        with_running_aggregates(
            levels, [*group_cols, "class_id"], ["level"], below=running_sum("others")
        ),
        keys,
    )


def approx_roc_auc(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.005 for any score distribution, without sorting the scores."""
    group_cols = _group_columns(keys)
    quantiles = ", ".join(
        f"{bin_number / NUM_BINS}D" for bin_number in range(1, NUM_BINS + 1)
    )
    bin_edges = percentile_approx(
        _class_probability("label"), expr(f"array({quantiles})"), BIN_QUANTILE_ACCURACY
    )
    scores = _class_scores(rows, keys, bin_edges).withColumn("band", lit(0))
    for step in (2**bit for bit in reversed(range(BIN_BITS))):
        scores = scores.withColumn(
            "band", expr(f"IF(edges[band + {step - 1}] < score, band + {step}, band)")
        )
    # A score equal to a bin edge gets its own level, so that frequent ties are counted exactly.
    levels = _aggregate_by_score_level(
        scores, group_cols, expr("3 * band + sign(score - edges[band])")
    )
    preceding_levels = (
        Window.partitionBy(*group_cols, "class_id")
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _auc(
        levels.withColumn("below", zeroifnull(F.sum("others").over(preceding_levels))),
        keys,
    )


def _filter_valid_scores(rows: DataFrame, weight: str | None) -> DataFrame:
    finite_condition = "forall(probabilities, p -> abs(p) < double('inf'))"
    weighted_df = rows.withColumn("_weight", col(weight) if weight else lit(1))
    return weighted_df.where(
        f"_weight > 0 AND label IS NOT NULL AND array_size(probabilities) > 0 AND {finite_condition}"
    )


def _class_probability(class_col: str) -> Column:
    """Return the predicted probability of the class in ``class_col``, or 0 if its index is out of range."""
    return expr(
        f"IF({class_col} BETWEEN 0 AND size(probabilities) - 1, probabilities[int({class_col})], 0D)"
    )


def _group_columns(keys: Sequence[str]) -> list[str]:
    """Return the columns to join and partition on, falling back to a constant column if there are no keys."""
    return list(keys) or ["_all"]


def _class_scores(
    rows: DataFrame, keys: Sequence[str], bin_edges: Column, weight: str | None = None
) -> DataFrame:
    """Explode each row into one row per class in its group, with that class's ``score`` and the AUC weights."""
    group_cols = _group_columns(keys)
    required_cols = [*group_cols, "label", "probabilities", "_weight"]
    scored_df = materialize_as_files(
        _filter_valid_scores(rows, weight)
        .withColumn("_all", lit(0))
        .select(required_cols)
    )
    class_stats = materialize_as_files(
        scored_df.groupBy(*group_cols, col("label").alias("class_id"))
        .agg(
            count("*").alias("_stored"),
            F.sum("_weight").alias("class_rows"),
            bin_edges.cast("array<double>").alias("edges"),
        )
        .groupBy(*group_cols)
        .agg(
            expr("collect_list(struct(class_id, class_rows, edges)) AS classes"),
            ceil(F.sum("_stored") / ROWS_PER_COPY).alias("_copies"),
        )
        .withColumn(
            "sizes", expr("map_from_arrays(classes.class_id, classes.class_rows)")
        )
    )
    # The bin edges are about 100 times the size of a row, so replicate them only for large groups.
    indexed_df = scored_df.withColumn("_row", col("_metadata.row_index"))
    with_replica_counts = skew_safe_join(
        indexed_df,
        class_stats.select(*group_cols, "_copies"),
        group_cols,
        ["_row"],
        "inner",
    )
    replicated_stats = class_stats.withColumn(
        "_copy", expr("explode(sequence(0, _copies - 1))")
    ).drop("_copies")
    return (
        with_replica_counts.withColumn("_copy", expr("pmod(xxhash64(_row), _copies)"))
        .join(replicated_stats.hint("merge"), [*group_cols, "_copy"])
        .select(*required_cols, expr("sizes[label] AS label_rows"), inline("classes"))
        .withColumn("score", _class_probability("class_id"))
    )


def _aggregate_by_score_level(
    scores: DataFrame, group_cols: Sequence[str], level: Column
) -> DataFrame:
    """Aggregate the count of positives (``own``) and the weight of negatives (``others``) per class and score level."""
    return scores.groupBy(*group_cols, "class_id", level.alias("level")).agg(
        expr("sum(IF(label = class_id, _weight, 0)) AS own"),
        expr(
            "sum(IF(label = class_id, 0D, _weight / class_rows + _weight / label_rows)) AS others"
        ),
    )


def _auc(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = levels.groupBy(*keys).agg(
        expr("bigint(size(collect_set(class_id))) AS classes"),
        expr("sum(own) AS scored_rows"),
        expr("sum(own * (below + others / 2)) AS roc_auc"),
    )
    return totals.withColumn(
        "roc_auc", expr("try_divide(roc_auc, 2 * (classes - 1) * scored_rows)")
    )
