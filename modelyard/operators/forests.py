"""Random forest classifiers trained on the full input dataset."""

import math
from collections.abc import Sequence
from functools import cached_property, partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from modelyard.functions.columns import as_column
from modelyard.functions.decision_trees import LEAF, Splitter, Tree
from modelyard.functions.forest_vote import LeafProbabilities
from modelyard.functions.gated_network import as_matrix
from modelyard.functions.numeric import all_finite, finite_or_null
from modelyard.operators.classification import classification_metrics
from modelyard.operators.labeled import DUPLICATE_COUNT_COL, deduplicate_with_counts
from modelyard.operators.ordering import cluster_by_columns
from modelyard.operators.splitting import SEED, assign_folds
from modelyard.operators.tree_growth import TreeSpec, grow_trees, split_candidates
from modelyard.runtime.parallel import run_concurrently
from modelyard.runtime.scratch import materialize

MAX_DEPTH = 30


class ForestParams(NamedTuple):
    """Random forest hyperparameters. Defaults to fully grown Gini trees on full-size bootstrap samples.

    A feature with more than ``max_bins`` values is split only at that many quantiles.
    """

    n_estimators: int = 100
    criterion: str = "gini"
    max_depth: int = MAX_DEPTH
    max_features: str = "sqrt"
    min_samples_leaf: int = 1
    max_bins: int = 128
    seed: int = SEED


class FittedForest(Transformer):
    """A fitted forest backed by a stored ``table`` with one row per tree. Trees reference ``features`` by index."""

    def __init__(self, table: DataFrame, features: Sequence[str]):
        super().__init__()
        self.table, self.features = table, list(features)

    @property
    def trees(self) -> list[Tree]:
        rows = self.table.toArrow().to_struct_array()
        return [
            Tree.from_row(row)
            for row in sorted(rows, key=lambda row: row["tree"].as_py())
        ]

    @property
    def toDebugString(self) -> str:
        """Return a description of every tree, with one node per line."""
        return "\n".join(
            f"tree {tree_index}, node {node}: "
            + (
                str(tree.shares[lo])
                if feature == LEAF
                else f"{lo} if {self.features[feature]} <= {threshold} else {hi}"
            )
            for tree_index, tree in enumerate(self.trees)
            for node, (feature, threshold, lo, hi) in enumerate(
                zip(tree.feature, tree.threshold, tree.lo, tree.hi)
            )
        )

    @cached_property
    def _shared_trees(self) -> Broadcast:
        return self.table.sparkSession.sparkContext.broadcast(
            LeafProbabilities(self.trees)
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        broadcast_trees = self._shared_trees

        @arrow_udf("array<double>")
        def predict_proba(*columns: pa.Array) -> pa.Array:
            probs = broadcast_trees.value.mean(as_matrix(columns))
            return pa.ListArray.from_arrays(
                np.arange(len(probs) + 1) * probs.shape[1], probs.ravel()
            )

        # Fill missing values with a placeholder; predictions for those rows are discarded.
        input_exprs = [
            coalesce(finite_or_null(name).cast("double"), lit(0.0))
            for name in self.features
        ]
        probs = when(all_finite(self.features), predict_proba(*input_exprs))
        # Clustering lets identical rows share one tree traversal and improves CPU cache locality for similar rows.
        scored_df = cluster_by_columns(rows, self.features).withColumn("_shares", probs)
        return scored_df.select(
            *map(as_column, rows.columns),
            expr("array_position(_shares, array_max(_shares)) - 1 AS predicted"),
            col("_shares").alias("probabilities"),
        )


def fit_forest(
    rows: DataFrame, features: Sequence[str], forest: ForestParams = ForestParams()
) -> PipelineModel:
    """Fit a forest to rows with finite features and a ``label``.

    The result is deterministic for a given seed, regardless of row order.
    """
    return fit_forests(rows, features, [forest])[0]


def fit_forests(
    rows: DataFrame, features: Sequence[str], forests: Sequence[ForestParams]
) -> list[PipelineModel]:
    """Fit several forests with the same ``max_bins`` in shared passes over the data. Results match ``fit_forest``."""
    for forest in forests:
        if (
            forest.criterion.lower() not in ("gini", "entropy")
            or not 0 <= forest.max_depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"Trees split by 'gini' or 'entropy', to a depth of at most {MAX_DEPTH}."
            )
        if min(forest.n_estimators, forest.min_samples_leaf, forest.max_bins - 1) < 1:
            raise ValueError(
                "A forest needs at least one tree, one row per leaf and two bins."
            )
    if len({forest.max_bins for forest in forests}) != 1:
        raise ValueError("Forests that are fitted together need one number of bins.")
    is_valid = all_finite(features) & expr("label >= 0 AND label = floor(label)")
    row_count, valid_count, max_label = rows.agg(
        count("*"), count_if(is_valid), F.max("label")
    ).first()
    if not row_count:
        raise ValueError("A forest needs at least one training row.")
    if valid_count < row_count:
        raise ValueError(
            "Training rows need finite features and labels that number the classes from 0."
        )
    tree_specs = [
        spec
        for forest in forests
        for spec in _build_tree_specs(forest, len(features), int(max_label) + 1)
    ]
    trees = grow_trees(
        rows,
        features,
        split_candidates(rows, features, forests[0].max_bins),
        tree_specs,
    )
    id_ranges = pairwise([0, *accumulate(forest.n_estimators for forest in forests)])
    tree_id = col("tree")
    tables = [
        trees.where(tree_id.between(start, end - 1)).withColumn("tree", tree_id - start)
        for start, end in id_ranges
    ]
    return [PipelineModel([FittedForest(table, features)]) for table in tables]


def classify(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted`` class and ``probabilities`` indexed by class. Both are null if a feature is not finite."""
    return model.transform(rows)


def cross_validate(
    rows: DataFrame,
    features: Sequence[str],
    row_id: str,
    forest_sizes: Sequence[int],
    folds: int,
    forest: ForestParams = ForestParams(),
) -> DataFrame:
    """Run k-fold cross-validation for several forest sizes on the same folds.

    Trees are independent, so each forest extends the next smaller one with additional trees. This
    avoids retraining the shared trees and gives a paired comparison.
    """
    spark = rows.sparkSession
    folds_df = assign_folds(rows, row_id, folds, forest.seed)
    size_steps = list(pairwise([0, *sorted(set(forest_sizes))]))
    incremental_params = [
        forest._replace(n_estimators=size - prev, seed=forest.seed + prev)
        for prev, size in size_steps
    ]

    def score_fold(fold: int) -> DataFrame:
        train_df = folds_df.where(col("fold") != fold)
        test_df = folds_df.where(col("fold") == fold)
        models = fit_forests(train_df, features, incremental_params)
        predictions = _predictions_by_size(
            deduplicate_with_counts(test_df, ["fold"], features), models
        )
        return materialize(
            classification_metrics(
                predictions, ["n_estimators", "fold"], DUPLICATE_COUNT_COL
            )
        )

    fold_metrics = run_concurrently(
        spark, *[partial(score_fold, fold) for fold in range(1, folds + 1)]
    )
    return reduce(DataFrame.union, fold_metrics).selectExpr(
        "n_estimators",
        "fold",
        f"{rows.count()} - pairs AS train_rows",
        "pairs AS test_rows",
        "accuracy",
        "weighted_f1",
    )


def _build_tree_specs(forest: ForestParams, width: int, classes: int) -> list[TreeSpec]:
    splitter = Splitter(
        width=width,
        bins=forest.max_bins,
        classes=classes,
        tried=_features_per_split(forest, width),
        criterion=forest.criterion.lower(),
        max_depth=forest.max_depth,
        min_samples_leaf=forest.min_samples_leaf,
        seed=forest.seed % 2**64,
    )
    return [TreeSpec(splitter, tree_index) for tree_index in range(forest.n_estimators)]


def _features_per_split(forest: ForestParams, width: int) -> int:
    """Resolve ``max_features`` (a strategy name, integer or fraction) to the number of features per split."""
    strategies = {
        "all": width,
        "sqrt": math.sqrt(width),
        "log2": max(math.log2(width), 1),
        "onethird": width / 3,
    }
    strategies["auto"] = strategies["sqrt" if forest.n_estimators > 1 else "all"]
    strategy = forest.max_features.lower()
    subset_size = strategies.get(strategy) or (
        int(strategy) if strategy.isdigit() else float(strategy) * width
    )
    if subset_size <= 0:
        raise ValueError("A split tries at least one feature.")
    return min(math.ceil(subset_size), width)


def _predictions_by_size(rows: DataFrame, models: Sequence[PipelineModel]) -> DataFrame:
    """Return each row once per model, with the class predicted by the ensemble of that model and all earlier ones."""
    rows = rows.withColumn("votes", expr("array(0D)"))
    total_trees = 0
    stack_args = []
    for model in models:
        num_trees = model.stages[-1].table.count()
        total_trees += num_trees
        votes_sql = f"zip_with(votes, probabilities, (total, share) -> coalesce(total, 0) + {num_trees} * share)"
        rows = (
            classify(rows, model)
            .withColumn("votes", expr(votes_sql))
            .drop("predicted", "probabilities")
        )
        rows = rows.withColumn(
            f"by_{total_trees}", expr("array_position(votes, array_max(votes)) - 1")
        )
        stack_args.append(f"{total_trees}, by_{total_trees}")
    return rows.selectExpr(
        "*",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (n_estimators, predicted)",
    )
