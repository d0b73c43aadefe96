"""Save models under a run and load them by URI.

Each save attempt writes to a new directory, so a partial write is never loaded as the model.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from modelyard.functions.decision_trees import LEAF, Tree
from modelyard.functions.signatures import validate_signature
from modelyard.operators.external_models import Predictor, apply_predictor
from modelyard.operators.forests import FittedForest, classify
from modelyard.operators.serving import latest_models_by_uri
from modelyard.runtime.files import HadoopFolder
from modelyard.sources.records import create_single_row_df
from modelyard.storage.run_log import RunLog, describe_models

MODEL_NAME = "model"
PREDICTOR_FILE = "predictor.pickle"
TREES_FOLDER = "trees"

_SERVABLE_TREE_SCHEMA = "tree int, nodes array<struct<feature: int, threshold: double, lo: int, hi: int, label: bigint>>"


class SavedModel(NamedTuple):
    """A modelyard forest, or an external predictor with its Spark output type."""

    model: PipelineModel | Predictor
    signature: str
    output_type: str = "bigint"

    def classify(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the signature and add ``predicted``; a missing column raises ``SchemaError``."""
        validate_signature(df, self.signature)
        if isinstance(self.model, PipelineModel):
            return classify(df, self.model)
        input_cols = [
            field["name"]
            for field in json.loads(self.signature)
            if field["name"] in df.columns
        ]
        return apply_predictor(df, self.model, input_cols, self.output_type)


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    feature_cols: Sequence[str],
    artifact_location: str,
    run_id: str,
) -> DataFrame:
    """Save a forest and return its row for the run log's ``models`` table, with its trees in serving format."""
    location = _new_location(artifact_location, run_id)
    trees_df = model.stages[-1].table
    trees_df.write.parquet(f"{location}/{TREES_FOLDER}", compression="zstd")
    return _build_model_row(
        _to_stored_forest(spark.read.parquet(f"{location}/{TREES_FOLDER}")),
        location,
        feature_cols,
        run_id,
    )


def save_predictor(
    spark: SparkSession,
    model: Predictor,
    feature_cols: Sequence[str],
    output_type: str,
    artifact_location: str,
    run_id: str,
) -> DataFrame:
    """Pickle any model with a ``predict`` method and return its row for the run log's ``models`` table."""
    location = _new_location(artifact_location, run_id)
    HadoopFolder(spark, location).publish_bytes(
        PREDICTOR_FILE, cloudpickle.dumps(model)
    )
    return _build_model_row(
        create_single_row_df(spark, output_type=output_type),
        location,
        feature_cols,
        run_id,
    )


def load_model(run_log: RunLog, model_uri: str) -> SavedModel:
    """Load the latest ready model at ``runs:/<run_id>/<name>`` using only persisted data.

    Loading a pickled predictor can execute arbitrary code, so only use trusted run logs.
    """
    models_df = run_log.read("models")
    columns = [
        name
        for name in ("artifact_location", "signature", "output_type")
        if name in models_df.columns
    ]
    model_row = (
        latest_models_by_uri(models_df, columns)
        .where(col("model_uri") == model_uri)
        .first()
    )
    if not model_row:
        raise LookupError(f"No ready model is recorded at {model_uri!r}.")
    if not model_row.asDict().get("output_type"):
        feature_cols = [field["name"] for field in json.loads(model_row["signature"])]
        forest = FittedForest(
            _read_trees(run_log.spark, model_row["artifact_location"]), feature_cols
        )
        return SavedModel(PipelineModel([forest]), model_row["signature"])
    model_bytes = HadoopFolder(
        run_log.spark, model_row["artifact_location"]
    ).read_bytes(PREDICTOR_FILE)
    return SavedModel(
        cloudpickle.loads(model_bytes), model_row["signature"], model_row["output_type"]
    )


def _new_location(artifact_location: str, run_id: str) -> str:
    return f"{artifact_location}/{run_id}/{MODEL_NAME}-{uuid.uuid4().hex}"


def _build_model_row(
    model_df: DataFrame, location: str, feature_cols: Sequence[str], run_id: str
) -> DataFrame:
    with_size_df = model_df.withColumn(
        "size_bytes",
        lit(HadoopFolder(model_df.sparkSession, location).size_bytes()).cast("bigint"),
    )
    return describe_models(
        with_size_df,
        lit(run_id),
        MODEL_NAME,
        location,
        feature_cols,
        keep=with_size_df.columns,
    )


def _read_trees(spark: SparkSession, location: str) -> DataFrame:
    """Read a saved forest's trees. Also supports the MLlib pipeline format, which stores one row per node."""
    if HadoopFolder(spark, location).contains(TREES_FOLDER):
        return spark.read.parquet(f"{location}/{TREES_FOLDER}")
    node_expr = """(
        id, IF(leftChild < 0, -1, split.featureIndex) AS feature,
        coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold,
        IF(leftChild < 0, id, leftChild) AS lo, rightChild AS hi,
        transform(impurityStats, weight -> weight / aggregate(impurityStats, 0D, (a, b) -> a + b)) AS shares)"""
    nodes_df = spark.read.parquet(f"{location}/stages/*/data").selectExpr(
        "treeID AS tree", "nodeData.*"
    )
    trees_df = nodes_df.groupBy("tree").agg(
        expr(f"sort_array(collect_list({node_expr})) AS nodes")
    )
    split_exprs = [
        f"nodes.{name} AS {name}" for name in ("feature", "threshold", "lo", "hi")
    ]
    return trees_df.selectExpr(
        "tree",
        "size(nodes[0].shares) AS classes",
        *split_exprs,
        "flatten(nodes.shares) AS shares",
    )


def _to_stored_forest(trees_df: DataFrame) -> DataFrame:
    """Aggregate trees into one row with a ``forest`` column of node arrays; leaf nodes set only ``label``."""

    def to_serving_format(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            tree = Tree.from_row(row)
            is_leaf = tree.feature == LEAF
            split_arrays = [
                pa.array(column, mask=is_leaf)
                for column in (tree.feature, tree.threshold, tree.lo, tree.hi)
            ]
            labels = pa.array(
                tree.shares.argmax(axis=1)[np.where(is_leaf, tree.lo, 0)], mask=~is_leaf
            )
            nodes = pa.StructArray.from_arrays(
                [*split_arrays, labels], ["feature", "threshold", "lo", "hi", "label"]
            )
            yield pa.record_batch(
                {
                    "tree": [row["tree"]],
                    "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
                }
            )

    forest_expr = expr("sort_array(collect_list(struct(tree, nodes))).nodes AS forest")
    return trees_df.mapInArrow(to_serving_format, _SERVABLE_TREE_SCHEMA).agg(
        forest_expr
    )
