"""Batch inference for models trained outside Spark, using only their ``predict`` method."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, NumericType

from modelyard.functions.columns import as_column
from modelyard.functions.numeric import is_finite


class Predictor(Protocol):
    def predict(self, input_pdf: pd.DataFrame) -> ArrayLike:
        """Return one prediction per row of named input columns."""


def apply_predictor(
    df: DataFrame, model: Predictor, input_cols: Sequence[str], output_type: str
) -> DataFrame:
    """Add the model's output as ``predicted``. Rows with a null or non-finite input are not scored and get null.

    The model is sent once to each task, and no shuffle is required.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(output_type))

    @arrow_udf(output_type)
    def predict(is_valid: pa.Array, *columns: pa.Array) -> pa.Array:
        valid_pdf = (
            pa.table(list(columns), list(input_cols)).filter(is_valid).to_pandas()
        )
        predictions = pa.array(
            np.ravel(model.predict(valid_pdf)) if len(valid_pdf) else [], arrow_type
        )
        return pc.replace_with_mask(
            pa.nulls(len(is_valid), arrow_type), is_valid, predictions
        )

    numeric_cols = {
        name for name in input_cols if isinstance(df.schema[name].dataType, NumericType)
    }
    is_valid = reduce(
        and_,
        [
            is_finite(name) if name in numeric_cols else as_column(name).isNotNull()
            for name in input_cols
        ],
    )
    input_exprs = [
        as_column(name).cast("double") if name in numeric_cols else as_column(name)
        for name in input_cols
    ]
    return df.withColumn("predicted", predict(is_valid, *input_exprs))


class NearestMeanClassifier(NamedTuple):
    """Nearest-centroid baseline classifier. Ties resolve to the smallest label."""

    features: list[str]
    labels: np.ndarray
    means: np.ndarray

    def predict(self, input_pdf: pd.DataFrame) -> np.ndarray:
        values = input_pdf[self.features].to_numpy()
        return self.labels[
            np.argmin(
                [np.square(values - mean).sum(axis=1) for mean in self.means], axis=0
            )
        ]


def fit_nearest_mean(df: DataFrame, features: Sequence[str]) -> NearestMeanClassifier:
    """Fit one centroid per label from finite features, collecting one row per class to the driver."""
    mean_exprs = [avg(as_column(name)).alias(name) for name in features]
    centroids = (
        df.groupBy("label").agg(*mean_exprs).toArrow().sort_by("label").to_pandas()
    )
    return NearestMeanClassifier(
        list(features),
        centroids["label"].to_numpy(),
        centroids[list(features)].to_numpy(),
    )
