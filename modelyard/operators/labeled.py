"""Validation, deduplication and profiling of labeled feature tables for classification."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    count_if,
    lit,
    md5,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NumericType

from modelyard.functions.columns import as_column, quoted
from modelyard.functions.numeric import all_finite, is_finite
from modelyard.validation import require_columns

DUPLICATE_COUNT_COL = "_repeats"


@dataclass(frozen=True)
class LabeledLayout:
    """Column layout with numeric ``features``, a unique ``row_id`` and a zero-based class ``label``."""

    features: tuple[str, ...]
    row_id: str
    label: str = "label"

    def checked(self, df: DataFrame) -> DataFrame:
        """Validate the schema and select the id, the features as doubles and the label as ``label``."""
        require_columns(df, [self.row_id])
        require_columns(df, self.features, NumericType)
        require_columns(df, [self.label], IntegralType)
        feature_exprs = [
            f"double({name}) AS {name}" for name in map(quoted, self.features)
        ]
        return df.selectExpr(
            quoted(self.row_id),
            *feature_exprs,
            f"bigint({quoted(self.label)}) AS label",
        )

    def trainable(self, df: DataFrame) -> DataFrame:
        """Return the rows with finite features and a non-null label."""
        return self.checked(df).where(
            all_finite(self.features) & F.col("label").isNotNull()
        )

    def unlabeled(self, df: DataFrame) -> DataFrame:
        """Return the rows with finite features and a null label."""
        return self.checked(df).where(
            all_finite(self.features) & F.col("label").isNull()
        )


def validate_labeled_rows(df: DataFrame, layout: LabeledLayout) -> DataFrame:
    """Return each row with its feature array and an ``outcome``: 'bad_features', 'unlabeled' or 'ready'."""
    first_invalid_feature = coalesce(
        *[when(~is_finite(name), name) for name in layout.features]
    )
    features_valid = F.col("bad_feature").isNull()
    outcome = (
        when(~features_valid, "bad_features")
        .when(F.col("label").isNull(), "unlabeled")
        .otherwise("ready")
    )
    return (
        layout.checked(df)
        .withColumn("bad_feature", first_invalid_feature)
        .select(
            layout.row_id,
            when(features_valid, array(*map(as_column, layout.features))).alias(
                "features"
            ),
            "label",
            outcome.alias("outcome"),
            "bad_feature",
        )
    )


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Deduplicate each group by features and ``label``, storing the row count in ``DUPLICATE_COUNT_COL``."""
    return df.groupBy(*keys, "label", *map(as_column, features)).agg(
        count("*").alias(DUPLICATE_COUNT_COL)
    )


def profile_datasets(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return each dataset's size, feature names, non-finite value count and a digest of its feature rows.

    The digest sums row hashes, so it is independent of order and partitioning but sensitive to duplicates.
    """
    feature_cols = [as_column(name) for name in features]
    # Spark's hash functions skip nulls, so add null flags to distinguish (null, 1) from (1, null).
    row_hash = xxhash64(*feature_cols, *[col.isNull() for col in feature_cols])
    digest_input = concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(38, 0)")))
    return df.groupBy(*keys).agg(
        count("*").alias("num_rows"),
        (count("*") * len(features)).alias("num_elements"),
        sum(count_if(~is_finite(col)) for col in feature_cols).alias("bad_elements"),
        lit(list(features)).alias("feature_names"),
        md5(digest_input).alias("digest"),
    )
