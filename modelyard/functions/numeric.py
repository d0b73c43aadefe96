"""Numeric helpers with explicit handling of nulls, NaN, infinities and rounding error."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from modelyard.functions.columns import as_column, quoted

# Relative tolerance for detecting a constant series. Means of identical values
# can differ slightly because of floating-point rounding.
ROUNDING_TOLERANCE = 1e-12


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. The result is never null."""
    return coalesce(F.abs(as_column(value)) < math.inf, lit(False))


def all_finite(column_names: Sequence[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite."""
    return expr(
        "("
        + " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in column_names)
        + ") IS TRUE"
    )


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
