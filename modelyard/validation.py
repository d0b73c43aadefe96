"""Schema validation for job inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

TIME_TYPES = (TimestampType, TimestampNTZType)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an unsupported type."""


def require_columns(
    df: DataFrame,
    columns: Iterable[str],
    allowed_types: type | tuple[type, ...] = DataType,
) -> None:
    """Raise ``SchemaError`` listing every required column that is missing or has an unsupported type."""
    column_types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"column {name!r} has the unusable type {column_types[name].simpleString()}"
            if name in column_types
            else f"column {name!r} is missing"
        )
        for name in columns
        if not isinstance(column_types.get(name), allowed_types)
    ]
    if errors:
        raise SchemaError("; ".join(errors))
