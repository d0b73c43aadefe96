"""General helpers for building expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, sha2, substring, to_json, transform


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    return col(quoted(value)) if isinstance(value, str) else value


def over(partition_by: Sequence[str], order_by: str, whole: bool = False) -> str:
    """Build a SQL OVER clause. The window frame ends at the current row, or spans the partition if ``whole`` is set."""
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_by))} " if partition_by else ""
    )
    frame_clause = (
        " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING" if whole else ""
    )
    return f"OVER ({partition_clause}ORDER BY {quoted(order_by)}{frame_clause})"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def stable_id(*parts: Column | str) -> Column:
    """Hash ``parts`` into a deterministic id of 32 hex digits, so a restarted job derives the same ids."""
    parts_json = to_json(array(*[as_column(part).cast("string") for part in parts]))
    return substring(sha2(parts_json, 256), 1, 32)
