"""Column layout of a time series table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from modelyard.functions.columns import quoted
from modelyard.validation import TIME_TYPES, SchemaError, require_columns


@dataclass(frozen=True)
class SeriesLayout:
    """Column roles for a table containing one or more time series.

    ``measures`` are the numeric columns; the first is the forecast target. ``keys`` identify each
    series; without keys, the table is a single series. ``row_id`` breaks ties between readings of
    a series with the same timestamp and can be omitted if timestamps are unique.
    """

    measures: tuple[str, ...]
    time: str = "dt"
    keys: tuple[str, ...] = ()
    row_id: str | None = None

    @classmethod
    def discover(
        cls,
        readings: DataFrame,
        time: str = "dt",
        keys: Sequence[str] = (),
        row_id: str | None = None,
    ) -> "SeriesLayout":
        """Infer a layout from ``readings``, using all remaining numeric columns as measures in schema order."""
        reserved_columns = {time, row_id, *keys}
        numeric_columns = (
            field.name
            for field in readings.schema
            if isinstance(field.dataType, NumericType)
        )
        return cls(
            tuple(name for name in numeric_columns if name not in reserved_columns),
            time,
            tuple(keys),
            row_id,
        )

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns for readings within a series."""
        return (self.time, self.row_id) if self.row_id else (self.time,)

    def keyed(self, df: DataFrame) -> tuple[DataFrame, "SeriesLayout"]:
        """Return the DataFrame and layout with a join key, adding a constant ``series`` key if there is none."""
        if self.keys:
            return df, self
        return df.selectExpr("*", "'all' AS series"), replace(self, keys=("series",))

    def dated(self, readings: DataFrame) -> DataFrame:
        """Validate the schema, drop readings with a null timestamp and replace NaN measures with null."""
        if not self.measures:
            raise SchemaError("a series needs at least one numeric measure")
        require_columns(readings, [self.time], TIME_TYPES)
        require_columns(readings, self.measures, NumericType)
        require_columns(readings, [*self.keys, *self.order])
        return readings.where(f"{quoted(self.time)} IS NOT NULL").selectExpr(
            *map(quoted, [*self.keys, *self.order]),
            *[
                f"nanvl(double({name}), NULL) AS {name}"
                for name in map(quoted, self.measures)
            ],
        )
