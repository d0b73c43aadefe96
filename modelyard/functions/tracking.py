"""Constants and column expressions for run tracking: statuses, run names and model URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    desc_nulls_last,
    expr,
    lit,
    min_by,
    regexp_extract,
    struct,
    try_element_at,
)

from modelyard.functions.columns import as_column

# Status codes for runs and logged models, and the stages of a registered model version.
RUN_FINISHED = 3
MODEL_READY = 2
STAGES = ("None", "Staging", "Production", "Archived")

RUN_NAME_TAG = "run_name"
VERSION_SEPARATOR = " v"


def is_active() -> Column:
    return expr("lifecycle_stage = 'active'")


def is_completed() -> Column:
    """Return true if a run is active and has finished."""
    return expr(f"lifecycle_stage = 'active' AND status = {RUN_FINISHED}")


def newest_first() -> list[Column]:
    """Return the sort order for runs: ``start_time`` descending with nulls last, then ``run_id``."""
    return [desc_nulls_last("start_time"), asc("run_id")]


def latest_run_value(value: Column) -> Column:
    """Return an aggregate that selects ``value`` from the first run in ``newest_first`` order."""
    negated_start_time = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - start_time")
    return min_by(
        value, struct(col("start_time").isNull(), negated_start_time, "run_id")
    )


def last_value_for_key(entries: Column | str, key: Column | str) -> Column:
    """Return the last value for ``key`` in an array of parameters or tags, or null if the key is absent."""
    return try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), lit(-1)
    )["value"]


def follows_naming_scheme(run_name: Column | str, prefix: Column | str) -> Column:
    name = as_column(run_name)
    return name.startswith(as_column(prefix)) & name.contains(VERSION_SEPARATOR)


def parse_version(run_name: Column | str) -> Column:
    """Parse the version after the last ' v' (an optional sign and up to 18 digits), or return null if invalid."""
    return regexp_extract(
        run_name, VERSION_SEPARATOR + r" *([+-]?[0-9]{1,18}) *\z", 1
    ).try_cast("bigint")


def versioned_name(prefix: Column | str, version: Column | str) -> Column:
    return concat(prefix, lit(VERSION_SEPARATOR), as_column(version).cast("string"))


def model_uri(run_id: Column | str, model_name: Column | str) -> Column:
    return concat(lit("runs:/"), run_id, lit("/"), model_name)


def is_model_uri(text: Column | str) -> Column:
    return as_column(text).rlike(r"(?s)\Aruns:/[^/]+/.")
