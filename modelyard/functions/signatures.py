"""Model input signatures: JSON arrays of ``type``, ``name`` and ``required``."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json
from pyspark.sql.types import NumericType, StringType

from modelyard.validation import require_columns

ACCEPTED_TYPES = {"double": NumericType, "string": StringType}


def build_signature(features: Sequence[str]) -> str:
    """The signature of a model that requires these numeric inputs."""
    return json.dumps(
        [{"type": "double", "name": name, "required": True} for name in features]
    )


def signature_inputs(signature: Column | str) -> Column:
    return from_json(
        signature, "array<struct<type: string, name: string, required: boolean>>"
    )


def validate_signature(rows: DataFrame, signature: str) -> None:
    """Raise ``SchemaError`` if a required input is no column of ``rows``, or any input has a wrong type."""
    expected = [
        entry
        for entry in json.loads(signature)
        if entry["required"] or entry["name"] in rows.columns
    ]
    for kind, usable in ACCEPTED_TYPES.items():
        require_columns(
            rows, [entry["name"] for entry in expected if entry["type"] == kind], usable
        )
