"""Builders for the small stored forest models used in the tests."""

from modelyard.sources.schemas import SCORING_REQUESTS
from tests.support import at

FEATURES = ("x", "y")
REQUESTS_SCHEMA = SCORING_REQUESTS
MODELS_SCHEMA = """
    model_id string, run_id string, model_name string, status int, created_at timestamp_ntz, signature string,
    forest array<array<struct<feature: int, threshold: double, lo: int, hi: int, label: bigint>>>"""
# Synthetic JSON payloads: two with trailing data, and a valid one with a duplicate key in an unused field.
TRAILING_DATA_PAYLOADS = ['[{"x":1,"y":1}],[]]', '[{"x":1,"y":1}],null] junk']
DUPLICATE_KEY_PAYLOAD = '[{"x":1,"y":1,"o":{"a":1,"a":2}}]'


def leaf(label: int) -> dict:
    return {"label": label}


def make_stump(
    feature: int, threshold: float, low_label: int, high_label: int
) -> list[dict]:
    return [
        {"feature": feature, "threshold": threshold, "lo": 1, "hi": 2},
        leaf(low_label),
        leaf(high_label),
    ]


def model(model_id: str, forest: list | None, **overrides) -> dict:
    """A ready model, by default at runs:/r/model."""
    defaults = {"run_id": "r", "model_name": "model", "status": 2, "created_at": at(0)}
    return {"model_id": model_id, "forest": forest, **defaults, **overrides}
