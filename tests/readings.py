"""Synthetic meter readings for the tests."""

import numpy as np

from modelyard.operators.series import SeriesLayout
from tests.support import INF, NAN, at

LAYOUT = SeriesLayout(("m1", "m2"), keys=("meter_id",), row_id="reading_id")
SCHEMA = "reading_id bigint, meter_id bigint, dt timestamp_ntz, m1 double, m2 double"


def add_reading_ids(rows) -> list[tuple]:
    """Prepend a sequential reading_id to each (meter_id, dt, m1, m2) row."""
    return [(reading_id, *row) for reading_id, row in enumerate(rows)]


def generate_messy_readings(seed: int, count: int = 600) -> list[tuple]:
    """Generate skewed data for three meters with duplicate timestamps, missing hours, null/NaN runs and infinities."""
    rng = np.random.default_rng(seed)

    def generate_values(length: int) -> list[float | None]:
        values = rng.normal(size=length).round(3).tolist()
        for start in rng.integers(-5, length, size=length // 25 + 1):
            for index in range(
                max(start, 0), min(start + rng.choice([1, 2, 9, 10, 11, 30]), length)
            ):
                values[index] = rng.choice([None, NAN])
        for index in rng.integers(length, size=3):
            values[index] = rng.choice([INF, -INF]).item()
        return values

    rows = [(1, None, 1.0, 1.0)]
    for meter_id, length in ((1, count * 3 // 4), (2, count // 5), (3, count // 20)):
        hour_offsets = np.cumsum(
            rng.choice([0, 0.25, 0.5, 2.5], size=length, p=[0.1, 0.6, 0.28, 0.02])
        )
        rows += [
            (meter_id, at(offset), *values)
            for offset, *values in zip(
                hour_offsets, generate_values(length), generate_values(length)
            )
        ]
    return add_reading_ids(rows)


def generate_learnable_readings(
    meter_id: int, hours: int, noise_std: float, seed: int = 0
) -> list[tuple]:
    """Generate hourly (meter_id, dt, m1, m2) rows where m1 is the previous hour's m2 squared, plus Gaussian noise."""
    rng = np.random.default_rng(seed + meter_id)
    feature = rng.uniform(-2, 2, hours + 1)
    target = feature[:-1] ** 2 + rng.normal(0, noise_std, hours)
    return [
        (meter_id, at(hour), target[hour].item(), feature[hour + 1].item())
        for hour in range(hours)
    ]
