"""Bucket values into numbered bands for dashboard colour coding."""

from collections.abc import Sequence

from pyspark.sql import Column

# Inclusive lower bound of each band except the first.
CURRENT_TEMPERATURE_EDGES = (10, 20, 32, 38)
DAILY_TEMPERATURE_EDGES = (18, 28, 35)
COMFORT_EDGES = (40, 70)
HEAT_INDEX_EDGES = (32, 40)

# Maximum absolute prediction error, in degrees, for bands 0 and 1.
ERROR_LIMITS = (1, 2)


def band_index(value: Column, edges: Sequence) -> Column:
    """Return the zero-based band index. Edge values fall in the higher band; nulls propagate."""
    return sum((value >= edge).cast("int") for edge in edges)


def error_band(abs_error: Column) -> Column:
    """Bucket a prediction error as 0 (small), 1 (moderate) or 2 (large). Nulls propagate."""
    return sum((abs_error > limit).cast("int") for limit in ERROR_LIMITS)
