"""Decimal-exact sums, means and rounding, computed with doubles.

Readings are short decimals that doubles can only approximate. With a naive sum, a mean that falls
on a rounding tie depends on row order. Scaling values to integer millionths makes addition exact
and order-independent at ordinary floating-point speed. Totals beyond a few billion gradually lose
precision, whereas a decimal type would overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLION = 1e6

# Floating-point noise this many times smaller than the last kept digit is removed before rounding.
_NOISE_RATIO = 1e9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round with ties away from zero. Never returns negative zero."""
    return F.round(value, decimals) + 0.0


def round_half_even(value: Column, decimals: int) -> Column:
    """Remove floating-point noise, then round with ties to even."""
    scale = 10.0**decimals
    denoised = F.rint(value * (scale * _NOISE_RATIO)) / _NOISE_RATIO
    return F.rint(denoised) / scale + 0.0


def exact_sum(column: str) -> Column:
    """Aggregate non-null values into an exact sum, or null if there are none."""
    return _sum_of_millionths(column) / _MILLION


def mean_half_up(column: str, decimals: int) -> Column:
    """Aggregate non-null values into an exact mean, rounded with ties away from zero."""
    return F.round(_scaled_mean(column, decimals)) / 10.0**decimals + 0.0


def mean_half_even(column: str, decimals: int) -> Column:
    """Aggregate non-null values into an exact mean, rounded with ties to even."""
    return F.rint(_scaled_mean(column, decimals)) / 10.0**decimals + 0.0


def root_mean_square(value: Column) -> Column:
    """Aggregate values into their root mean square, e.g. the RMSE of prediction errors."""
    return F.sqrt(F.avg(value * value))


def _sum_of_millionths(column: str) -> Column:
    return F.sum(F.rint(F.col(column) * _MILLION))


def _scaled_mean(column: str, decimals: int) -> Column:
    """Compute mean * 10**decimals with one division of whole numbers, so ties stay exact."""
    return F.try_divide(
        _sum_of_millionths(column), F.count(column) * (_MILLION / 10**decimals)
    )
