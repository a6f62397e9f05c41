"""Column helpers for rounding, safe division and parsing numeric strings."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    format_string,
    lit,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

# One digit below the maximum decimal precision, so adding two values does not reduce the scale.
EXACT_DECIMAL_TYPE = "decimal(37, 18)"

# At this magnitude a double cannot represent five decimal places, and scaling it risks bigint overflow.
_MAX_ROUNDED_VALUE = 1e13
# Accuracy for percentile_approx: the rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1000


def round5(value: Column) -> Column:
    """Round to five decimal places, rounding values within 1e-11 of a tie toward positive infinity.

    Ratings and ranks are repeatedly halved and rounded, so exact ties are common. The tolerance
    keeps the result independent of floating-point summation order.
    """
    return when(
        F.abs(value) < _MAX_ROUNDED_VALUE, floor(value * 1e5 + 0.500001) / 1e5
    ).otherwise(value)


def exact(value: Column) -> Column:
    """Cast a double to decimal so sums are order-independent and do not drift when values are retracted."""
    return value.cast(EXACT_DECIMAL_TYPE)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return coalesce(value, lit(0))


def population_stddev(value: Column | str) -> Column:
    """Compute the population standard deviation, returning exactly 0 when all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def approx_quantiles(value: Column | str, percentiles: Sequence[int]) -> list[Column]:
    """Compute approximate quantiles named ``p50``, ``p90``, etc. from a single mergeable sketch."""
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def parse_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as a bigint, returning null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("bigint"))


def parse_signed_count(text: Column) -> Column:
    """Like `parse_count`, but allow a sign and surrounding spaces."""
    return when(text.rlike(r"\A *[+-]?[0-9]{1,9} *\z"), text.try_cast("bigint"))


def parse_id(text: Column) -> Column:
    """Parse an integer that fits in a bigint, returning null for any other input."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def parse_finite(text: Column) -> Column:
    """Parse a number such as ``1`` or ``2.5e-01``, returning null for NaN, infinity and malformed input."""
    number = text.try_cast("double")
    is_well_formed = text.rlike(
        r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
    )
    return when(is_well_formed & (F.abs(number) <= sys.float_info.max), number)


def format_five_decimals(value: Column | str) -> Column:
    """Format a number with exactly five decimal places."""
    return format_string("%.5f", value)
