"""Parse, validate, convert and compare numeric measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    lit,
    nanvl,
    replace,
    rint,
    signum,
    trim,
    try_divide,
    when,
)

# Spark's cast alone would also accept "NaN", "Infinity", "1d", hexadecimal and whitespace-padded strings.
_DECIMAL_REGEX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

RELATIVE_TOLERANCE = 1e-12
"""Relative differences within this tolerance are treated as floating-point error."""

ABSOLUTE_TOLERANCE = 1e-9
"""A spread below this threshold is treated as zero."""


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Uses a range filter to allow predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check that the value is finite and strictly positive."""
    return (value > 0) & (value < math.inf)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent. Returns null for any other input."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_REGEX) & (F.abs(number) < math.inf), number)


def parse_decimal_comma(text: Column) -> Column:
    """Parse like :func:`parse_decimal`, but trim spaces and accept a comma as the decimal separator."""
    return parse_decimal(replace(trim(text), lit(","), lit(".")))


def convert_units(
    value: Column | str, divisor: Column | str, multiplier: Column
) -> Column:
    """Return ``value / divisor * multiplier``, or null if the divisor is zero."""
    return try_divide(value, divisor) * multiplier


def round_for_comparison(value: Column) -> Column:
    """Round to nine decimal places so that comparisons do not depend on Spark's summation order.

    Ties round away from zero. Spark's built-in ``round`` is much slower because it converts each value via a string.
    """
    scaled = F.abs(value) * 1e9
    return when(
        scaled < 2.0**52, signum(value) * floor(scaled + 0.5) / 1e9 + 0.0
    ).otherwise(value)


def less_when_rounded(left: Column, right: Column) -> Column:
    """Check ``left < right`` at nine decimal places. The unrounded check comes first to short-circuit most rows."""
    return (left < right) & (round_for_comparison(left) < round_for_comparison(right))


def less_beyond_noise(
    left: Column, right: Column, tolerance: float = RELATIVE_TOLERANCE
) -> Column:
    """Check that ``left < right`` by more than ``tolerance``, relative to the larger magnitude."""
    return right - left > greatest(F.abs(left), F.abs(right)) * tolerance


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even, then unscale. Negative zero is normalised to 0.0."""
    scale = 10.0**digits
    return rint(value * scale) / scale + 0.0
