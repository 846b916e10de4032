"""Numeric parsing of raw strings and arithmetic helpers shared by reports."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    nanvl,
    raise_error,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from cartilha.functions.text import named, quoted

# Spark's built-in cast also accepts `57.3d`, `NaN` and hexadecimal, all of which are invalid here.
DECIMAL_TEXT = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
INTEGER_TEXT = r"\A *[+-]?[0-9]++ *\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. `x % inf` is `x` for finite values and NaN otherwise."""
    return nan_to_null(value % math.inf)


def parse_number(name: str) -> Column:
    """Parse a string column as a double, returning null unless it is a finite decimal number."""
    quoted_name = quoted(name)
    return expr(
        f"if({quoted_name} RLIKE r'{DECIMAL_TEXT}', nanvl(double({quoted_name}) % double('inf'), NULL), NULL)"
    )


def parse_integer(name: str) -> Column:
    """Parse a string column as a 64-bit integer, returning null for invalid values."""
    quoted_name = quoted(name)
    return expr(
        f"if({quoted_name} RLIKE r'{INTEGER_TEXT}', try_cast({quoted_name} AS long), NULL)"
    )


def as_number(df: DataFrame, name: str) -> Column:
    """Convert a string or numeric column to double. Malformed values and NaN become null."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_number(name)
    return expr(f"nanvl(double({quoted(name)}), NULL)")


def as_required_integer(df: DataFrame, name: str) -> Column:
    """Convert a column to long, truncating fractions. A null or malformed value fails the job."""
    is_integer = isinstance(df.schema[name].dataType, IntegralType)
    value = named(name) if is_integer else as_number(df, name)
    return coalesce(
        value.cast("long"), raise_error(f"{name} is missing or not a number")
    )


def round_hundredths(value: Column) -> Column:
    """Round to two decimal places, half-even on the scaled double, to match published figures."""
    return rint(value * 100) / 100


def round_mean(mean: Column) -> Column:
    """Round a mean like `round_hundredths`, after removing floating-point noise.

    The trailing digits depend on the order of a distributed sum and would make ties nondeterministic.
    """
    return rint(F.round(mean * 100, 7)) / 100


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or null on division by zero."""
    return try_divide(numerator, denominator) * 100


def percent_or_zero(numerator: Column, denominator: Column) -> Column:
    """Like `percent`, but return zero if `denominator` is not positive. Null inputs still give null."""
    return when((denominator <= 0) & numerator.isNotNull(), 0.0).otherwise(
        percent(numerator, denominator)
    )


def null_if_out_of_range(value: Column, min_value: float, max_value: float) -> Column:
    """Return `value` if it is within the inclusive range, otherwise null."""
    return when(value.between(min_value, max_value), value)


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp `value` to a range, preserving nulls."""
    return (
        when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )
