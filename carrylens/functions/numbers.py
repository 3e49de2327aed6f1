"""Column expressions for doubles, which may be NaN or infinite in venue data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, nullif, rint, shiftright, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; a Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite; null for null input.

    NaN yields false because Spark orders it above infinity.
    """
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_valid_price(value: Column | str) -> Column:
    """Check whether a price is finite and greater than zero."""
    return is_finite(value) & (as_column(value) > 0)


def null_if_zero(value: Column | str) -> Column:
    """Replace 0 with null, since some venues send 0 for a missing value."""
    return nullif(as_column(value), lit(0))


def display_percent(fraction: Column | str) -> Column:
    """Convert a fraction to a percentage with one decimal, rounding half-even in floating point."""
    return rint(as_column(fraction) * 100 * 10) / 10


def median_of_sorted(values: Column, skip: Column | None = None) -> Column:
    """Return the median of a small ascending array, optionally excluding index ``skip``."""
    size = F.size(values) if skip is None else F.size(values) - 1

    def get_element(index: Column) -> Column:
        return get(
            values, index if skip is None else index + (index >= skip).cast("int")
        )

    return (get_element(shiftright(size - 1, 1)) + get_element(shiftright(size, 1))) / 2
