"""Strict number parsing, and arithmetic that safely handles null, NaN and infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, when

# Stricter than Spark's casts, which accept padded integers, "NaN", "1d" and hexadecimal doubles.
INTEGER_PATTERN = r"^[+-]?\d++\z"
DOUBLE = r"^[ \t\r\n]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t\r\n]*+\z"


def is_finite(value: Column) -> Column:
    """Check whether `value` is finite. Returns false (never null) for null, NaN and infinity."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return value.isNotNull() & (F.abs(value.cast("double")) < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return when(is_finite(value), value)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse `text` as an `int`, `bigint` or finite `double`, returning null for invalid input."""
    if data_type != "double":
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    value = text.try_cast("double")
    return when(text.rlike(DOUBLE) & (F.abs(value) < float("inf")), value)


def band_start(value: Column, bin_width: float) -> Column:
    """Round `value` down to a multiple of `bin_width`."""
    # The remainder is exact, whereas floor(value / bin_width) rounds and is limited to 64 bits.
    remainder = value % bin_width
    return value - remainder - when(remainder < 0, bin_width).otherwise(0.0)


def root_mean_square(error: Column) -> Column:
    """Aggregate `error` into an RMSE; null for a group with no non-null values."""
    return sqrt(avg(error * error))
