"""One-hot encode category codes as plain arrays or 0/1 columns, for use outside Spark ML."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from spokecast.operators.frames import create_small_dataframe
from spokecast.schema import CODED_COLUMNS, CODES

# Codes above this are treated as invalid, so that one bad row cannot widen every vector.
MAX_CODE = 99


@dataclass(frozen=True)
class FittedOneHotEncoder:
    """A one-hot encoder whose vector sizes are fixed at fit time.

    The layout matches Spark ML's `OneHotEncoder`: if `m` is the largest code seen, a vector has one
    element for each code from 0 to `m` - 1, and code `m` is all zeros. Null, negative or larger
    codes produce a null vector, whereas Spark ML's encoder would fail the job.
    """

    largest_codes: Mapping[str, int | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] = CODED_COLUMNS
    ) -> FittedOneHotEncoder:
        """Find the largest code in each of `columns` in a single pass."""
        max_codes = [largest_code(col(name)).alias(name) for name in columns]
        return cls(df.agg(*max_codes).first().asDict())

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each coded column with `<name>_vec`."""
        vectors = {
            f"{name}_vec": _one_hot(col(name), max_code)
            for name, max_code in self.largest_codes.items()
        }
        return df.withColumns(vectors).drop(*self.largest_codes)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the encoder to a one-row DataFrame for storage."""
        schema = ", ".join(f"{name} int" for name in self.largest_codes)
        return create_small_dataframe(
            spark, [tuple(self.largest_codes.values())], schema
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> FittedOneHotEncoder:
        """Restore an encoder from a DataFrame created by `to_frame`."""
        return cls(df.first().asDict())


def largest_code(code: Column) -> Column:
    """Return an aggregate for the largest valid code, which determines the vector size."""
    return F.max(when(code.between(0, MAX_CODE), code)).cast("int")


def _one_hot(code: Column, max_code: int | None) -> Column:
    if max_code is None:
        return lit(None).cast("array<double>")
    indicators = array(*((code == index).cast("double") for index in range(max_code)))
    return when(code.between(0, max_code), indicators.cast("array<double>"))


def with_indicators(
    df: DataFrame, columns: Sequence[str] = CODED_COLUMNS, codes: Sequence[int] = CODES
) -> DataFrame:
    """Replace each coded column with one 0/1 column `<name>_<code>` per code, preserving nulls."""
    indicators = {
        f"{name}_{code}": (col(name) == code).cast("int")
        for name in columns
        for code in codes
    }
    return df.withColumns(indicators).drop(*columns)
