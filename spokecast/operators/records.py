"""Parse and validate raw records for modelling, and give invalid records a rejection reason.

A record is usable if its datetime can be parsed, its season and weather are known codes, and none
of its numeric values is null, NaN or infinite. The label and the CSV reader's line error column
are also checked when present.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from spokecast.functions.datetimes import calendar_parts, parse_datetime
from spokecast.functions.numbers import is_finite
from spokecast.operators.frames import all_of, with_columns_evaluated_once
from spokecast.schema import (
    CODED_COLUMNS,
    CODES,
    CORRUPT_LINE_COLUMNS,
    LINE_ERROR_COLUMN,
    NUMERIC_COLUMNS,
    RECORD_SCHEMA,
)

Codes = Mapping[str, Collection[int]]

KNOWN_CODES = dict.fromkeys(CODED_COLUMNS, CODES)


def with_parsed_datetime(records: DataFrame) -> DataFrame:
    """Replace the `datetime` string with a timestamp, or null if unparseable. No row is dropped."""
    return with_columns_evaluated_once(
        records, {"datetime": parse_datetime(col("datetime"))}
    )


def with_parsed_and_raw_datetime(records: DataFrame) -> DataFrame:
    """Parse `datetime`, keeping the raw string as `datetime_text`."""
    return with_parsed_datetime(records.withColumn("datetime_text", col("datetime")))


def with_calendar_parts(records: DataFrame) -> DataFrame:
    """Add `year`, `month`, `day`, `hour` and `minute` columns from the parsed `datetime`."""
    return records.withColumns(calendar_parts(col("datetime")))


def filter_valid_datetimes(records: DataFrame) -> DataFrame:
    """Parse `datetime` and drop records where it is missing or unparseable."""
    return with_parsed_datetime(records).filter(col("datetime").isNotNull())


def filter_invalid_datetimes(records: DataFrame) -> DataFrame:
    """Return the raw records that `filter_valid_datetimes` drops, with a rejection `reason`."""
    return _filter_invalid_records(records, ["datetime"])


def usable_records(records: DataFrame) -> DataFrame:
    """Return the records that pass validation, with `datetime` parsed. Duplicates are kept."""
    checks = [
        _is_valid_value(name, KNOWN_CODES)
        for name in NUMERIC_COLUMNS
        if name in records.columns
    ]
    if LINE_ERROR_COLUMN in records.columns:
        checks.append(col(LINE_ERROR_COLUMN).isNull())
    return filter_valid_datetimes(
        records.filter(all_of(checks)).drop(*CORRUPT_LINE_COLUMNS)
    )


def unusable_records(records: DataFrame) -> DataFrame:
    """Return the invalid raw records, with the first error in `reason`, e.g. "temp: missing"."""
    return _filter_invalid_records(
        records, [name for name in RECORD_SCHEMA if name in records.columns]
    )


def column_error_reason(name: str, allowed_codes: Codes = KNOWN_CODES) -> Column:
    """Return a column's validation error, or null. Apply after `with_parsed_and_raw_datetime`."""
    value = col(name)
    if name == "datetime":
        return when(col("datetime_text").isNull(), "missing").when(
            value.isNull(), "unreadable"
        )
    reason = "unseen_code" if name in allowed_codes else "not_finite"
    return when(value.isNull(), "missing").when(
        ~_is_valid_value(name, allowed_codes), reason
    )


def _is_valid_value(name: str, allowed_codes: Codes) -> Column:
    return (
        col(name).isin(list(allowed_codes[name]))
        if name in allowed_codes
        else is_finite(col(name))
    )


def _filter_invalid_records(records: DataFrame, columns: Collection[str]) -> DataFrame:
    reason = coalesce(
        *(concat(lit(f"{name}: "), column_error_reason(name)) for name in columns)
    )
    if LINE_ERROR_COLUMN in records.columns:
        reason = coalesce(LINE_ERROR_COLUMN, reason)
    return (
        with_columns_evaluated_once(
            with_parsed_and_raw_datetime(records), {"reason": reason}
        )
        .filter(col("reason").isNotNull())
        .withColumn("datetime", col("datetime_text"))
        .drop("datetime_text")
    )
