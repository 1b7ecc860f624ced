"""Schemas for the hourly rental record and its related tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

LABEL = "count"

# Record fields, in the order they appear in files and messages.
RECORD_SCHEMA = {
    "datetime": "string",
    "season": "int",
    "holiday": "int",
    "workingday": "int",
    "weather": "int",
    "temp": "double",
    "atemp": "double",
    "humidity": "int",
    "windspeed": "double",
    LABEL: "int",
}
UNLABELLED_RECORD_SCHEMA = {
    name: dtype for name, dtype in RECORD_SCHEMA.items() if name != LABEL
}

CONDITIONS = tuple(name for name in UNLABELLED_RECORD_SCHEMA if name != "datetime")
NUMERIC_COLUMNS = (*CONDITIONS, LABEL)
CATEGORICAL_COLUMNS = ("season", "holiday", "workingday", "weather")
WEATHER_READING_COLUMNS = ("temp", "atemp", "humidity", "windspeed")
CALENDAR_PARTS = ("year", "month", "day", "hour", "minute")

# Season codes range from 1 (winter) to 4 (autumn), weather codes from 1 (clear) to 4 (storm).
CODED_COLUMNS = ("season", "weather")
CODES = (1, 2, 3, 4)

# Records read from CSV may include a parse error and the raw text of the corrupt line.
LINE_ERROR_COLUMN = "line_fault"
CORRUPT_LINE_COLUMNS = (LINE_ERROR_COLUMN, "faulty_line")

# A slot (station and datetime) is the grain of reports and forecasts.
SLOT_KEYS = ("station_id", "datetime")

HISTORY_SCHEMA = {
    "record_id": "bigint",
    "city_id": "bigint",
    "station_id": "bigint",
    **RECORD_SCHEMA,
    "loaded_at": "timestamp_ntz",
}
REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "city_id": "bigint",
    "station_id": "bigint",
    **UNLABELLED_RECORD_SCHEMA,
}
MESSAGES_SCHEMA = {
    "message_id": "bigint",
    "station_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "binary",
}
FORECAST_LOG_SCHEMA = {
    "forecast_id": "bigint",
    "batch_id": "bigint",
    "model_name": "string",
    "station_id": "bigint",
    "datetime": "timestamp_ntz",
    LABEL: "double",
    "written_at": "timestamp_ntz",
}
OUTLOOK_LOG_SCHEMA = {
    "outlook_id": "bigint",
    "run_id": "bigint",
    **{
        name: FORECAST_LOG_SCHEMA[name]
        for name in ("model_name", *SLOT_KEYS, LABEL, "written_at")
    },
}

# Batch and stream scoring share this table. A forecast populates only the IDs present in its input.
PREDICTIONS_SCHEMA = {
    "run_id": "bigint",
    "batch_id": "bigint",
    "model_name": "string",
    "request_id": "bigint",
    "message_id": "bigint",
    "file_id": "bigint",
    "line_no": "bigint",
    "station_id": "bigint",
    "datetime": "timestamp_ntz",
    LABEL: "double",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a column-to-type mapping as a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def get_column_types(schema: StructType) -> dict[str, str]:
    """Convert a Spark schema to a mapping of column names to type strings."""
    return {field.name: field.dataType.simpleString() for field in schema}


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Validate the columns and types of `df`, raising a `SchemaError` that lists all mismatches."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
