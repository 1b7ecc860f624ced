"""Parse feed message bodies. All functions support both batch and streaming DataFrames.

A body is UTF-8 text with no header or quoting. Its first nine comma-separated fields are the
datetime and the eight conditions, in record schema order; extra fields are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    octet_length,
    size,
    split,
    substring_index,
    when,
)

from spokecast.functions.datetimes import hour_start, parse_datetime, seconds_between
from spokecast.functions.numbers import parse_number
from spokecast.functions.text import decode_utf8
from spokecast.operators.frames import (
    any_of,
    summarise_columns,
    with_columns_evaluated_once,
)
from spokecast.operators.profiling import estimate_distinct_count
from spokecast.schema import (
    CODED_COLUMNS,
    CODES,
    CONDITIONS,
    MESSAGES_SCHEMA,
    UNLABELLED_RECORD_SCHEMA,
)

ENVELOPE_COLUMNS = ("message_id", "station_id", "received_at")
LATE_THRESHOLD_SECONDS = 3600


def datetime_text(body: Column) -> Column:
    """Extract the raw datetime from the first field of a body, ignoring the rest."""
    return decode_utf8(substring_index(body.cast("string"), ",", 1))


def body_bytes() -> Column:
    """Return the length of `body` in bytes, or null if the body is null."""
    return octet_length("body").cast("bigint")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the ingestion date, decoded body and body size, preserving the raw bytes."""
    return messages.withColumns(
        {
            "received_date": col("received_at").cast("date"),
            "body_text": decode_utf8(col("body")),
            "body_bytes": body_bytes(),
        }
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the typed record columns and a rejection `reason` (null if the message can be scored).

    Unparseable fields become null, so a malformed body never fails the query.
    """
    n_fields = len(UNLABELLED_RECORD_SCHEMA)
    with_fields = with_columns_evaluated_once(
        messages, {"fields": split(decode_utf8(col("body")), ",", n_fields + 1)}
    )
    field_exprs = {"datetime": parse_datetime(get("fields", 0))}
    for position, name in enumerate(CONDITIONS, start=1):
        field_exprs[name] = parse_number(
            get("fields", position), UNLABELLED_RECORD_SCHEMA[name]
        )
    reason = (
        when(coalesce(body_bytes(), lit(0)) == 0, "empty")
        .when(size("fields") < n_fields, "too_few_fields")
        .when(_has_null_condition(), "bad_number")
        .when(col("datetime").isNull(), "bad_datetime")
        .when(any_of(~col(name).isin(*CODES) for name in CODED_COLUMNS), "unknown_code")
    )
    return (
        with_columns_evaluated_once(with_fields, field_exprs)
        .withColumn("reason", reason)
        .drop("fields")
    )


def clear_valid_message_bodies(parsed: DataFrame) -> DataFrame:
    """Set `body` to null unless the message will be quarantined, e.g. before caching."""
    return parsed.withColumn("body", when(col("reason").isNotNull(), col("body")))


def _has_null_condition() -> Column:
    return any_of(col(name).isNull() for name in CONDITIONS)


def filter_well_formed_records(parsed: DataFrame) -> DataFrame:
    """Return parsed messages with all eight numeric fields; datetime and codes are not validated."""
    return parsed.filter(~_has_null_condition()).select(
        *ENVELOPE_COLUMNS, *UNLABELLED_RECORD_SCHEMA
    )


def filter_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that can be scored."""
    return parsed.filter(col("reason").isNull()).select(
        *ENVELOPE_COLUMNS, *UNLABELLED_RECORD_SCHEMA
    )


def filter_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw bytes and rejection reason."""
    body_size = coalesce(body_bytes(), lit(0)).alias("body_bytes")
    return parsed.filter(col("reason").isNotNull()).select(
        *MESSAGES_SCHEMA, "reason", body_size
    )


def compute_ingestion_totals(parsed: DataFrame) -> DataFrame:
    """Return one row with the total, usable and rejected message counts and total body size."""
    return parsed.agg(
        count("*").alias("n_messages"),
        count_if(col("reason").isNull()).alias("n_usable"),
        count("reason").alias("n_rejected"),
        coalesce(F.sum(body_bytes()), lit(0)).alias("n_bytes"),
    )


def compute_hourly_lag(messages: DataFrame) -> DataFrame:
    """Compute message counts and the lag from event time to arrival, per ingestion hour."""
    event_time = parse_datetime(datetime_text(col("body")))
    lag = floor(seconds_between(event_time, col("received_at"))).cast("bigint")
    return (
        with_columns_evaluated_once(messages, {"lag": lag})
        .groupBy(hour_start(col("received_at")).alias("hour_start"))
        .agg(
            count("*").alias("n_messages"),
            count("lag").alias("n_timed"),
            count_if(col("lag") > LATE_THRESHOLD_SECONDS).alias("n_late"),
            avg("lag").alias("mean_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def compute_daily_profile(messages: DataFrame) -> DataFrame:
    """Profile valid messages by ingestion date and condition: count, mean, range, distinct count."""

    def build_aggregates(name: str) -> list[Column]:
        value = col(name).cast("double")
        return [
            count("*").alias("n_values"),
            avg(value).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            estimate_distinct_count(value).alias("approx_distinct"),
        ]

    valid_messages = filter_valid_messages(parse_messages(messages))
    dated = valid_messages.withColumn("received_date", col("received_at").cast("date"))
    return summarise_columns(
        dated, CONDITIONS, build_aggregates, keys=["received_date"]
    )
