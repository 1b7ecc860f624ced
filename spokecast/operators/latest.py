"""Deduplicate repeated, corrected and retried records by keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from spokecast.functions.numbers import is_finite
from spokecast.operators.records import filter_valid_datetimes, usable_records
from spokecast.operators.skew import salted_join
from spokecast.schema import LABEL, SLOT_KEYS

REPORT_ORDER = ("loaded_at", "record_id")
FORECAST_ORDER = ("written_at", "forecast_id")


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts last by `order`.

    Uses an aggregation instead of a window, so each task shuffles only one row per key, even for
    skewed keys. It can be reapplied to its own output plus new rows, so it also serves as the
    merge rule for incremental tables.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the most recently loaded report for each station and parsed datetime."""
    return keep_latest(reports, SLOT_KEYS, REPORT_ORDER)


def get_actual_demand(history: DataFrame, *columns: str) -> DataFrame:
    """Return the rental count and `columns` from the latest report for each station and time.

    A latest report with a null count retracts the earlier ones, so its slot is excluded.
    """
    reports = filter_valid_datetimes(
        history.select(*SLOT_KEYS, *REPORT_ORDER, LABEL, *columns)
    )
    return latest_reports(reports).filter(col(LABEL).isNotNull()).drop(*REPORT_ORDER)


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the usable request with the highest ID for each station and time."""
    return keep_latest(usable_records(requests), SLOT_KEYS, ["request_id"])


def filter_valid_forecasts(log: DataFrame) -> DataFrame:
    """Return the logged forecasts with a non-null datetime and a finite count."""
    return log.filter(col("datetime").isNotNull() & is_finite(col(LABEL)))


def latest_forecasts(log: DataFrame, keys: Sequence[str] = SLOT_KEYS) -> DataFrame:
    """Return the most recently written valid forecast for each value of `keys`."""
    return keep_latest(filter_valid_forecasts(log), keys, FORECAST_ORDER)


def latest_attempts(log: DataFrame) -> DataFrame:
    """Return all rows from each batch's latest write attempt; earlier ones may be incomplete."""
    batch_stats = log.groupBy("batch_id").agg(
        F.max("written_at").alias("last_written_at"), count("*").alias("n_rows")
    )
    attempts = salted_join(
        log, batch_stats, ["batch_id"], spread_by=["forecast_id"], counted_in="n_rows"
    )
    # Use >= because the optimizer would turn an equality into an additional join key.
    return attempts.filter(col("written_at") >= col("last_written_at")).select(
        *log.columns
    )
