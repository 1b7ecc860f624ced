"""Incremental table updates. All are idempotent, so any increment can be safely replayed."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokecast.concurrency import run_concurrently
from spokecast.functions.datetimes import wall_clock
from spokecast.functions.numbers import finite_or_null
from spokecast.operators.demand import aggregate_daily_by_city
from spokecast.operators.frames import cached
from spokecast.operators.latest import (
    REPORT_ORDER,
    latest_attempts,
    latest_forecasts,
    latest_reports,
    filter_valid_forecasts,
)
from spokecast.operators.records import filter_valid_datetimes, filter_invalid_datetimes
from spokecast.schema import FORECAST_LOG_SCHEMA, LABEL, SLOT_KEYS
from spokecast.settings import Settings
from spokecast.storage.relational import RelationalTable

log = logging.getLogger(__name__)


def merge_reports(updates_df: DataFrame, settings: Settings) -> DataFrame:
    """Upsert raw reports into the current history, keeping the full latest row per station and time.

    Reports without a parseable timestamp are deduplicated and quarantined instead.
    """
    history_table = settings.period_table("current_history", "datetime")
    quarantine = settings.period_quarantine("current_history", "loaded_at")
    with cached(filter_invalid_datetimes(updates_df)) as invalid_df:
        merges = [
            partial(
                history_table.merge, filter_valid_datetimes(updates_df), latest_reports
            ),
            partial(quarantine.merge, invalid_df, DataFrame.distinct),
        ]
        run_concurrently(settings.spark, merges)
    return history_table.read()


def refresh_daily_totals(history: DataFrame, settings: Settings) -> DataFrame:
    """Incrementally refresh daily rentals per city with the reports loaded since the last run.

    Only the affected partitions are re-aggregated. The `loaded_at` high watermark is committed
    atomically with the totals, so a partially failed refresh is safe to retry.
    A late-arriving report may have a `loaded_at` equal to the watermark, but not earlier.
    """
    reports_table = settings.period_table("daily_demand_reports", "datetime")
    totals_table = settings.period_table("daily_demand", "rental_date")
    if watermark := totals_table.note("loaded_until"):
        history = history.filter(col("loaded_at") >= wall_clock(watermark))
    updates_df = filter_valid_datetimes(
        history.select("city_id", *SLOT_KEYS, *REPORT_ORDER, LABEL)
    )
    affected_periods = reports_table.merge(updates_df, latest_reports)
    watermark = history.agg(F.max("loaded_at").cast("string")).first()[0] or watermark
    totals_df = aggregate_daily_by_city(reports_table.read_periods(affected_periods))
    totals_table.replace_periods(totals_df, affected_periods, loaded_until=watermark)
    log.info(
        "refreshed %d periods with the reports loaded until %s",
        len(affected_periods),
        watermark,
    )
    return totals_table.read()


def merge_forecasts(updates_df: DataFrame, settings: Settings) -> DataFrame:
    """Upsert the latest valid logged forecast per station and time into the serving table."""
    serving_table = settings.period_table("latest_forecasts", "datetime")
    serving_table.merge(
        filter_valid_forecasts(updates_df).drop("batch_id"), latest_forecasts
    )
    return serving_table.read()


def deliver_batches(
    attempts: DataFrame, settings: Settings, table_name: str
) -> RelationalTable:
    """Write logged batches to a relational table, replacing rows with the same `batch_id`.

    Runs must be delivered in `written_at` order; within a run, only each batch's latest attempt is
    written. NaN and infinite counts are stored as null because database support for them varies.
    """
    table = settings.relational_table(
        table_name, FORECAST_LOG_SCHEMA, keys=["batch_id"]
    )
    batches = latest_attempts(attempts).withColumn(LABEL, finite_or_null(col(LABEL)))
    table.replace_matching(batches)
    return table
