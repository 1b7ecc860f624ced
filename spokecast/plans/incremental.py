"""Queries that load tables incrementally, replaying some increments to exercise idempotency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokecast.jobs import incremental
from spokecast.operators.splits import compute_range_boundaries, split_by_range
from spokecast.plans import sql_fragments as sql
from spokecast.plans.catalog import CONDITIONS_DDL, returns
from spokecast.plans.rehearsal import create_isolated_settings, generate_table_name
from spokecast.schema import FORECAST_LOG_SCHEMA, to_ddl
from spokecast.sources.tables import forecast_log, rental_history


@returns(
    "station_id bigint, datetime timestamp_ntz, record_id bigint, city_id bigint",
    CONDITIONS_DDL,
    "count int, loaded_at timestamp_ntz",
)
def merge_history_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the history by station and time in three increments, replaying one of them."""
    settings = create_isolated_settings(spark, "merge-history")
    first, second, third = split_by_range(rental_history(spark, tables), "loaded_at", 3)
    for increment in (first, second, third, second):
        current_history = incremental.merge_reports(increment, settings)
    return current_history


CURRENT_HISTORY_SQL = f"""
SELECT station_id, datetime, * EXCLUDE (station_id, datetime) FROM {sql.LATEST_REPORTS}
"""


@returns(
    "city_id bigint, rental_date date, n_reports bigint, n_stations bigint, rentals bigint"
)
def refresh_daily_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh daily rental totals per city at successive load cutoffs, then on the full history."""
    settings = create_isolated_settings(spark, "daily-demand")
    history = rental_history(spark, tables)
    for cutoff in compute_range_boundaries(history, "loaded_at", 3):
        incremental.refresh_daily_totals(
            history.filter(col("loaded_at") <= cutoff), settings
        )
    return incremental.refresh_daily_totals(history, settings)


DAILY_DEMAND_SQL = f"""
SELECT city_id, datetime::DATE AS rental_date, count(*) AS n_reports,
    count(DISTINCT station_id) AS n_stations, sum(count)::BIGINT AS rentals
FROM {sql.ACTUALS} GROUP BY ALL
"""


@returns(
    "station_id bigint, datetime timestamp_ntz, forecast_id bigint, model_name string",
    "count double, written_at timestamp_ntz",
)
def upsert_latest_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert three forecast log increments into a serving table, out of order and with a replay."""
    settings = create_isolated_settings(spark, "latest-forecasts")
    oldest, middle, newest = split_by_range(
        forecast_log(spark, tables), "written_at", 3
    )
    for increment in (middle, newest, oldest, middle):
        latest_forecasts = incremental.merge_forecasts(increment, settings)
    return latest_forecasts


LATEST_FORECASTS_SQL = f"""
SELECT station_id, datetime, forecast_id, model_name, count, written_at
FROM {sql.latest_forecasts_by("station_id, datetime")}
"""


@returns(to_ddl(FORECAST_LOG_SCHEMA))
def append_forecast_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Write forecast log batches to a new database table in two runs, then replay the second."""
    settings = create_isolated_settings(spark, "batches")
    table_name = generate_table_name("batches")
    first, second = split_by_range(forecast_log(spark, tables), "written_at", 2)
    for increment in (first, second, second):
        table = incremental.deliver_batches(increment, settings, table_name)
    return table.read(split_by="forecast_id")


LAST_ATTEMPTS_SQL = """
SELECT * REPLACE (CASE WHEN isfinite(count) THEN count END AS count) FROM forecast_log
QUALIFY written_at = max(written_at) OVER (PARTITION BY batch_id)
"""
