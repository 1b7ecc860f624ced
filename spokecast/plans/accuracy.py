"""Queries that compare stored forecasts with requests and actual rentals."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import accuracy
from spokecast.plans import sql_fragments as sql
from spokecast.plans.catalog import returns
from spokecast.plans.rehearsal import create_isolated_settings
from spokecast.sources.tables import (
    forecast_log,
    forecast_requests,
    outlook_log,
    rental_history,
)

_FORECASTS_PER_MODEL = sql.latest_forecasts_by("model_name, station_id, datetime")


@returns(
    "model_name string, n_forecasts bigint, n_pairs bigint, rmse double, mae double, bias double"
)
def forecast_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return a report of each model's forecast error against actual rentals."""
    metrics = accuracy.accuracy_by_model(
        forecast_log(spark, tables), rental_history(spark, tables)
    )
    return (
        create_isolated_settings(spark, "accuracy").report("accuracy").replace(metrics)
    )


FORECAST_ACCURACY_SQL = f"""
SELECT model_name, count(*) AS n_forecasts, count(error) AS n_pairs,
    sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias
FROM (
    SELECT model_name, forecast.count - actual.count AS error
    FROM {_FORECASTS_PER_MODEL} forecast LEFT JOIN {sql.ACTUALS} actual USING (station_id, datetime)
)
GROUP BY model_name
"""


@returns(
    "model_name string, lead_days int, n_forecasts bigint, n_pairs bigint",
    "rmse double, mae double, bias double",
)
def forecast_error_by_lead_time(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's error by lead time, in days from the write date to the forecast date."""
    return accuracy.accuracy_by_lead_time(
        outlook_log(spark, tables), rental_history(spark, tables)
    )


ERROR_BY_LEAD_TIME_SQL = f"""
WITH forecast AS (
    SELECT *, (datetime::DATE - written_at::DATE)::INT AS lead_days FROM outlook_log
    WHERE datetime IS NOT NULL AND isfinite(count)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, station_id, datetime, lead_days
        ORDER BY written_at DESC, outlook_id DESC) = 1
)
SELECT model_name, lead_days, count(*) AS n_forecasts, count(error) AS n_pairs,
    sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias
FROM (
    SELECT model_name, lead_days, forecast.count - actual.count AS error
    FROM forecast LEFT JOIN {sql.ACTUALS} actual USING (station_id, datetime)
)
GROUP BY model_name, lead_days
"""


@returns(
    "model_name string, n_pairs bigint, rmse double, naive_rmse double, skill double"
)
def forecast_skill(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's skill score against a naive baseline: the station's prior-day count."""
    return accuracy.skill_by_model(
        forecast_log(spark, tables), rental_history(spark, tables)
    )


FORECAST_SKILL_SQL = f"""
SELECT model_name, count(*) AS n_pairs, sqrt(avg((forecast.count - actual.count) ^ 2)) AS rmse,
    sqrt(avg((earlier.count::DOUBLE - actual.count) ^ 2)) AS naive_rmse,
    1 - rmse / nullif(naive_rmse, 0) AS skill
FROM {_FORECASTS_PER_MODEL} forecast
JOIN {sql.ACTUALS} actual USING (station_id, datetime)
JOIN {sql.ACTUALS} earlier
    ON earlier.station_id = actual.station_id
    AND earlier.datetime = actual.datetime - INTERVAL 1 DAY
GROUP BY model_name
"""


@returns("city_id bigint, model_name string, n_slots bigint, rmse double, place int")
def best_model_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each city's models by RMSE, using only the station time slots they all forecast."""
    return accuracy.rank_models_by_city(
        forecast_log(spark, tables), rental_history(spark, tables)
    )


BEST_MODEL_PER_CITY_SQL = f"""
WITH common AS (
    SELECT city_id, model_name, forecast.count - actual.count AS error
    FROM {_FORECASTS_PER_MODEL} forecast JOIN {sql.ACTUALS} actual USING (station_id, datetime)
    QUALIFY count(*) OVER (PARTITION BY station_id, datetime)
        = count(DISTINCT model_name) OVER (PARTITION BY city_id)
)
SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY rmse, model_name)::INT AS place
FROM (
    SELECT city_id, model_name, count(*) AS n_slots, sqrt(avg(error * error)) AS rmse
    FROM common GROUP BY ALL
)
"""


@returns(
    "segment string, segment_value int, n_pairs bigint",
    "mean_actual double, mean_forecast double, rmse double",
)
def forecast_error_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the error of served forecasts by hour, season, holiday, working day and weather."""
    return accuracy.error_by_segment(
        forecast_log(spark, tables), rental_history(spark, tables)
    )


FORECAST_ERROR_BY_SEGMENT_SQL = f"""
SELECT segment, segment_value, count(*) AS n_pairs, avg(rentals) AS mean_actual,
    avg(expected) AS mean_forecast, sqrt(avg((expected - rentals) ^ 2)) AS rmse
FROM (
    SELECT actual.count AS rentals, forecast.count AS expected,
        unnest(['hour', 'season', 'holiday', 'workingday', 'weather']) AS segment,
        unnest([hour(datetime)::INT, season, holiday, workingday, weather]) AS segment_value
    FROM {sql.latest_forecasts_by("station_id, datetime")} forecast
    JOIN {sql.ACTUALS} actual USING (station_id, datetime)
)
GROUP BY ALL
"""


@returns(
    "model_name string, n_slots bigint, n_revised bigint",
    "mean_change double, mean_abs_change double",
)
def forecast_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often each model's forecasts are revised, and by how much."""
    return accuracy.revisions_by_model(forecast_log(spark, tables))


FORECAST_REVISIONS_SQL = f"""
SELECT model_name, count(*) AS n_slots, count(change) AS n_revised, avg(change) AS mean_change,
    avg(abs(change)) AS mean_abs_change
FROM (
    SELECT model_name, list(count ORDER BY written_at, forecast_id) AS made,
        CASE WHEN count(DISTINCT batch_id) > 1 THEN made[-1] - made[1] END AS change
    FROM {sql.VALID_FORECASTS} GROUP BY model_name, station_id, datetime
)
GROUP BY model_name
"""


@returns(
    "city_id bigint, forecast_date date, n_slots bigint, n_missing bigint, n_single bigint",
    "n_multiple bigint, last_written_at timestamp_ntz",
)
def forecast_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count requested slots with zero, one or multiple stored forecasts, per city and day."""
    return accuracy.coverage(
        forecast_requests(spark, tables), forecast_log(spark, tables)
    )


FORECAST_COVERAGE_SQL = f"""
SELECT city_id, datetime::DATE AS forecast_date, count(*) AS n_slots,
    count(*) FILTER (n = 0) AS n_missing, count(*) FILTER (n = 1) AS n_single,
    count(*) FILTER (n > 1) AS n_multiple, max(written_at) AS last_written_at
FROM (
    SELECT city_id, station_id, datetime, count(DISTINCT forecast_id) AS n,
        max(written_at) AS written_at
    FROM {sql.with_parsed_datetime_sql("forecast_requests")}
    LEFT JOIN {sql.VALID_FORECASTS} USING (station_id, datetime)
    WHERE datetime IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
"""
