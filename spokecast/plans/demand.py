"""Queries that analyse rental demand patterns."""

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import demand
from spokecast.plans import sql_fragments as sql
from spokecast.plans.catalog import returns
from spokecast.schema import CATEGORICAL_COLUMNS, WEATHER_READING_COLUMNS
from spokecast.sources.tables import rental_history


@returns(
    "calendar_part string, part_value int, n_rows bigint, n_labelled bigint, rentals bigint",
    "mean_count double, min_count int, max_count int",
)
def demand_by_calendar_part(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate row counts and rentals separately by year, month, day, hour and minute."""
    return demand.by_calendar_part(rental_history(spark, tables))


DEMAND_BY_CALENDAR_PART_SQL = f"""
SELECT calendar_part, date_part(calendar_part, datetime)::INT AS part_value,
    count(*) AS n_rows, count(count) AS n_labelled, sum(count)::BIGINT AS rentals,
    avg(count) AS mean_count, min(count) AS min_count, max(count) AS max_count
FROM (
    SELECT *, unnest(['year', 'month', 'day', 'hour', 'minute']) AS calendar_part
    FROM {sql.PARSED_HISTORY}
)
GROUP BY ALL
"""


@returns(
    "grouped_by string, season int, holiday int, workingday int, weather int",
    "n_rows bigint, rentals bigint, mean_count double",
)
def demand_by_conditions(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate demand over a cube of the four categorical columns, including the grand total."""
    return demand.aggregate_by_conditions(rental_history(spark, tables))


_GROUPED_NAMES = ", ".join(
    f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CATEGORICAL_COLUMNS
)

DEMAND_BY_CONDITIONS_SQL = f"""
SELECT concat_ws(',', {_GROUPED_NAMES}) AS grouped_by, season, holiday, workingday, weather,
    count(*) AS n_rows, sum(count)::BIGINT AS rentals, avg(count) AS mean_count
FROM rental_history WHERE count IS NOT NULL
GROUP BY CUBE (season, holiday, workingday, weather) HAVING n_rows > 0
"""


@returns(
    "column_name string, band_start double, n_rows bigint, mean_count double, stddev_count double"
)
def demand_by_weather_band(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate demand in bands of temperature (5 degrees), humidity (5%) and wind (5 km/h)."""
    return demand.aggregate_by_weather_band(rental_history(spark, tables))


DEMAND_BY_WEATHER_BAND_SQL = f"""
SELECT column_name, floor(value / 5) * 5 AS band_start, count(*) AS n_rows,
    avg(count) AS mean_count, stddev_samp(count) AS stddev_count
FROM {sql.unpivot_sql("rental_history", WEATHER_READING_COLUMNS)}
WHERE count IS NOT NULL AND isfinite(value) GROUP BY ALL
"""


@returns(
    "city_id bigint, workingday int, hour int",
    "n_rows bigint, mean_count double, day_share double, is_peak boolean",
)
def hourly_demand_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each city's mean hourly demand on working and non-working days, flagging the peak."""
    return demand.hourly_profile(rental_history(spark, tables))


HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT *,
    mean_count / nullif(sum(mean_count) OVER (PARTITION BY city_id, workingday), 0) AS day_share,
    row_number() OVER (PARTITION BY city_id, workingday ORDER BY mean_count DESC, hour) = 1
        AS is_peak
FROM (
    SELECT city_id, workingday, hour(datetime)::INT AS hour, count(*) AS n_rows,
        avg(count) AS mean_count
    FROM {sql.PARSED_HISTORY}
    WHERE datetime IS NOT NULL AND workingday IS NOT NULL AND count IS NOT NULL GROUP BY ALL
)
"""


@returns(
    "city_id bigint, year int, month int, n_reports bigint, rentals bigint",
    "mean_count double, prior_mean double, growth_ratio double",
)
def monthly_demand_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the year-over-year growth of each city's monthly demand."""
    return demand.monthly_growth(rental_history(spark, tables))


MONTHLY_DEMAND_GROWTH_SQL = f"""
WITH months AS (
    SELECT city_id, year(datetime)::INT AS year, month(datetime)::INT AS month,
        count(*) AS n_reports, sum(count)::BIGINT AS rentals, avg(count) AS mean_count
    FROM {sql.ACTUALS} GROUP BY ALL
)
SELECT later.*, earlier.mean_count AS prior_mean,
    later.mean_count / nullif(earlier.mean_count, 0) AS growth_ratio
FROM months later LEFT JOIN months earlier
    ON earlier.city_id = later.city_id AND earlier.month = later.month
    AND earlier.year = later.year - 1
"""


@returns(
    "station_id bigint, rental_date date, rentals bigint",
    "week_reports bigint, week_rentals bigint, week_mean double",
)
def rolling_weekly_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each station's rolling seven-day demand to smooth out day-of-week seasonality."""
    return demand.rolling_week(rental_history(spark, tables))


ROLLING_WEEKLY_DEMAND_SQL = f"""
WITH days AS (
    SELECT station_id, datetime::DATE AS rental_date, count(*) AS n, sum(count)::BIGINT AS rentals
    FROM {sql.ACTUALS} GROUP BY ALL
)
SELECT today.station_id, today.rental_date, today.rentals, sum(other.n)::BIGINT AS week_reports,
    sum(other.rentals)::BIGINT AS week_rentals, week_rentals / week_reports AS week_mean
FROM days today JOIN days other
    ON other.station_id = today.station_id AND today.rental_date - other.rental_date BETWEEN 0 AND 6
GROUP BY 1, 2, 3
"""


@returns(
    "city_id bigint, place int, hour_start timestamp_ntz",
    "rentals bigint, n_stations bigint, mean_temp double",
)
def peak_demand_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Return each city's ten busiest hours, the peak loads that forecasts need to capture."""
    return demand.peak_hours(rental_history(spark, tables))


PEAK_DEMAND_HOURS_SQL = f"""
SELECT city_id,
    row_number() OVER (PARTITION BY city_id ORDER BY rentals DESC, hour_start)::INT AS place,
    hour_start, rentals, n_stations, mean_temp
FROM (
    SELECT city_id, date_trunc('hour', datetime) AS hour_start, sum(count)::BIGINT AS rentals,
        count(DISTINCT station_id) AS n_stations, avg(temp) FILTER (isfinite(temp)) AS mean_temp
    FROM {sql.ACTUALS} GROUP BY ALL
)
QUALIFY place <= 10
"""


@returns("city_id bigint, hour int, n_rows bigint, p50 int, p90 int, p99 int")
def demand_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate p50, p90 and p99 station demand by hour of day, per city and across all cities."""
    return demand.compute_hourly_percentiles(rental_history(spark, tables))
