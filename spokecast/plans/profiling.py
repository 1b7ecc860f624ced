"""Data profiling and data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokecast.jobs.exploration import explore
from spokecast.ml.least_squares import compute_correlations
from spokecast.operators import drift, profiling, quality
from spokecast.operators.frames import spread
from spokecast.operators.messages import datetime_text
from spokecast.operators.records import usable_records
from spokecast.plans import sql_fragments as sql
from spokecast.plans.catalog import returns
from spokecast.plans.rehearsal import (
    export_csv,
    create_isolated_settings,
    round_trip_csv,
)
from spokecast.schema import CONDITIONS, HISTORY_SCHEMA, NUMERIC_COLUMNS
from spokecast.sources.csv_files import read_csv_inferred
from spokecast.sources.tables import feed_messages, forecast_requests, rental_history


@returns(
    "column_name string, data_type string, n_values bigint, n_nulls bigint, n_nonfinite bigint",
    "mean_value double, stddev_value double, min_value double, max_value double",
    "approx_distinct bigint",
)
def explore_history(spark: SparkSession, tables: str) -> DataFrame:
    """Run the exploration job on a CSV export of the history and return its column profile."""
    history = round_trip_csv(
        rental_history(spark, tables), HISTORY_SCHEMA, with_faults=False
    )
    return explore(history, create_isolated_settings(spark, "explore"))["profile"]


@returns("column_no int, column_name string, data_type string")
def infer_history_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer column names and types from all rows of a CSV export of the history."""
    path = export_csv(rental_history(spark, tables))
    return profiling.describe_schema(read_csv_inferred(spark, path, multiline=True))


@returns(
    "city_id bigint, column_name string, n_finite bigint, n_missing bigint",
    "min_value double, max_value double, approx_distinct bigint, approx_median double",
)
def profile_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each numeric column by city to detect faulty sensors or exports."""
    history = spread(rental_history(spark, tables))
    return profiling.describe_groups(history, ["city_id"], NUMERIC_COLUMNS)


@returns("column_name string, n_levels bigint, treatment string, levels array<double>")
def categorical_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Use cardinality to identify condition columns that are categorical and need encoding."""
    return profiling.suggest_encodings(rental_history(spark, tables), CONDITIONS)


CATEGORICAL_CANDIDATES_SQL = f"""
WITH levels AS (
    SELECT DISTINCT column_name, value + 0 AS value
    FROM {sql.unpivot_sql("rental_history", CONDITIONS)} WHERE isfinite(value)
)
SELECT column_name, count(value) AS n_levels,
    CASE WHEN n_levels < 2 THEN 'constant' WHEN n_levels = 2 THEN 'binary'
         WHEN n_levels <= 20 THEN 'one_hot' ELSE 'numeric' END AS treatment,
    CASE WHEN n_levels = 0 THEN [] WHEN n_levels <= 20 THEN list(value ORDER BY value) END AS levels
FROM {sql.CONDITION_NAMES} LEFT JOIN levels USING (column_name)
GROUP BY column_name
"""


@returns("column_a string, column_b string, n_rows bigint, correlation double")
def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and demand over valid rows."""
    return compute_correlations(usable_records(spread(rental_history(spark, tables))))


_CORRELATION_COLUMNS = (
    "holiday",
    "workingday",
    "temp",
    "atemp",
    "humidity",
    "windspeed",
    "count",
    "year",
    "month",
    "day",
    "hour",
    "minute",
)

FEATURE_CORRELATIONS_SQL = f"""
WITH records AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *, year(datetime) AS year, month(datetime) AS month,
        day(datetime) AS day, hour(datetime) AS hour, minute(datetime) AS minute
    FROM {sql.VALID_HISTORY}
), numbers AS (SELECT row_no, column_name, value FROM {sql.unpivot_sql("records", _CORRELATION_COLUMNS)})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_rows,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
         THEN corr(a.value, b.value) END AS correlation
FROM numbers a JOIN numbers b ON a.row_no = b.row_no AND a.column_name < b.column_name
GROUP BY ALL
"""


@returns("request_id bigint, column_name string, fault string, code int")
def validate_forecast_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Report all validation errors that prevent scoring a request, including unseen codes."""
    errors = quality.request_faults(
        forecast_requests(spark, tables), rental_history(spark, tables)
    )
    return (
        create_isolated_settings(spark, "validate")
        .report("request_faults")
        .replace(errors)
    )


REQUEST_FAULTS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT column_name, value, true AS is_seen
    FROM {sql.unpivot_sql(sql.VALID_HISTORY, ("season", "weather"))}
), findings AS (
    SELECT request_id, column_name, value,
        CASE WHEN value IS NULL THEN 'missing' WHEN NOT isfinite(value) THEN 'not_finite'
             WHEN column_name IN ('season', 'weather') AND is_seen IS NULL THEN 'unseen_code'
        END AS fault
    FROM {sql.unpivot_sql("forecast_requests", CONDITIONS)} LEFT JOIN seen USING (column_name, value)
    UNION ALL
    SELECT request_id, 'datetime', NULL,
        CASE WHEN datetime IS NULL THEN 'missing'
             WHEN {sql.parse_timestamp_sql("datetime")} IS NULL THEN 'unreadable' END
    FROM forecast_requests
)
SELECT DISTINCT request_id, column_name, fault,
    CASE WHEN fault = 'unseen_code' THEN value::INT END AS code
FROM findings WHERE fault IS NOT NULL
"""


@returns(
    "input_name string, spelling string, n_rows bigint, n_ambiguous bigint",
    "earliest timestamp_ntz, latest timestamp_ntz",
)
def datetime_format_census(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows and ambiguous day/month dates for each input and datetime format."""
    feed = feed_messages(spark, tables).select(
        datetime_text(col("body")).alias("datetime")
    )
    return quality.profile_datetime_formats(
        {
            "history": rental_history(spark, tables),
            "requests": forecast_requests(spark, tables),
            "feed": feed,
        }
    )


DATETIME_FORMAT_CENSUS_SQL = f"""
WITH texts AS (
    SELECT 'history' AS input_name, datetime AS text FROM rental_history
    UNION ALL SELECT 'requests', datetime FROM forecast_requests
    UNION ALL SELECT 'feed', {sql.BODY_FIELDS}[1] FROM feed_messages
), spelled AS (
    SELECT input_name, time,
        CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN time IS NULL THEN 'unreadable'
             WHEN text LIKE '%/%' THEN 'month_first' WHEN text LIKE '%:%:%' THEN 'year_first'
             ELSE 'day_first' END AS spelling
    FROM (SELECT *, {sql.parse_timestamp_sql("text")} AS time FROM texts)
)
SELECT input_name, spelling, count(*) AS n_rows,
    count(*) FILTER (spelling <> 'year_first' AND day(time) <= 12 AND day(time) <> month(time))
        AS n_ambiguous,
    min(time) AS earliest, max(time) AS latest
FROM spelled GROUP BY input_name, spelling
"""


@returns("missing_columns string, n_rows bigint, n_stations bigint, row_share double")
def missing_value_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Find columns that are missing together, to distinguish sensor outages from isolated gaps."""
    return quality.count_missing_patterns(rental_history(spark, tables))


_MISSING_NUMBERS = ", ".join(
    f"CASE WHEN isfinite({name}::DOUBLE) IS NOT TRUE THEN '{name}' END"
    for name in NUMERIC_COLUMNS
)

MISSING_VALUE_PATTERNS_SQL = f"""
SELECT concat_ws(',', CASE WHEN datetime IS NULL THEN 'datetime' END, {_MISSING_NUMBERS})
        AS missing_columns,
    count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
    count(*) / (SELECT count(*) FROM rental_history) AS row_share
FROM rental_history GROUP BY missing_columns
"""


@returns(
    "station_id bigint, last_seen timestamp_ntz, next_seen timestamp_ntz, missing_hours bigint"
)
def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """List intervals in which a station sent no reports, which null counts cannot detect."""
    return quality.station_gaps(rental_history(spark, tables))


REPORTING_GAPS_SQL = f"""
SELECT *, (ceil(epoch(next_seen - last_seen) / 3600) - 1)::BIGINT AS missing_hours
FROM (
    SELECT station_id, lag(datetime) OVER (PARTITION BY station_id ORDER BY datetime) AS last_seen,
        datetime AS next_seen
    FROM (SELECT DISTINCT station_id, datetime FROM {sql.PARSED_HISTORY} WHERE datetime IS NOT NULL)
)
WHERE next_seen > last_seen + INTERVAL 1 HOUR
"""


@returns("delay_days int, n_slots bigint, n_corrected bigint, max_settled_days int")
def report_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Measure report and correction arrival delays to show how long daily totals can change."""
    return quality.compute_arrival_delays(rental_history(spark, tables))


REPORT_DELAYS_SQL = f"""
SELECT delay_days, count(*) AS n_slots, count(*) FILTER (n_reports > 1) AS n_corrected,
    max(settled_days) AS max_settled_days
FROM (
    SELECT min(days) AS delay_days, max(days) AS settled_days,
        count(DISTINCT record_id) AS n_reports
    FROM (SELECT *, (loaded_at::DATE - datetime::DATE)::INT AS days FROM {sql.PARSED_HISTORY})
    WHERE datetime IS NOT NULL GROUP BY station_id, datetime
)
GROUP BY delay_days
"""


@returns("station_id bigint, n_requests bigint")
def stations_without_history(spark: SparkSession, tables: str) -> DataFrame:
    """List requested stations absent from the training data, whose forecast error is unknown."""
    return quality.find_unknown_stations(
        forecast_requests(spark, tables), rental_history(spark, tables)
    )


UNKNOWN_STATIONS_SQL = f"""
SELECT station_id, count(DISTINCT request_id) AS n_requests FROM forecast_requests
WHERE station_id NOT IN (SELECT station_id FROM {sql.VALID_HISTORY})
GROUP BY station_id
"""


@returns(
    "city_id bigint, station_id bigint, datetime timestamp_ntz, count int",
    "n_peers bigint, usual_count double, judged_by string",
)
def demand_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """List counts far above their hourly baseline, and those with too few peers to evaluate."""
    return quality.count_spikes(rental_history(spark, tables))


DEMAND_SPIKES_SQL = f"""
WITH compared AS (
    SELECT *, count(*) OVER station >= 3 AS by_station,
        if(by_station, count(*) OVER station, count(*) OVER city) AS n_peers,
        if(by_station, avg(count) OVER station, avg(count) OVER city) AS mean
    FROM {sql.ACTUALS}
    WINDOW station AS (
        PARTITION BY station_id, workingday, hour(datetime)
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ), city AS (
        PARTITION BY city_id, workingday, hour(datetime)
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT city_id, station_id, datetime, count, n_peers,
    CASE WHEN n_peers >= 3 THEN mean END AS usual_count,
    CASE WHEN by_station THEN 'station' WHEN n_peers >= 3 THEN 'city' END AS judged_by
FROM compared WHERE n_peers < 3 OR count > 3 * mean + 10
"""


@returns(
    "column_name string, n_history bigint, n_requests bigint",
    "history_mean double, request_mean double, distance double, n_outside bigint",
)
def scoring_input_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure drift in the condition columns between the training data and forecast requests."""
    return drift.compute_condition_drift(
        rental_history(spark, tables), forecast_requests(spark, tables)
    )


SCORING_INPUT_DRIFT_SQL = f"""
WITH numbers AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, asked) AS n,
        min(value) FILTER (NOT asked) OVER (PARTITION BY column_name) AS lowest,
        max(value) FILTER (NOT asked) OVER (PARTITION BY column_name) AS highest
    FROM (
        SELECT column_name, value, false AS asked FROM {sql.unpivot_sql("rental_history", CONDITIONS)}
        UNION ALL
        SELECT column_name, value, true FROM {sql.unpivot_sql("forecast_requests", CONDITIONS)}
    ) WHERE isfinite(value)
), gaps AS (
    SELECT column_name, abs(fsum(CASE WHEN asked THEN 1 / n ELSE -1 / n END)) AS gap
    FROM numbers
    GROUP BY column_name, CASE WHEN column_name IN ('temp', 'atemp', 'humidity', 'windspeed')
                               THEN floor(value / 5) ELSE value END
)
SELECT column_name, count(*) FILTER (NOT asked) AS n_history, count(*) FILTER (asked) AS n_requests,
    avg(value) FILTER (NOT asked) AS history_mean, avg(value) FILTER (asked) AS request_mean,
    CASE WHEN n_history > 0 AND n_requests > 0 THEN any_value(total_gap) / 2 END AS distance,
    CASE WHEN n_history > 0 AND n_requests > 0
         THEN count(*) FILTER (value NOT BETWEEN lowest AND highest) END AS n_outside
FROM {sql.CONDITION_NAMES}
LEFT JOIN numbers USING (column_name)
LEFT JOIN (SELECT column_name, sum(gap) AS total_gap FROM gaps GROUP BY ALL) USING (column_name)
GROUP BY column_name
"""
