"""Queries that clean, encode and split the history for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokecast.jobs.preparation import clean, write_features, write_train_test_split
from spokecast.operators.encoding import FittedOneHotEncoder, with_indicators
from spokecast.operators.imputation import fill_weather
from spokecast.operators.records import with_calendar_parts, with_parsed_datetime
from spokecast.operators.splits import with_random_side, with_stable_side
from spokecast.plans import sql_fragments as sql
from spokecast.plans.catalog import CONDITIONS_DDL, returns
from spokecast.plans.rehearsal import create_isolated_settings
from spokecast.schema import CODED_COLUMNS, CODES
from spokecast.sources.tables import forecast_requests, rental_history


@returns(
    "record_id bigint, city_id bigint, station_id bigint, datetime timestamp_ntz",
    CONDITIONS_DDL,
    "count int, year int, month int",
)
def clean_history(spark: SparkSession, tables: str) -> DataFrame:
    """Run the cleaning job and return valid, deduplicated records with parsed timestamps."""
    return clean(
        rental_history(spark, tables), create_isolated_settings(spark, "clean")
    )


CLEAN_HISTORY_SQL = f"""
SELECT DISTINCT * EXCLUDE (loaded_at), year(datetime)::INT AS year, month(datetime)::INT AS month
FROM {sql.VALID_HISTORY}
"""


@returns(
    "record_id bigint, datetime timestamp_ntz, year int, month int, day int, hour int, minute int"
)
def split_datetime(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each record's datetime string and extract the year, month, day, hour and minute."""
    return with_calendar_parts(with_parsed_datetime(rental_history(spark, tables)))


SPLIT_DATETIME_SQL = f"""
SELECT record_id, datetime, year(datetime)::INT AS year, month(datetime)::INT AS month,
    day(datetime)::INT AS day, hour(datetime)::INT AS hour, minute(datetime)::INT AS minute
FROM {sql.PARSED_HISTORY}
"""


@returns("record_id bigint, season_vec array<double>, weather_vec array<double>")
def one_hot_encode(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode season and weather in the history, fitting the encoder on the same data."""
    history = rental_history(spark, tables)
    return FittedOneHotEncoder.fit(history).transform(history)


def _one_hot_sql(column: str) -> str:
    max_code = (
        f"(SELECT max({column}) FROM rental_history WHERE {column} BETWEEN 0 AND 99)"
    )
    unpadded_vector = f"list_resize([0.0], greatest({column}, 0), 0.0) || [1.0]"
    vector = f"list_resize({unpadded_vector}, {max_code}, 0.0)::DOUBLE[]"
    return (
        f"CASE WHEN {column} BETWEEN 0 AND {max_code} THEN {vector} END AS {column}_vec"
    )


ONE_HOT_HISTORY_SQL = f"""
SELECT record_id, {_one_hot_sql("season")}, {_one_hot_sql("weather")} FROM rental_history
"""


@returns(
    "request_id bigint, season_vec array<double>, weather_vec array<double>, is_encodable boolean"
)
def encode_scoring_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode requests with a saved encoder fitted on the history.

    This keeps vector sizes independent of the batch being scored.
    """
    encoder_table = create_isolated_settings(spark, "encode").table("encoding")
    encoder_table.replace(
        FittedOneHotEncoder.fit(rental_history(spark, tables)).to_frame(spark)
    )
    requests = (
        forecast_requests(spark, tables).select("request_id", *CODED_COLUMNS).distinct()
    )
    is_encodable = col("season_vec").isNotNull() & col("weather_vec").isNotNull()
    encoded_requests = FittedOneHotEncoder.from_frame(encoder_table.read()).transform(
        requests
    )
    return encoded_requests.withColumn("is_encodable", is_encodable)


ONE_HOT_REQUESTS_SQL = f"""
SELECT DISTINCT *, season_vec IS NOT NULL AND weather_vec IS NOT NULL AS is_encodable
FROM (SELECT request_id, {_one_hot_sql("season")}, {_one_hot_sql("weather")} FROM forecast_requests)
"""


@returns(
    "record_id bigint, datetime string, holiday int, workingday int, temp double, atemp double",
    "humidity int, windspeed double, count int",
    "season_1 int, season_2 int, season_3 int, season_4 int",
    "weather_1 int, weather_2 int, weather_3 int, weather_4 int",
)
def indicator_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Replace season and weather with one 0/1 indicator column per category code."""
    return with_indicators(rental_history(spark, tables))


INDICATOR_COLUMNS_SQL = f"""
SELECT record_id, datetime, holiday, workingday, temp, atemp, humidity, windspeed, count,
    {", ".join(f"({name} = {k})::INT AS {name}_{k}" for name in CODED_COLUMNS for k in CODES)}
FROM rental_history
"""


@returns(
    "record_id bigint, weather int, temp double, atemp double, humidity double, windspeed double",
    "n_filled int",
)
def fill_missing_values(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing weather values from the city's same-day records, falling back to all days."""
    return fill_weather(rental_history(spark, tables))


def _impute_sql(column: str) -> str:
    daily_mean = f"CASE WHEN day IS NOT NULL THEN avg({column}) OVER (PARTITION BY city_id, day) END"
    return f"coalesce({column}, {daily_mean}, avg({column}) OVER (PARTITION BY city_id)) AS {column}"


FILLED_WEATHER_SQL = f"""
WITH reports AS (
    SELECT DISTINCT record_id, city_id, datetime::DATE AS day, weather,
        humidity::DOUBLE AS humidity,
        CASE WHEN isfinite(temp) THEN temp END AS temp,
        CASE WHEN isfinite(atemp) THEN atemp END AS atemp,
        CASE WHEN isfinite(windspeed) THEN windspeed END AS windspeed
    FROM {sql.PARSED_HISTORY}
), day_modes AS (
    SELECT city_id, day, weather AS day_mode FROM reports WHERE weather BETWEEN 1 AND 4
    GROUP BY city_id, day, weather
    QUALIFY row_number() OVER (PARTITION BY city_id, day ORDER BY count(*) DESC, weather) = 1
), city_modes AS (
    SELECT city_id, weather AS city_mode FROM reports WHERE weather BETWEEN 1 AND 4
    GROUP BY city_id, weather
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, weather) = 1
), filled AS (
    SELECT record_id, coalesce(weather, day_mode, city_mode) AS weather, {_impute_sql("temp")},
        {_impute_sql("atemp")}, {_impute_sql("humidity")}, {_impute_sql("windspeed")},
        list_count([r.weather, r.temp, r.atemp, r.humidity, r.windspeed]) AS n_reported
    FROM reports r LEFT JOIN day_modes USING (city_id, day) LEFT JOIN city_modes USING (city_id)
)
SELECT * EXCLUDE (n_reported),
    (list_count([weather, temp, atemp, humidity, windspeed]) - n_reported)::INT AS n_filled
FROM filled
"""


@returns("record_id bigint, datetime timestamp_ntz, features array<double>, count int")
def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Write the labelled feature vectors used to train the regressors, with feature names."""
    return write_features(
        rental_history(spark, tables), create_isolated_settings(spark, "features")
    )


LABELLED_FEATURES_SQL = f"""
SELECT record_id, datetime, {sql.FEATURE_ARRAY} AS features, count FROM {sql.VALID_HISTORY}
"""


@returns("record_id bigint, side string")
def random_split(spark: SparkSession, tables: str) -> DataFrame:
    """Randomly split the history 70/30 with a fixed seed and write each set to its own folder."""
    settings = create_isolated_settings(spark, "random-split")
    return write_train_test_split(
        rental_history(spark, tables), settings, with_random_side
    )


@returns("record_id bigint, bucket_no int, side string")
def stable_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the history 70/30 by record ID hash and write the train and test sets.

    Assignments stay the same across reruns and as new data arrives.
    """
    settings = create_isolated_settings(spark, "stable-split")
    return write_train_test_split(
        rental_history(spark, tables), settings, with_stable_side
    )


STABLE_SPLIT_SQL = """
SELECT record_id, (('0x' || md5('123:' || record_id)[:8])::BIGINT % 10)::INT AS bucket_no,
    CASE WHEN bucket_no < 7 THEN 'train' ELSE 'test' END AS side
FROM rental_history
"""
