"""Demand aggregations by calendar period, weather and location.

Every function takes raw history unless stated otherwise. Windows run only over rows already
aggregated by hour, day or month, so their size is bounded by the date range, not the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    grouping,
    hour,
    percentile_approx,
    row_number,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from spokecast.functions.datetimes import hour_start
from spokecast.functions.numbers import band_start, finite_or_null, is_finite
from spokecast.operators.frames import unpivot_columns
from spokecast.operators.latest import get_actual_demand
from spokecast.operators.profiling import QUANTILE_ACCURACY
from spokecast.operators.records import (
    filter_valid_datetimes,
    with_calendar_parts,
    with_parsed_datetime,
)
from spokecast.schema import (
    CALENDAR_PARTS,
    CATEGORICAL_COLUMNS,
    LABEL,
    WEATHER_READING_COLUMNS,
)

BAND_WIDTH = 5.0
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _filter_labelled(history: DataFrame) -> DataFrame:
    return history.filter(col(LABEL).isNotNull())


def _rental_date() -> Column:
    return col("datetime").cast("date").alias("rental_date")


def by_calendar_part(history: DataFrame) -> DataFrame:
    """Aggregate row counts and rentals by year, month, day, hour and minute in a single pass.

    Rows without a parseable timestamp form a null group under each part.
    """
    return (
        with_calendar_parts(with_parsed_datetime(history))
        .unpivot(LABEL, list(CALENDAR_PARTS), "calendar_part", "part_value")
        .groupBy("calendar_part", "part_value")
        .agg(
            count("*").alias("n_rows"),
            count(LABEL).alias("n_labelled"),
            F.sum(LABEL).alias("rentals"),
            avg(LABEL).alias("mean_count"),
            F.min(LABEL).alias("min_count"),
            F.max(LABEL).alias("max_count"),
        )
    )


def aggregate_by_conditions(history: DataFrame) -> DataFrame:
    """Cube rentals over the categorical columns; `grouped_by` identifies the grouping set."""
    # Pre-aggregate first, because the cube expands each input row into sixteen.
    pre_aggregated = (
        _filter_labelled(history)
        .groupBy(*CATEGORICAL_COLUMNS)
        .agg(count("*").alias("n_rows"), F.sum(LABEL).alias("rentals"))
    )
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in CATEGORICAL_COLUMNS)
    )
    cube = pre_aggregated.cube(*CATEGORICAL_COLUMNS).agg(
        grouped_by.alias("grouped_by"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("rentals").alias("rentals"),
    )
    mean = (col("rentals") / col("n_rows")).alias("mean_count")
    return cube.select("grouped_by", *CATEGORICAL_COLUMNS, "n_rows", "rentals", mean)


def aggregate_by_weather_band(
    history: DataFrame, width: float = BAND_WIDTH
) -> DataFrame:
    """Compute the mean and standard deviation of rentals per band of each weather reading."""
    return (
        unpivot_columns(
            _filter_labelled(history), WEATHER_READING_COLUMNS, keep=[LABEL]
        )
        .filter(is_finite(col("value")))
        .groupBy("column_name", band_start(col("value"), width).alias("band_start"))
        .agg(
            count("*").alias("n_rows"),
            avg(LABEL).alias("mean_count"),
            stddev_samp(LABEL).alias("stddev_count"),
        )
    )


def hourly_profile(history: DataFrame) -> DataFrame:
    """Compute mean rentals by city, `workingday` and hour, with daily shares and a peak flag."""
    hourly = (
        filter_valid_datetimes(
            _filter_labelled(history).filter(col("workingday").isNotNull())
        )
        .groupBy("city_id", "workingday", hour("datetime").alias("hour"))
        .agg(count("*").alias("n_rows"), avg(LABEL).alias("mean_count"))
    )
    rank_window = Window.partitionBy("city_id", "workingday").orderBy(
        desc("mean_count"), "hour"
    )
    day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return hourly.withColumns(
        {
            "day_share": try_divide("mean_count", F.sum("mean_count").over(day_window)),
            "is_peak": row_number().over(rank_window) == 1,
        }
    )


def monthly_growth(history: DataFrame) -> DataFrame:
    """Compute each city's mean rentals per month and the year-over-year growth ratio."""
    monthly = (
        with_calendar_parts(get_actual_demand(history, "city_id"))
        .groupBy("city_id", "year", "month")
        .agg(
            count("*").alias("n_reports"),
            F.sum(LABEL).alias("rentals"),
            avg(LABEL).alias("mean_count"),
        )
    )
    prior_year_window = (
        Window.partitionBy("city_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    with_prior = monthly.withColumn(
        "prior_mean", F.max("mean_count").over(prior_year_window)
    )
    return with_prior.withColumn("growth_ratio", try_divide("mean_count", "prior_mean"))


def rolling_week(history: DataFrame) -> DataFrame:
    """Compute each station's daily rentals and rolling totals over the last seven calendar days."""
    daily = (
        get_actual_demand(history)
        .groupBy("station_id", _rental_date())
        .agg(count("*").alias("n_reports"), F.sum(LABEL).alias("rentals"))
        .withColumn("day_no", unix_date("rental_date"))
    )
    week_window = Window.partitionBy("station_id").orderBy("day_no").rangeBetween(-6, 0)
    return daily.select(
        "station_id",
        "rental_date",
        "rentals",
        F.sum("n_reports").over(week_window).alias("week_reports"),
        F.sum("rentals").over(week_window).alias("week_rentals"),
    ).withColumn("week_mean", col("week_rentals") / col("week_reports"))


def peak_hours(history: DataFrame, places: int = 10) -> DataFrame:
    """Return each city's top `places` hours by rentals, breaking ties by the earlier hour."""
    hourly = (
        get_actual_demand(history, "city_id", "temp")
        .groupBy("city_id", hour_start(col("datetime")).alias("hour_start"))
        .agg(
            F.sum(LABEL).alias("rentals"),
            count_distinct("station_id").alias("n_stations"),
            avg(finite_or_null(col("temp"))).alias("mean_temp"),
        )
    )
    # Spark pushes the rank limit down into each task, before the shuffle by city.
    rank_window = Window.partitionBy("city_id").orderBy(desc("rentals"), "hour_start")
    return (
        hourly.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("city_id", "place", "hour_start", "rentals", "n_stations", "mean_temp")
    )


def compute_hourly_percentiles(history: DataFrame) -> DataFrame:
    """Compute rental percentiles by hour of day, per city and overall (null `city_id`)."""
    quantiles = percentile_approx(LABEL, list(PERCENTILES.values()), QUANTILE_ACCURACY)
    percentile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(PERCENTILES)
    ]
    return (
        with_calendar_parts(filter_valid_datetimes(_filter_labelled(history)))
        .groupingSets([["city_id", "hour"], ["hour"]], "city_id", "hour")
        .agg(count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .select("city_id", "hour", "n_rows", *percentile_cols)
    )


def aggregate_daily_by_city(reports: DataFrame) -> DataFrame:
    """Sum rentals per city and day. `reports` must be deduplicated by station and parsed time."""
    return (
        _filter_labelled(reports)
        .groupBy("city_id", _rental_date())
        .agg(
            count("*").alias("n_reports"),
            count_distinct("station_id").alias("n_stations"),
            F.sum(LABEL).alias("rentals"),
        )
    )
