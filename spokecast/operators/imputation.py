"""Impute missing weather values from other reports in the same city."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    try_divide,
    unix_date,
    when,
)

from spokecast.functions.numbers import finite_or_null
from spokecast.operators.frames import any_of, with_shuffle_reuse
from spokecast.operators.records import with_parsed_datetime
from spokecast.operators.skew import salted_join
from spokecast.schema import CODES, WEATHER_READING_COLUMNS

IMPUTED_COLUMNS = ("weather", *WEATHER_READING_COLUMNS)

# Day number for reports with a null datetime; it cannot collide with a real date.
NULL_DAY_SENTINEL = -(2**31)


def fill_weather(history: DataFrame) -> DataFrame:
    """Return one row per report, with missing weather values imputed and counted in `n_filled`.

    Null, NaN and infinite readings are replaced by the city's mean for that day, falling back to
    the city's overall mean. Null weather codes use the mode of the valid codes in the same way.
    Fill values are computed from observed values only, never from other imputed values.
    """
    day_no = coalesce(unix_date(col("datetime").cast("date")), lit(NULL_DAY_SENTINEL))
    readings = {
        name: finite_or_null(col(name)).cast("double")
        for name in WEATHER_READING_COLUMNS
    }
    history = history.withColumns(readings)
    has_missing = any_of(col(name).isNull() for name in IMPUTED_COLUMNS)
    dated = with_parsed_datetime(history).select(
        "record_id", "city_id", day_no.alias("day_no"), *IMPUTED_COLUMNS
    )
    reports = with_shuffle_reuse(dated.distinct())

    # Most reports are complete and can skip the join.
    complete = reports.filter(~has_missing).select("record_id", *IMPUTED_COLUMNS)
    incomplete = reports.filter(has_missing)
    fill_values = _compute_fill_values(reports, has_missing)
    with_fill_values = salted_join(
        incomplete,
        fill_values,
        ["city_id", "day_no"],
        spread_by=["record_id"],
        counted_in="n_gappy",
    )
    imputed_flags = [
        col(name).isNull() & col(f"{name}_fill").isNotNull() for name in IMPUTED_COLUMNS
    ]
    imputed = with_fill_values.select(
        "record_id",
        *(coalesce(name, f"{name}_fill").alias(name) for name in IMPUTED_COLUMNS),
        sum(flag.cast("int") for flag in imputed_flags).alias("n_filled"),
    )
    return complete.withColumn("n_filled", lit(0)).unionByName(imputed)


def _compute_fill_values(reports: DataFrame, has_missing: Column) -> DataFrame:
    """Compute each column's fill value and the number of incomplete reports per city and day."""
    daily_totals = reports.groupBy("city_id", "day_no").agg(
        count_if(has_missing).alias("n_gappy"),
        *(F.sum(name).alias(f"{name}_sum") for name in WEATHER_READING_COLUMNS),
        *(F.count(name).alias(f"{name}_n") for name in WEATHER_READING_COLUMNS),
        *(count_if(col("weather") == code).alias(f"weather_{code}") for code in CODES),
    )
    daily_stats = _mean_and_mode_exprs(
        lambda name: when(col("day_no") != NULL_DAY_SENTINEL, col(name))
    )
    # Each window partition has one row per day, regardless of the city's report count.
    city_stats = _mean_and_mode_exprs(
        lambda name: F.sum(name).over(Window.partitionBy("city_id"))
    )
    fill_exprs = [
        coalesce(daily_stats[name], city_stats[name]).alias(f"{name}_fill")
        for name in IMPUTED_COLUMNS
    ]
    return daily_totals.select("city_id", "day_no", "n_gappy", *fill_exprs)


def _mean_and_mode_exprs(get_total: Callable[[str], Column]) -> dict[str, Column]:
    """Build the reading means and weather mode from named totals. Ties go to the lowest code."""
    means = {
        name: try_divide(get_total(f"{name}_sum"), get_total(f"{name}_n"))
        for name in WEATHER_READING_COLUMNS
    }
    code_counts = {code: get_total(f"weather_{code}") for code in CODES}
    max_count = greatest(*code_counts.values())
    mode = coalesce(
        *(when(count == max_count, code) for code, count in code_counts.items())
    )
    return {"weather": when(max_count > 0, mode), **means}
