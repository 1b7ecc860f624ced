"""Measure feature drift between the training history and forecast requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    least,
    lit,
    try_divide,
    when,
)

from spokecast.functions.numbers import band_start, finite_or_null, is_finite
from spokecast.operators.demand import BAND_WIDTH
from spokecast.operators.frames import (
    unpivot_columns,
    create_small_dataframe,
    summarise_columns,
)
from spokecast.schema import CONDITIONS, WEATHER_READING_COLUMNS


def compute_condition_drift(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare the distribution of each condition's finite values in `requests` and `history`.

    `distance` is the total variation distance between the two histograms, from 0 to 1, and
    `n_outside` counts requests outside the historical range. Both are null unless both tables
    have values.
    """
    # Each broadcast table has only one row per condition.
    stats = broadcast(_compute_summary_stats(history, requests))
    bins = _build_histogram(history, "in_history").join(
        _build_histogram(requests, "in_requests"), ["column_name", "bin"], "full"
    )
    freq_diff = try_divide("in_history", "n_history") - try_divide(
        "in_requests", "n_requests"
    )
    distances = (
        bins.fillna(0, ["in_history", "in_requests"])
        .join(stats, "column_name")
        .filter(freq_diff.isNotNull())
        .groupBy("column_name")
        .agg(least(F.sum(F.abs(freq_diff)) / 2, lit(1.0)).alias("distance"))
    )
    return stats.join(broadcast(distances), "column_name", "left").select(
        *stats.drop("n_outside").columns,
        "distance",
        when(col("distance").isNotNull(), col("n_outside")).alias("n_outside"),
    )


def _build_histogram(df: DataFrame, count_col: str) -> DataFrame:
    """Count finite values per condition and bin: a band for weather readings, else the value."""
    bands = {
        name: band_start(col(name), BAND_WIDTH) for name in WEATHER_READING_COLUMNS
    }
    return (
        unpivot_columns(df.withColumns(bands), CONDITIONS)
        .groupBy("column_name", col("value").alias("bin"))
        .agg(count("*").alias(count_col))
        .filter(is_finite(col("bin")))
    )


def _compute_summary_stats(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each condition's count and mean in both tables, and count out-of-range requests."""

    def build_history_aggs(name: str) -> list[Column]:
        value = _finite_double(name)
        return [
            *_count_and_mean(value),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        ]

    baseline = {
        row[0]: row
        for row in summarise_columns(history, CONDITIONS, build_history_aggs).collect()
    }

    def build_request_aggs(name: str) -> list[Column]:
        value = _finite_double(name)
        out_of_range = ~value.between(baseline[name].low, baseline[name].high)
        return [*_count_and_mean(value), count_if(out_of_range).alias("n_outside")]

    rows = [
        (name, baseline[name].n, n, baseline[name].mean, mean, n_outside)
        for name, n, mean, n_outside in summarise_columns(
            requests, CONDITIONS, build_request_aggs
        ).collect()
    ]
    count_fields = "column_name string, n_history bigint, n_requests bigint"
    schema = (
        f"{count_fields}, history_mean double, request_mean double, n_outside bigint"
    )
    return create_small_dataframe(history.sparkSession, rows, schema)


def _finite_double(name: str) -> Column:
    return finite_or_null(col(name)).cast("double")


def _count_and_mean(value: Column) -> list[Column]:
    return [count(value).alias("n"), avg(value).alias("mean")]
