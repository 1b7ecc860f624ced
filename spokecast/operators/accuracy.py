"""Evaluate stored forecasts against requests and actual demand.

Before a join, each side is reduced to one row per station and time (and model, where relevant).
This avoids both skewed join keys and join fan-out.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count_if,
    date_diff,
    hour,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from spokecast.functions.numbers import root_mean_square
from spokecast.operators.latest import (
    FORECAST_ORDER,
    get_actual_demand,
    latest_forecasts,
    filter_valid_forecasts,
)
from spokecast.operators.records import filter_valid_datetimes
from spokecast.schema import CATEGORICAL_COLUMNS, LABEL, SLOT_KEYS


def _get_latest_forecasts(log: DataFrame, *extra_keys: str) -> DataFrame:
    keys = [*SLOT_KEYS, *extra_keys]
    latest = latest_forecasts(log.select(*keys, *FORECAST_ORDER, LABEL), keys)
    return latest.select(*keys, col(LABEL).alias("forecast"))


def _get_actuals(history: DataFrame, *columns: str) -> DataFrame:
    return get_actual_demand(history, *columns).withColumnRenamed(LABEL, "actual")


def _forecast_error() -> Column:
    return col("forecast") - col("actual")


def accuracy_by_model(log: DataFrame, history: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and bias of each model's latest forecasts."""
    return _compute_accuracy(
        _get_latest_forecasts(log, "model_name"), history, "model_name"
    )


def accuracy_by_lead_time(outlooks: DataFrame, history: DataFrame) -> DataFrame:
    """Compute accuracy per model and `lead_days`, the calendar days from write to target time.

    A forecast only supersedes earlier ones with the same lead. Leads of 0 or less are included.
    """
    group_cols = ["model_name", "lead_days"]
    lead_days = date_diff(col("datetime").cast("date"), col("written_at").cast("date"))
    latest = max_by(LABEL, struct("written_at", "outlook_id")).alias("forecast")
    forecasts = filter_valid_forecasts(outlooks).withColumn("lead_days", lead_days)
    return _compute_accuracy(
        forecasts.groupBy(*SLOT_KEYS, *group_cols).agg(latest), history, *group_cols
    )


def _compute_accuracy(
    forecasts: DataFrame, history: DataFrame, *group_cols: str
) -> DataFrame:
    return (
        forecasts.join(_get_actuals(history), list(SLOT_KEYS), "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_forecasts"),
            F.count("actual").alias("n_pairs"),
            root_mean_square(_forecast_error()).alias("rmse"),
            avg(F.abs(_forecast_error())).alias("mae"),
            avg(_forecast_error()).alias("bias"),
        )
    )


def skill_by_model(
    log: DataFrame, history: DataFrame, lag: timedelta = timedelta(days=1)
) -> DataFrame:
    """Compare each model's RMSE with a naive baseline: the station's count from `lag` earlier.

    Both are evaluated on the same slots. `skill` is the relative reduction in RMSE, so a model with
    negative skill is worse than the baseline.
    """
    time = col("datetime")
    count = col(LABEL).cast("double")
    null = lit(None)

    def make_entry(timestamp: Column, actual: Column, naive: Column) -> Column:
        return struct(
            timestamp.alias("datetime"), actual.alias("actual"), naive.alias("naive")
        )

    # Emit each count as the actual for its own slot and the naive forecast for a later one. A
    # self-join would deduplicate the reports twice.
    entries = array(make_entry(time, count, null), make_entry(time + lag, null, count))
    counts = (
        get_actual_demand(history)
        .select("station_id", inline(entries))
        .groupBy(*SLOT_KEYS)
        .agg(F.max("actual").alias("actual"), F.max("naive").alias("naive"))
        .dropna()
    )
    return (
        _get_latest_forecasts(log, "model_name")
        .join(counts, list(SLOT_KEYS))
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_pairs"),
            root_mean_square(_forecast_error()).alias("rmse"),
            root_mean_square(col("naive") - col("actual")).alias("naive_rmse"),
        )
        .withColumn("skill", 1 - try_divide("rmse", "naive_rmse"))
    )


def rank_models_by_city(log: DataFrame, history: DataFrame) -> DataFrame:
    """Rank each city's models by RMSE over the slots that all of them forecast."""
    pairs = _get_latest_forecasts(log, "model_name").join(
        _get_actuals(history, "city_id"), list(SLOT_KEYS)
    )
    # Aggregate errors by the number of models covering each slot. Full coverage can then be
    # filtered from a few rows per city, instead of joining every pair to its city's model count.
    by_coverage = (
        pairs.withColumn("n_models", F.count("*").over(Window.partitionBy(*SLOT_KEYS)))
        .groupBy("city_id", "model_name", "n_models")
        .agg(
            F.count("*").alias("n_slots"),
            root_mean_square(_forecast_error()).alias("rmse"),
        )
    )
    city_window = Window.partitionBy("city_id")
    return (
        by_coverage.withColumn(
            "city_models", size(collect_set("model_name").over(city_window))
        )
        .filter(col("n_models") == col("city_models"))
        .select("city_id", "model_name", "n_slots", "rmse")
        .withColumn(
            "place", row_number().over(city_window.orderBy("rmse", "model_name"))
        )
    )


def error_by_segment(log: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the error of served forecasts (latest from any model) by hour and each category."""
    return (
        _get_latest_forecasts(log)
        .join(_get_actuals(history, *CATEGORICAL_COLUMNS), list(SLOT_KEYS))
        .withColumn("hour", hour("datetime"))
        .unpivot(
            ["forecast", "actual"],
            ["hour", *CATEGORICAL_COLUMNS],
            "segment",
            "segment_value",
        )
        .groupBy("segment", "segment_value")
        .agg(
            F.count("*").alias("n_pairs"),
            avg("actual").alias("mean_actual"),
            avg("forecast").alias("mean_forecast"),
            root_mean_square(_forecast_error()).alias("rmse"),
        )
    )


def revisions_by_model(log: DataFrame) -> DataFrame:
    """Count the slots each model forecast in multiple batches and measure the forecast change.

    The change is from the first valid forecast to the latest. Batch retries are not revisions.
    """
    sort_key = struct(*FORECAST_ORDER)
    is_revised = F.min("batch_id") < F.max("batch_id")
    change = when(is_revised, max_by(LABEL, sort_key) - min_by(LABEL, sort_key))
    return (
        filter_valid_forecasts(log)
        .groupBy(*SLOT_KEYS, "model_name")
        .agg(change.alias("change"))
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_slots"),
            F.count("change").alias("n_revised"),
            avg("change").alias("mean_change"),
            avg(F.abs("change")).alias("mean_abs_change"),
        )
    )


def coverage(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Count requested slots with zero, one or multiple forecasts, per city and day."""
    slots = filter_valid_datetimes(requests.select("city_id", *SLOT_KEYS)).distinct()
    forecasts = (
        filter_valid_forecasts(log)
        .groupBy(*SLOT_KEYS)
        .agg(F.count("*").alias("n_forecasts"), F.max("written_at").alias("written_at"))
    )
    n_forecasts = col("n_forecasts")
    return (
        slots.join(forecasts, list(SLOT_KEYS), "left")
        .groupBy("city_id", col("datetime").cast("date").alias("forecast_date"))
        .agg(
            F.count("*").alias("n_slots"),
            count_if(n_forecasts.isNull()).alias("n_missing"),
            count_if(n_forecasts == 1).alias("n_single"),
            count_if(n_forecasts > 1).alias("n_multiple"),
            F.max("written_at").alias("last_written_at"),
        )
    )
