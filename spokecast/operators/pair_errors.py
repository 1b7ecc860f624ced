"""Compute each forecast's error against every report for its slot that arrives within a horizon.

Retried forecasts and corrected reports each form their own pairs, so a slot with many of both has
a quadratic number of pairs. In a regular slot, each forecast is joined to a bounded number of
reports. For hot slots, which have many reports, pairs are never materialised: their error sums are
derived from aggregates over time blocks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from spokecast.functions.datetimes import epoch_micros
from spokecast.operators.latest import filter_valid_forecasts
from spokecast.operators.records import filter_valid_datetimes
from spokecast.operators.skew import salted_join
from spokecast.schema import LABEL, SLOT_KEYS

HORIZON = timedelta(days=7)

# Block aggregation shuffles about 40 rows per event. Up to this many reports, a join is cheaper.
HOT_SLOT_THRESHOLD = 1_000

MODEL_DAY_KEYS = ["model_name", "forecast_date"]
DAILY_ERROR_SCHEMA = (
    "model_name string, forecast_date date, n_pairs bigint, rmse double, mae double"
)


def union_as_events(log: DataFrame, history: DataFrame) -> DataFrame:
    """Union forecasts and reports into one event table or stream; reports have a null `model_name`.

    Rows that can never form a pair are dropped. Duplicate reports produce identical rows.
    """
    value = col(LABEL).cast("double").alias("value")
    forecasts = filter_valid_forecasts(log).select(
        *SLOT_KEYS,
        col("forecast_id").alias("event_id"),
        col("written_at").alias("known_at"),
        value,
        "model_name",
    )
    reports = filter_valid_datetimes(history.filter(col(LABEL).isNotNull())).select(
        *SLOT_KEYS,
        col("record_id").alias("event_id"),
        col("loaded_at").alias("known_at"),
        value,
    )
    return forecasts.unionByName(reports, allowMissingColumns=True)


def compute_daily_pair_errors(
    events: DataFrame,
    horizon: timedelta = HORIZON,
    hot_slot_threshold: int = HOT_SLOT_THRESHOLD,
) -> DataFrame:
    """Compute pair count, RMSE and MAE per model and forecast date from deduplicated `events`.

    A report pairs with a forecast if it arrived between the forecast's write time and `horizon`
    later, inclusive. A slot is hot if it has more than `hot_slot_threshold` reports; the threshold
    only selects the algorithm and does not affect the result.
    """
    return (
        _compute_pair_sums(events, horizon, hot_slot_threshold)
        .groupBy(*MODEL_DAY_KEYS)
        .agg(*_error_aggregates())
    )


def compute_error_updates(
    daily_errors: DataFrame, existing_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return the rows of `compute_daily_pair_errors` to upsert for `new_events`.

    `daily_errors` is the current result, and `existing_events` holds its deduplicated events for
    the slots affected by `new_events`. Those slots' previous contributions are subtracted from the
    daily totals, then recomputed with the new events and added back.
    """
    n_pairs = col("n_pairs")
    sum_columns = ("n_pairs", "squared", "absolute")
    retractions = _compute_pair_sums(existing_events).select(
        *MODEL_DAY_KEYS, *(-col(name) for name in sum_columns)
    )
    deltas = _compute_pair_sums(
        existing_events.unionByName(new_events).distinct()
    ).union(retractions)
    stored_sums = daily_errors.select(
        *MODEL_DAY_KEYS, n_pairs, n_pairs * F.pow("rmse", 2), n_pairs * col("mae")
    )
    combined = deltas.withColumn("gained", n_pairs).union(
        stored_sums.withColumn("gained", lit(0))
    )
    updated_errors = combined.groupBy(*MODEL_DAY_KEYS).agg(
        *_error_aggregates(), F.sum("gained").alias("gained")
    )
    return updated_errors.filter("gained > 0").drop("gained")


def _error_aggregates() -> list[Column]:
    def mean(name: str) -> Column:
        return try_divide(greatest(F.sum(name), lit(0.0)), F.sum("n_pairs"))

    rmse = sqrt(mean("squared"))
    mae = mean("absolute")
    return [F.sum("n_pairs").alias("n_pairs"), rmse.alias("rmse"), mae.alias("mae")]


def _compute_pair_sums(
    events: DataFrame,
    horizon: timedelta = HORIZON,
    hot_slot_threshold: int = HOT_SLOT_THRESHOLD,
) -> DataFrame:
    horizon_micros = horizon // timedelta(microseconds=1)
    events = events.withColumn("tick", epoch_micros(col("known_at")))
    forecasts = events.filter(~_is_report())
    reports = events.filter(_is_report())
    hot_slots = (
        reports.groupBy(*SLOT_KEYS).count().filter(col("count") > hot_slot_threshold)
    )
    if hot_slots.isEmpty():
        error_sums = _sum_errors_by_join(forecasts, reports, horizon_micros)
    else:
        regular_reports = salted_join(
            reports, hot_slots, SLOT_KEYS, ["event_id"], "left_anti"
        )
        error_sums = _sum_errors_by_join(
            forecasts, regular_reports, horizon_micros
        ).unionByName(
            _sum_errors_by_blocks(
                _filter_within_horizon(events, hot_slots, horizon_micros),
                horizon_micros,
            )
        )
    forecast_date = col("datetime").cast("date").alias("forecast_date")
    return error_sums.select(
        "model_name", forecast_date, "n_pairs", "squared", "absolute"
    )


def _is_report() -> Column:
    return col("model_name").isNull()


def _sum_errors_by_join(
    forecasts: DataFrame, reports: DataFrame, horizon_micros: int
) -> DataFrame:
    actuals = reports.select(
        *SLOT_KEYS, col("tick").alias("arrival"), col("value").alias("actual")
    )
    error = col("value") - col("actual")
    return (
        salted_join(forecasts, actuals, SLOT_KEYS, spread_by=["event_id"])
        .filter((col("arrival") - col("tick")).between(0, horizon_micros))
        .select(
            "model_name",
            "datetime",
            lit(1).cast("bigint").alias("n_pairs"),
            (error * error).alias("squared"),
            F.abs(error).alias("absolute"),
        )
    )


def _filter_within_horizon(
    events: DataFrame, slots: DataFrame, horizon_micros: int
) -> DataFrame:
    """Return the events in `slots`, excluding reports too early or too late for every forecast."""
    time_bounds = (
        events.filter(~_is_report())
        .groupBy(*SLOT_KEYS)
        .agg(
            F.min("tick").alias("opens"),
            (F.max("tick") + horizon_micros).alias("closes"),
        )
        .join(slots, list(SLOT_KEYS), "left_semi")
    )
    with_bounds = salted_join(events, time_bounds, SLOT_KEYS, spread_by=["event_id"])
    return with_bounds.filter(col("tick").between(col("opens"), col("closes")))


def _assign_time_blocks(events: DataFrame, horizon_micros: int) -> DataFrame:
    """Assign events to aligned blocks of 2**level microseconds, as in a segment tree.

    A report is assigned to the block containing its arrival time at each level. A forecast is
    assigned to the few disjoint blocks that exactly cover its horizon. Each pair therefore shares
    exactly one block, and every forecast in a block pairs with every report in it.
    """
    with_levels = events.withColumn(
        "level", explode(sequence(lit(0), lit(horizon_micros.bit_length())))
    )
    start_block = expr("shiftright(tick - 1, level) + 1")
    end_block = expr(f"shiftright(tick + {horizon_micros + 1}, level)")
    covering_blocks = array(
        when((start_block < end_block) & (start_block.bitwiseAND(1) == 1), start_block),
        when((start_block < end_block) & (end_block.bitwiseAND(1) == 1), end_block - 1),
    )
    blocks = when(_is_report(), array(expr("shiftright(tick, level)"))).otherwise(
        covering_blocks
    )
    return with_levels.withColumn("block", explode(blocks)).filter(
        col("block").isNotNull()
    )


def _sum_errors_by_blocks(events: DataFrame, horizon_micros: int) -> DataFrame:
    # Reported counts are integers, so forecasts with the same floor are >= the same reports.
    # Each block can thus be pre-aggregated to one row per model and floor before the window sort.
    block_keys = [*SLOT_KEYS, "level", "block"]
    value = col("value")
    partial_sums = (
        _assign_time_blocks(events, horizon_micros)
        .groupBy(*block_keys, "model_name", floor(value).alias("whole"))
        .agg(
            count("*").alias("n"),
            F.sum(value).alias("s"),
            F.sum(value * value).alias("ss"),
        )
    )
    cumulative_window = Window.partitionBy(*block_keys).orderBy("whole")
    block_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n, s, ss = col("n"), col("s"), col("ss")
    total_n, total_s, total_ss = (
        _sum_over_reports(column).over(block_window) for column in (n, s, ss)
    )
    cum_n, cum_s = (
        _sum_over_reports(column).over(cumulative_window) for column in (n, s)
    )
    return partial_sums.select(
        "model_name",
        "datetime",
        (n * total_n).alias("n_pairs"),
        greatest(ss * total_n - 2 * s * total_s + n * total_ss, lit(0.0)).alias(
            "squared"
        ),
        (
            (s * cum_n - n * cum_s) + (n * (total_s - cum_s) - s * (total_n - cum_n))
        ).alias("absolute"),
    ).filter(~_is_report() & (col("n_pairs") > 0))


def _sum_over_reports(column: Column) -> Column:
    return F.sum(when(_is_report(), column).otherwise(0))
