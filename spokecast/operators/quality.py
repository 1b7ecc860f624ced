"""Data quality checks for missing, malformed and anomalous input values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    datediff,
    dayofmonth,
    element_at,
    explode,
    get,
    hour,
    inline,
    lag,
    lit,
    month,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from spokecast.functions.datetimes import seconds_between, spelling
from spokecast.functions.numbers import is_finite
from spokecast.operators.latest import get_actual_demand
from spokecast.operators.records import (
    column_error_reason,
    filter_valid_datetimes,
    usable_records,
    with_parsed_and_raw_datetime,
)
from spokecast.operators.skew import salted_join
from spokecast.schema import (
    CODED_COLUMNS,
    LABEL,
    RECORD_SCHEMA,
    SLOT_KEYS,
    UNLABELLED_RECORD_SCHEMA,
)

SECONDS_PER_HOUR = 3600

# A spike exceeds this multiple of the baseline count, plus a margin for noise in low-demand hours.
SPIKE_FACTOR = 3
SPIKE_MARGIN = 10
MIN_SPIKE_PEERS = 3


def request_faults(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per request and column with a validation error that prevents scoring.

    A code is unseen if no usable history row has it, even if it is a valid code.
    """
    # Safe to collect: usable rows have at most four codes per column, so at most 16 combinations.
    code_combinations = (
        usable_records(history).select(*CODED_COLUMNS).distinct().collect()
    )
    seen_codes = {
        name: sorted({row[name] for row in code_combinations}) for name in CODED_COLUMNS
    }
    error_structs = [
        struct(
            lit(name).alias("column_name"),
            column_error_reason(name, seen_codes).alias("fault"),
            (col(name) if name in seen_codes else lit(None)).cast("int").alias("code"),
        )
        for name in UNLABELLED_RECORD_SCHEMA
    ]
    return (
        with_parsed_and_raw_datetime(requests)
        .select("request_id", inline(array(*error_structs)))
        .filter(col("fault").isNotNull())
        .distinct()
    )


def profile_datetime_formats(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, time range and ambiguous row count per input and `datetime` format.

    A row is ambiguous if swapping its day and month gives a different valid date.
    """
    raw_datetimes = reduce(
        DataFrame.unionByName,
        (
            df.select(lit(name).alias("input_name"), "datetime")
            for name, df in inputs.items()
        ),
    )
    timestamp = col("datetime")
    day = dayofmonth("datetime")
    is_ambiguous = (
        (col("spelling") != "year_first") & (day <= 12) & (day != month(timestamp))
    )
    return (
        with_parsed_and_raw_datetime(raw_datetimes)
        .withColumn("spelling", spelling(col("datetime_text"), timestamp))
        .groupBy("input_name", "spelling")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(is_ambiguous).alias("n_ambiguous"),
            F.min(timestamp).alias("earliest"),
            F.max(timestamp).alias("latest"),
        )
    )


def count_missing_patterns(history: DataFrame) -> DataFrame:
    """Count rows and stations per combination of null, NaN or infinite record columns."""
    missing_names = [
        when(
            col(name).isNull() if data_type == "string" else ~is_finite(col(name)), name
        )
        for name, data_type in RECORD_SCHEMA.items()
    ]
    patterns = history.groupBy(
        concat_ws(",", *missing_names).alias("missing_columns")
    ).agg(
        F.count("*").alias("n_rows"), count_distinct("station_id").alias("n_stations")
    )
    # Ten columns give at most 1,024 patterns, so they fit in a single row with the grand total.
    return (
        patterns.agg(
            collect_list(struct("*")).alias("all"), F.sum("n_rows").alias("total")
        )
        .select(inline("all"), "total")
        .select(*patterns.columns, (col("n_rows") / col("total")).alias("row_share"))
    )


def station_gaps(history: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between each station's consecutive report timestamps.

    Intraday gaps are found in each day's set of timestamps, which has at most 86,400 elements. The
    window that finds gaps between days processes only one row per station and day.
    """
    station_days = (
        filter_valid_datetimes(history)
        .groupBy("station_id", col("datetime").cast("date"))
        .agg(sort_array(collect_set("datetime")).alias("times"))
    )
    intervals = transform(
        "times", lambda timestamp, i: _gap_struct(get("times", i - 1), timestamp)
    )
    station_days = station_days.select(
        "station_id",
        element_at("times", 1).alias("first"),
        element_at("times", -1).alias("last"),
        F.filter(intervals, lambda interval: _missing_hours(interval) > 0).alias(
            "within"
        ),
    )
    previous_timestamp = lag("last").over(
        Window.partitionBy("station_id").orderBy("first")
    )
    return (
        station_days.withColumn(
            "overnight", _gap_struct(previous_timestamp, col("first"))
        )
        .select(
            "station_id", explode(concat(array("overnight"), "within")).alias("gap")
        )
        .select(
            "station_id", "gap.*", _missing_hours(col("gap")).alias("missing_hours")
        )
        .filter(col("missing_hours") > 0)
    )


def _gap_struct(last_seen: Column, next_seen: Column) -> Column:
    return struct(last_seen.alias("last_seen"), next_seen.alias("next_seen"))


def _missing_hours(interval: Column) -> Column:
    seconds = seconds_between(interval["last_seen"], interval["next_seen"]).cast(
        "bigint"
    )
    return ceil(seconds / SECONDS_PER_HOUR) - 1


def compute_arrival_delays(history: DataFrame) -> DataFrame:
    """Count slots by the arrival delay of their first report, in calendar days.

    `n_corrected` counts slots with more than one report, ignoring duplicates. `max_settled_days`
    is the maximum delay of the last report across all slots in the group.
    """

    def days_until(arrival: Column) -> Column:
        return datediff(arrival.cast("date"), col("datetime").cast("date"))

    slots = filter_valid_datetimes(history).groupBy(*SLOT_KEYS)
    return (
        slots.agg(
            days_until(F.min("loaded_at")).alias("delay_days"),
            days_until(F.max("loaded_at")).alias("settled_days"),
            (F.min("record_id") < F.max("record_id")).alias("corrected"),
        )
        .groupBy("delay_days")
        .agg(
            F.count("*").alias("n_slots"),
            count_if("corrected").alias("n_corrected"),
            F.max("settled_days").alias("max_settled_days"),
        )
    )


def find_unknown_stations(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return requested stations that have no usable history, with their distinct request counts."""
    request_counts = requests.groupBy("station_id").agg(
        count_distinct("request_id").alias("n_requests")
    )
    known_stations = usable_records(history).select("station_id").distinct()
    return request_counts.join(known_stations, "station_id", "left_anti")


def count_spikes(history: DataFrame) -> DataFrame:
    """Return the latest reports whose count is far above the baseline, or that have no baseline.

    The baseline, `usual_count`, is the mean of a report's peers: the station's other reports with
    the same hour and `workingday` flag. The report itself is excluded, so a large spike cannot
    inflate its own baseline. With too few peers, the baseline falls back to the whole city, and
    `judged_by` records the level used. If the city also has too few, the report is returned with
    null `judged_by` and `usual_count`.

    Reports are deduplicated by slot, so window size is bounded by the time range, regardless of
    how often a station resends them.
    """
    count, n_peers = col(LABEL), col("n_peers")
    hour_key = concat_ws(" ", hour("datetime"), "workingday")
    reports = get_actual_demand(history, "city_id", "workingday").withColumn(
        "hour_kind", hour_key
    )

    def with_baseline(
        df: DataFrame, level: str, n_reports: Column, total: Column
    ) -> DataFrame:
        has_enough_peers = n_reports > MIN_SPIKE_PEERS
        baseline_columns = {
            "n_peers": n_reports - 1,
            "usual_count": when(
                has_enough_peers, try_divide(total - count, n_reports - 1)
            ),
            "judged_by": when(has_enough_peers, level),
        }
        return df.withColumns(baseline_columns).select(
            "city_id", *SLOT_KEYS, LABEL, *baseline_columns, "hour_kind"
        )

    station_window = Window.partitionBy("station_id", "hour_kind")
    city_hour_keys = ["city_id", "hour_kind"]
    by_station = with_baseline(
        reports,
        "station",
        F.count("*").over(station_window),
        F.sum(count).over(station_window),
    )
    city_totals = reports.groupBy(*city_hour_keys).agg(
        F.count("*").alias("n"), F.sum(count).alias("total")
    )
    fallback_reports = salted_join(
        by_station.filter(n_peers < MIN_SPIKE_PEERS),
        city_totals,
        city_hour_keys,
        SLOT_KEYS,
    )
    by_city = with_baseline(fallback_reports, "city", col("n"), col("total"))
    is_spike = count > SPIKE_FACTOR * col("usual_count") + SPIKE_MARGIN
    all_reports = (
        by_station.filter(n_peers >= MIN_SPIKE_PEERS).union(by_city).drop("hour_kind")
    )
    return all_reports.filter(is_spike | col("judged_by").isNull())
