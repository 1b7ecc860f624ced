"""Streaming queries that score live messages with the serving model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from spokecast.concurrency import run_concurrently
from spokecast.jobs.scoring import build_predictions
from spokecast.ml.regressors import with_forecast
from spokecast.operators.latest import keep_latest
from spokecast.operators.messages import (
    parse_messages,
    filter_rejected_messages,
    filter_valid_messages,
    clear_valid_message_bodies,
)
from spokecast.schema import LABEL, SLOT_KEYS
from spokecast.settings import Settings
from spokecast.streaming.runner import StreamRun

UNSCORED_MESSAGES = "stream_scoring"
STATION_FORECASTS = "station_forecasts"
SLOT_FORECASTS = "slot_forecasts"
DAILY_TOTALS = "daily_forecast_totals"
STATION_DAY_KEYS = ["station_id", "forecast_date"]


def start_scoring(
    messages: DataFrame,
    settings: Settings,
    run: StreamRun,
    drop_redeliveries: bool = False,
    follow_model: bool = False,
) -> StreamingQuery:
    """Append a forecast for each valid message to the predictions table and quarantine the rest.

    Writes are idempotent: a micro-batch replayed after a failure skips rows already in the table.
    With `drop_redeliveries`, messages are deduplicated by message ID, however late a redelivery
    arrives. The table's index tracks the IDs, so the stream needs no expiring state. Neither
    guarantee holds under `settings.insert_only`, where a replayed batch is appended again.

    The model is loaded once, before the stream starts. With `follow_model`, a newly published
    model is loaded at the start of the next micro-batch.
    """
    model_store, run_id = settings.models(), run.run_id(settings.spark)
    model = model_store.load()
    if not settings.insert_only:
        dedup_key = "message_id" if drop_redeliveries else "batch_id"
        write_predictions = settings.predictions(
            dedup_key, stream_id=run_id
        ).insert_missing
    elif drop_redeliveries:
        raise ValueError("a table that is only inserted into cannot tell redeliveries")
    else:
        write_predictions = settings.existing_predictions().append
    quarantine = settings.quarantine(UNSCORED_MESSAGES)

    def quarantine_rejected(batch_df: DataFrame, batch_id: int) -> None:
        if not (rejected_df := filter_rejected_messages(batch_df)).isEmpty():
            quarantine.append_batch(rejected_df, run_id, batch_id)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (valid_df := filter_valid_messages(batch_df)).isEmpty():
            forecasts = build_predictions(
                model, valid_df.distinct() if drop_redeliveries else valid_df
            )
            lineage_columns = {"run_id": lit(run_id), "batch_id": lit(batch_id)}
            write_predictions(forecasts.withColumns(lineage_columns))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal model
        if follow_model and model_store.serving_version() != model.version:
            model = model_store.load()
        writes = [
            partial(write, batch_df, batch_id)
            for write in (score_batch, quarantine_rejected)
        ]
        run_concurrently(settings.spark, writes)

    return run.each_batch(
        clear_valid_message_bodies(parse_messages(messages)), process_batch
    )


def _parse_valid_station_messages(messages: DataFrame) -> DataFrame:
    return filter_valid_messages(
        parse_messages(messages.filter(col("station_id").isNotNull()))
    )


def start_station_forecasts(
    messages: DataFrame, settings: Settings, run: StreamRun
) -> StreamingQuery:
    """Maintain one row per station with its latest conditions and their forecast.

    The target table is the only state. Each micro-batch scores and upserts only its latest message
    per station. A late message with an older event time does not overwrite the stored row.
    """
    model = settings.models().load().pipeline
    table = settings.table(STATION_FORECASTS)
    dedup_options = {"keys": ["station_id"], "order": ["datetime", "message_id"]}
    valid_df = _parse_valid_station_messages(messages)

    def score_latest(batch_df: DataFrame) -> DataFrame:
        output_columns = (
            "station_id",
            "message_id",
            "datetime",
            "weather",
            "temp",
            LABEL,
        )
        return with_forecast(model, keep_latest(batch_df, **dedup_options)).select(
            *output_columns
        )

    table.create_if_absent(score_latest(valid_df).schema)
    return run.each_batch(
        valid_df,
        lambda batch_df, _: table.upsert(score_latest(batch_df), **dedup_options),
    )


def start_daily_totals(
    messages: DataFrame, settings: Settings, run: StreamRun
) -> StreamingQuery:
    """Maintain forecast totals per station and day, using the highest message ID per time slot.

    An arbitrarily late message can revise a daily total, so slot-level forecasts are appended to a
    table instead of held in expiring state. Each micro-batch recomputes only the totals it affects.
    """
    scored_df = with_forecast(
        settings.models().load().pipeline, _parse_valid_station_messages(messages)
    )
    forecast_date = col("datetime").cast("date").alias("forecast_date")
    forecasts = scored_df.select(*SLOT_KEYS, forecast_date, "message_id", LABEL)
    slots_table = settings.period_table(SLOT_FORECASTS, "datetime")
    totals_table = settings.table(DAILY_TOTALS)
    totals_table.create_if_absent(_sum_by_day(forecasts).schema)
    deduplicate_slots = partial(keep_latest, keys=SLOT_KEYS, order=["message_id"])

    def update_totals(batch_df: DataFrame, _: int) -> None:
        slots_table.append(batch_df, deduplicate_slots)
        period_slots_df = slots_table.read_periods(slots_table.periods_of(batch_df))
        affected_df = period_slots_df.join(
            batch_df.select(*STATION_DAY_KEYS).distinct(), STATION_DAY_KEYS, "left_semi"
        )
        totals_table.upsert(
            _sum_by_day(deduplicate_slots(affected_df)), STATION_DAY_KEYS
        )

    return run.each_batch(forecasts, update_totals)


def _sum_by_day(forecasts: DataFrame) -> DataFrame:
    return forecasts.groupBy(*STATION_DAY_KEYS).agg(
        count("*").alias("n_slots"), F.sum(LABEL).alias("forecast_total")
    )
