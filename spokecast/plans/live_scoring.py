"""Queries that replay the stored feed through the scoring streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokecast.jobs import training
from spokecast.ml.evaluation import build_training_table
from spokecast.ml.regressors import fit_model
from spokecast.operators.splits import split_by_range
from spokecast.plans.catalog import returns
from spokecast.plans.rehearsal import (
    BacklogReplay,
    create_isolated_settings,
    replay_feed,
)
from spokecast.settings import Settings
from spokecast.sources.tables import feed_messages, rental_history
from spokecast.streaming import scoring
from spokecast.streaming.runner import StreamRun, wait_until_caught_up


def _read_run_predictions(
    run: StreamRun, settings: Settings, once_per: str = "batch_id"
) -> DataFrame:
    return settings.predictions(once_per).read(once_per, run.run_id(settings.spark))


@returns("message_id bigint, station_id bigint, datetime timestamp_ntz, count double")
def predict_demand_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Train a model, run the scoring stream over the feed and return the appended predictions."""
    settings = create_isolated_settings(spark, "stream")
    training.train(rental_history(spark, tables), settings)
    return _read_run_predictions(
        replay_feed(scoring.start_scoring, tables, settings), settings
    )


@returns("message_id bigint, station_id bigint, datetime timestamp_ntz, count double")
def resume_demand_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Fail the scoring stream after a write and restart it twice to exercise lossless recovery.

    Redelivered messages are deduplicated, so the result has one forecast per valid message ID.
    """
    settings = create_isolated_settings(spark, "resume")
    training.train_on_all(rental_history(spark, tables), settings)
    replay = BacklogReplay(settings)
    job = partial(scoring.start_scoring, drop_redeliveries=True)
    first, second, third = split_by_range(
        feed_messages(spark, tables), "received_at", 3
    )
    replay.topic.publish(first)
    replay.drain(job)
    replay.topic.publish(second)
    replay.fail_midway(job)
    replay.topic.publish(third)
    for _ in range(2):
        replay.drain(job)
    return _read_run_predictions(replay.run, settings, once_per="message_id")


@returns(
    "message_id bigint, datetime timestamp_ntz, batch_id bigint, model_name string, count double"
)
def stream_model_rollover(spark: SparkSession, tables: str) -> DataFrame:
    """Score the feed with the linear model, then publish the boosted model mid-stream."""
    settings = create_isolated_settings(spark, "rollover")
    model_store = settings.models()
    records = build_training_table(rental_history(spark, tables))
    model_store.publish("linear", fit_model("linear", records))
    replay = BacklogReplay(settings)
    first, second = split_by_range(feed_messages(spark, tables), "message_id", 2)
    with replay.live(partial(scoring.start_scoring, follow_model=True)) as stream:
        replay.topic.publish(first)
        boosted_model = fit_model("boosted", records)
        wait_until_caught_up(stream)
        model_store.publish("boosted", boosted_model)
        replay.topic.publish(second)
    return _read_run_predictions(replay.run, settings)


@returns(
    "station_id bigint, message_id bigint, datetime timestamp_ntz",
    "weather int, temp double, count double",
)
def stream_latest_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a table of each station's latest conditions and forecast from the stream."""
    settings = create_isolated_settings(spark, "stations")
    training.train_on_all(rental_history(spark, tables), settings)
    replay_feed(scoring.start_station_forecasts, tables, settings)
    return settings.table(scoring.STATION_FORECASTS).read()


@returns("station_id bigint, forecast_date date, n_slots bigint, forecast_total double")
def stream_daily_forecast_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the linear model's streaming forecasts per station and day, updating for late data."""
    settings = create_isolated_settings(spark, "totals")
    training.train_on_all(rental_history(spark, tables), settings, "linear")
    replay_feed(scoring.start_daily_totals, tables, settings)
    return settings.period_table(scoring.DAILY_TOTALS, "forecast_date").read()
