"""Tests for streaming and batch parity across micro-batch boundaries, failures and restarts."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokecast.ml.regressors import with_forecast
from spokecast.operators.messages import (
    parse_messages,
    filter_rejected_messages,
    filter_valid_messages,
)
from spokecast.plans import live_scoring
from spokecast.plans.rehearsal import (
    BATCH_LIMIT_CONF_KEY,
    EMBEDDED_DATABASE_CONF_KEY,
    BacklogReplay,
    Replay,
)
from spokecast.schema import MESSAGES_SCHEMA, SLOT_KEYS
from spokecast.sources.tables import (
    REPLAY_BYTES_CONF_KEY,
    feed_messages,
    forecast_log,
    rental_history,
)
from spokecast.sources.upload_files import stream_raw_lines
from spokecast.storage.folders import Folder
from spokecast.streaming import intake, scoring
from spokecast.streaming.runner import StreamRun
from tests import awkward
from tests.helpers import (
    HEADER,
    assert_follows_demand,
    collect_column,
    fit_reference_linear_model,
    make_dataframe,
    make_csv_line,
    message,
    report,
    collect_rows,
    load_valid_feed,
    load_valid_history,
)

FORECAST_COLUMNS = ("message_id", "station_id", "datetime", "count")


@pytest.fixture(scope="module")
def history(medium_tables):
    return load_valid_history(medium_tables)


@pytest.fixture(scope="module")
def feed(medium_tables):
    return load_valid_feed(medium_tables)


@pytest.fixture(scope="module")
def result_of(run_ahead, medium_tables):
    queries = [
        live_scoring.predict_demand_stream,
        live_scoring.resume_demand_stream,
        live_scoring.stream_model_rollover,
        live_scoring.stream_latest_forecast,
        live_scoring.stream_daily_forecast_totals,
    ]
    return run_ahead(queries, medium_tables)


def with_conditions(result, feed):
    return result.merge(
        feed[["message_id", "datetime", "workingday", "hour"]].drop_duplicates()
    )


def score_messages_in_batch(messages_df, settings):
    model = settings.models().load().pipeline
    return with_forecast(model, filter_valid_messages(parse_messages(messages_df)))


@pytest.mark.parametrize("output", ["database", "folder"])
@pytest.mark.parametrize("drop_redeliveries", [False, True])
def test_stream_matches_batch_scoring_after_failure_and_restart(
    spark, serving, awkward_tables, output, drop_redeliveries
):
    settings = serving if output == "database" else replace(serving, database=None)
    replay = Replay(settings, limit=160)
    backlog_df = feed_messages(spark, awkward_tables)
    job = partial(scoring.start_scoring, drop_redeliveries=drop_redeliveries)
    replay.topic.publish(backlog_df)

    replay.fail_midway(job)
    assert set(
        collect_column(settings.predictions().read("message_id"), "batch_id")
    ) == {0, 1}
    assert not Folder(spark, replay.run.checkpoint).has("commits/1")

    expected = score_messages_in_batch(backlog_df, settings)
    expected = collect_rows(
        expected.distinct() if drop_redeliveries else expected, *FORECAST_COLUMNS
    )
    for _ in range(2):
        replay.drain(job)
        assert (
            collect_rows(settings.predictions().read("message_id"), *FORECAST_COLUMNS)
            == expected
        )
    quarantined_df = settings.quarantine(scoring.UNSCORED_MESSAGES).read()
    assert collect_rows(quarantined_df) == collect_rows(
        filter_rejected_messages(parse_messages(backlog_df))
    )


def test_every_valid_delivery_is_scored(result_of, history, feed):
    result = result_of(live_scoring.predict_demand_stream).toPandas()
    assert sorted(with_conditions(result, feed).message_id) == sorted(feed.message_id)
    assert_follows_demand(with_conditions(result, feed), history)


def test_resumed_stream_writes_one_forecast_per_message(result_of, history, feed):
    result = result_of(live_scoring.resume_demand_stream).toPandas()
    assert sorted(result.message_id) == sorted(set(feed.message_id))
    assert_follows_demand(with_conditions(result, feed), history)


def test_resumed_stream_processes_backlog_in_few_batches(spark, tmp_path, monkeypatch):
    streams = []
    original_start = scoring.start_scoring

    def start_scoring_spy(*args, **kwargs):
        streams.append(original_start(*args, **kwargs))
        return streams[-1]

    monkeypatch.setattr(scoring, "start_scoring", start_scoring_spy)
    timestamps = (datetime(2025, 1, 5) + timedelta(seconds=n) for n in range(45_000))
    backlog = [message(n % 44_000, received_at=ts) for n, ts in enumerate(timestamps)]
    rows_by_table = {"feed_messages": backlog, "rental_history": [report(1)]}
    session = spark.newSession()
    session.conf.set(EMBEDDED_DATABASE_CONF_KEY, "false")

    result_df = live_scoring.resume_demand_stream(
        session, awkward.write_tables(tmp_path, rows_by_table)
    )
    assert collect_column(result_df, "message_id") == list(range(44_000))
    assert [stream.exception() is not None for stream in streams] == [
        False,
        True,
        False,
        False,
    ]
    completed_batch_ids = [
        [b.batchId for b in stream.recentProgress if b.numInputRows]
        for stream in streams
    ]
    assert completed_batch_ids == [[0], [], [1, 2], []]


@pytest.mark.parametrize(
    ("setting", "limit", "sizes"),
    [(REPLAY_BYTES_CONF_KEY, "1", [3, 3]), (BATCH_LIMIT_CONF_KEY, "4", [4, 2])],
)
def test_backlog_replay_respects_batch_size_limits(
    spark, settings, setting, limit, sizes
):
    session = spark.newSession()
    session.conf.set(setting, limit)
    replay = BacklogReplay(replace(settings, spark=session))
    for _ in range(2):
        replay.topic.publish(
            make_dataframe(session, MESSAGES_SCHEMA, map(message, range(3))).coalesce(1)
        )
    stream = replay.start(intake.start_parsing)
    stream.awaitTermination()
    assert [batch.numInputRows for batch in stream.recentProgress] == sizes


def test_stream_switches_to_published_model_between_batches(result_of, history, feed):
    result = result_of(live_scoring.stream_model_rollover).toPandas()
    linear, boosted = (
        result[result.model_name == name] for name in ("linear", "boosted")
    )
    deduplicated_feed = feed.drop_duplicates("message_id").set_index("message_id")
    expected = fit_reference_linear_model(history)(deduplicated_feed)

    assert sorted(result.message_id) == sorted(feed.message_id)
    assert linear.batch_id.max() < boosted.batch_id.min()
    assert np.allclose(linear["count"], expected[linear.message_id], atol=1e-4)
    assert_follows_demand(with_conditions(boosted, feed), history, correlation=0.4)


def test_latest_forecast_uses_latest_message_per_station(result_of, feed):
    result = (
        result_of(live_scoring.stream_latest_forecast).sort("station_id").toPandas()
    )
    latest = (
        feed.sort_values(["datetime", "message_id"])
        .groupby("station_id")
        .last()
        .reset_index()
    )
    columns = ["station_id", "message_id", "datetime", "weather", "temp"]
    assert result[columns].values.tolist() == latest[columns].values.tolist()


def test_daily_totals_match_reference_linear_model(result_of, history, feed):
    slots = feed.sort_values("message_id").drop_duplicates(list(SLOT_KEYS), keep="last")
    by_day = fit_reference_linear_model(history)(slots).groupby(
        [slots.station_id, slots.datetime.dt.date]
    )
    result = result_of(live_scoring.stream_daily_forecast_totals).toPandas()
    totals = result.set_index(["station_id", "forecast_date"])

    assert (
        totals.index.is_unique and totals.n_slots.to_dict() == by_day.size().to_dict()
    )
    assert totals.forecast_total.to_dict() == pytest.approx(
        by_day.sum().to_dict(), abs=1e-3
    )


def count_output_rows(settings):
    files = (
        file
        for file in Path(settings.home).rglob("*.parquet")
        if "topic" not in file.parts
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize(
    ("job", "body", "written", "rows_per_message"),
    [
        (scoring.start_daily_totals, make_csv_line(), scoring.DAILY_TOTALS, 2),
        (
            scoring.start_station_forecasts,
            make_csv_line(),
            scoring.STATION_FORECASTS,
            1,
        ),
        (intake.start_sorting, "garbled", f"quarantine/{intake.REJECTED_MESSAGES}", 1),
    ],
)
def test_small_batches_do_not_rewrite_existing_rows(
    spark, serving, job, body, written, rows_per_message
):
    replay = Replay(serving, limit=4)
    messages = [message(n, body, n) for n in range(24)]
    replay.topic.publish(make_dataframe(spark, MESSAGES_SCHEMA, messages))
    replay.drain(job)
    assert collect_column(serving.table(written).read(), "station_id") == list(
        range(24)
    )
    assert count_output_rows(serving) == 24 * rows_per_message


def test_file_exceeding_batch_limit_fails_stream(spark, settings):
    messages_df = make_dataframe(spark, MESSAGES_SCHEMA, map(message, range(11)))
    messages_df.coalesce(1).write.parquet(settings.path("topic"))
    with pytest.raises(StreamingQueryException, match="has more than 2 rows"):
        Replay(settings, limit=10).drain(intake.start_landing)


def test_subsequent_runs_load_only_new_files(spark, settings, tmp_path):
    input_dir = tmp_path / "inbox"
    run = StreamRun(settings.path("checkpoint"), drain=True)
    input_dir.mkdir()
    for humidity in (1, 2, None):
        if humidity:
            (input_dir / f"{humidity}.csv").write_text(
                f"{HEADER}\n{make_csv_line(humidity=humidity)}\nshort\n"
            )
        lines_df = stream_raw_lines(spark, str(input_dir))
        intake.start_loading_files(lines_df, settings, run).awaitTermination()

    assert collect_column(settings.table(intake.SCORING_FILES).read(), "humidity") == [
        1,
        2,
    ]
    assert (
        collect_column(settings.quarantine(intake.SCORING_FILES).read(), "line_text")
        == ["short"] * 2
    )
