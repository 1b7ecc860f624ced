"""Running a job on stored tables, away from its real inputs and outputs."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokecast.settings import Settings
from spokecast.sources.csv_files import read_csv, write_csv
from spokecast.sources.tables import get_replay_batch_bytes, read_table_as_stream
from spokecast.sources.topics import (
    BATCH_LIMIT,
    WAIT_LIMIT_MS,
    BacklogTopic,
    FolderTopic,
)
from spokecast.storage.database import Database
from spokecast.storage.folders import Folder
from spokecast.storage.workspace import generate_workspace_path
from spokecast.streaming.runner import StreamRun, wait_until_caught_up

EMBEDDED_DATABASE_CONF_KEY = "spark.spokecast.embeddedDatabase"
BATCH_LIMIT_CONF_KEY = "spark.spokecast.batchLimit"
FILES_PER_BATCH = 4
ROWS_PER_CSV_FILE = 50_000

StreamJob = Callable[[DataFrame, Settings, StreamRun], StreamingQuery]


def create_isolated_settings(spark: SparkSession, label: str) -> Settings:
    """Settings whose locations are all new.

    If the environment names a database, forecasts go to a new table there. Failing that, a session
    in one JVM gets an embedded database, unless `spark.spokecast.embeddedDatabase` is false.
    Executors of a cluster could not open it, so there the relational tables are Parquet.
    """
    # A replayed increment spans months, where a live one spans hours.
    settings = Settings(spark, generate_workspace_path(spark, label), period="month")
    if shared := Database.from_environment():
        return replace(
            settings,
            database=shared,
            predictions_name=generate_table_name("predictions"),
        )
    one_jvm = spark.sparkContext.master.partition("[")[0] == "local"
    embeds = one_jvm and spark.conf.get(EMBEDDED_DATABASE_CONF_KEY, "true") == "true"
    if embeds and (local_home := Folder(spark, settings.home).local_path()):
        return replace(
            settings, database=Database.embedded(spark, f"{local_home}/database")
        )
    return settings


def generate_table_name(label: str) -> str:
    """A name that no other table in a shared database has."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def export_csv(rows: DataFrame) -> str:
    """Write `rows` to a new folder of CSV files, and return its path."""
    path = generate_workspace_path(rows.sparkSession, "csv")
    write_csv(rows, path, ROWS_PER_CSV_FILE)
    return path


def round_trip_csv(
    rows: DataFrame, types: Mapping[str, str], with_faults: bool = True
) -> DataFrame:
    """The same rows, exported to CSV files and read back the way batch jobs read input."""
    path = export_csv(rows)
    return read_csv(
        rows.sparkSession, path, types, multiline=True, with_faults=with_faults
    )


def sort_by_arrival(messages: DataFrame) -> DataFrame:
    """Stored messages as a topic holds them: within each partition, in the order they came.

    A table may mix many days, and then every small batch would write a file for each of them.
    """
    return messages.sortWithinPartitions("received_at")


class PlannedFailure(Exception):
    """Stops a stream in a recovery drill."""


def replay_feed(job: StreamJob, tables: str, settings: Settings) -> StreamRun:
    """Run `job` over the stored feed, without copying it, until it has taken all of it."""
    run = StreamRun(settings.checkpoint("replay"), drain=True)
    job(
        read_table_as_stream(settings.spark, tables, "feed_messages"), settings, run
    ).awaitTermination()
    return run


def batch_limit(spark: SparkSession) -> int:
    """The most messages that a batch of a `Replay` takes, unless it is told otherwise."""
    return int(spark.conf.get(BATCH_LIMIT_CONF_KEY, str(BATCH_LIMIT)))


class Replay:
    """A folder topic with one consumer, for drills in which rows arrive while a job runs or rests.

    All runs of one replay belong to one consumer `group`, whose progress is kept in a checkpoint,
    so each continues where the one before it stopped. No batch has more than `limit` messages.
    """

    def __init__(
        self, settings: Settings, limit: int | None = None, group: str = "replay"
    ):
        limit = limit or batch_limit(settings.spark)
        self.settings = settings
        self.topic = FolderTopic(
            settings.path("topic"), limit, max(limit // FILES_PER_BATCH, 1)
        )
        self.run = StreamRun(settings.checkpoint(group), drain=True)

    def start(self, job: StreamJob, **pace: object) -> StreamingQuery:
        """Start `job` on the topic; `pace` overrides fields of the `StreamRun`."""
        stream = self.topic.subscribe(self.settings.spark)
        return job(stream, self.settings, replace(self.run, **pace))

    def drain(self, job: StreamJob) -> None:
        """Run `job` until it has taken everything published so far."""
        self.start(job).awaitTermination()

    @contextmanager
    def live(self, job: StreamJob) -> Iterator[StreamingQuery]:
        """Keep `job` polling the topic during a block, and stop it once it has caught up."""
        stream = self.start(job, drain=False, interval_seconds=WAIT_LIMIT_MS / 1000)
        try:
            yield stream
            wait_until_caught_up(stream)
        finally:
            stream.stop()

    def fail_midway(self, job: StreamJob) -> None:
        """Run `job`, and fail it after its second batch is written but before that is recorded."""

        def fail(batch_id: int) -> None:
            if batch_id > 0:
                raise PlannedFailure

        try:
            self.start(job, after_batch=fail).awaitTermination()
        except StreamingQueryException as failure:
            if PlannedFailure.__name__ not in str(failure):
                raise


class BacklogReplay(Replay):
    """A `Replay` whose batches are bounded in bytes, like those of `replay_feed`.

    Where `spark.spokecast.batchLimit` is set, that number of messages bounds them instead.
    """

    def __init__(self, settings: Settings):
        super().__init__(settings)
        if not settings.spark.conf.get(BATCH_LIMIT_CONF_KEY, None):
            self.topic = BacklogTopic(
                self.topic.path, get_replay_batch_bytes(settings.spark)
            )
