"""Start streaming queries with a configured checkpoint, trigger and sink."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokecast.jobs.scoring import new_run_id
from spokecast.operators.frames import cached
from spokecast.session import with_session_conf
from spokecast.storage.folders import Folder

log = logging.getLogger(__name__)

TRIGGER_INTERVAL_SECONDS = 2.0
SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"

# Takes a micro-batch and its ID. After a failure it is retried with the same arguments.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRun:
    """Run settings for a streaming query. Restarting with the same `checkpoint` resumes the query.

    With `drain`, it processes the available data and stops; otherwise it triggers every
    `interval_seconds`. `after_batch` is called with the ID of each processed batch before Spark
    commits that batch.
    """

    checkpoint: str
    interval_seconds: float = TRIGGER_INTERVAL_SECONDS
    drain: bool = False
    after_batch: Callable[[int], None] | None = None

    def run_id(self, spark: SparkSession) -> int:
        """Get or create the run ID stored in the checkpoint. Batch IDs are only unique per run."""
        folder = Folder(spark, self.checkpoint)
        if not folder.has("run_id"):
            folder.create_text("run_id", str(new_run_id()))
        return int(folder.read_text("run_id"))

    def into_folder(
        self, stream_df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append every row exactly once to a Parquet folder."""
        return self._writer(stream_df).start(
            path, "parquet", partitionBy=list(partition_by)
        )

    def each_batch(self, stream_df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call `handler` for each non-empty micro-batch, cached so it can be read repeatedly."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # `count` populates the cache in parallel; `isEmpty` would cache one partition first.
                if n_rows := batch_df.count():
                    log.info("batch %d has %d rows", batch_id, n_rows)
                    self._handle(handler, batch_df, batch_id)

        return self._writer(stream_df).foreachBatch(process_batch).start()

    def each_update(
        self, aggregated_df: DataFrame, handler: BatchHandler, state_partitions: int
    ) -> StreamingQuery:
        """Call `handler` with the streaming aggregation groups updated by each micro-batch.

        `handler` should read the batch only once, as each action recomputes and commits the state.
        Every state partition writes a file per batch, so low-cardinality aggregations should set
        a small `state_partitions` rather than use the session's shuffle partition count.
        """
        configured_df = with_session_conf(
            aggregated_df, {SHUFFLE_PARTITIONS_CONF_KEY: str(state_partitions)}
        )
        writer = self._writer(configured_df).foreachBatch(
            partial(self._handle, handler)
        )
        return writer.start(outputMode="update")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
        )

    def _handle(
        self, handler: BatchHandler, batch_df: DataFrame, batch_id: int
    ) -> None:
        handler(batch_df, batch_id)
        if self.after_batch:
            self.after_batch(batch_id)


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data published before this call."""
    # The first call can return early if the source was polled before the last rows arrived.
    query.processAllAvailable()
    query.processAllAvailable()
