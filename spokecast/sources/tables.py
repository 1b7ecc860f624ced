"""Readers for the input tables, each stored as `<name>.parquet` in a shared folder."""

from pyspark.sql import DataFrame, SparkSession

REPLAY_BYTES_CONF_KEY = "spark.spokecast.replayBytesPerBatch"
DEFAULT_REPLAY_BATCH_BYTES = 256 << 20


def get_replay_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of input bytes per replay micro-batch."""
    return int(spark.conf.get(REPLAY_BYTES_CONF_KEY, str(DEFAULT_REPLAY_BATCH_BYTES)))


def read_table_as_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table as a stream without copying it.

    Each batch reads whole files up to `spark.spokecast.replayBytesPerBatch`, and at least one file.
    """
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    max_bytes = get_replay_batch_bytes(spark)
    # The streaming file source needs a glob pattern to accept a single file as well as a folder.
    pattern = f"{folder}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(pattern)
    )


def rental_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training data: hourly station reports, including duplicates and corrections."""
    return spark.read.parquet(f"{folder}/rental_history.parquet")


def forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the batch scoring input: expected conditions per station and hour."""
    return spark.read.parquet(f"{folder}/forecast_requests.parquet")


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stream scoring input: raw messages captured from the topic."""
    return spark.read.parquet(f"{folder}/feed_messages.parquet")


def upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the contents of uploaded CSV files, one row per line."""
    return spark.read.parquet(f"{folder}/upload_lines.parquet")


def forecast_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read all forecasts appended by previous runs, including retried batches."""
    return spark.read.parquet(f"{folder}/forecast_log.parquet")


def outlook_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the week-ahead forecasts, which are reissued daily for each upcoming slot."""
    return spark.read.parquet(f"{folder}/outlook_log.parquet")
