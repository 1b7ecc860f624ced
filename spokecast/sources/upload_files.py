"""Read folders of uploaded CSV files as numbered lines.

Every file under the folder is an upload, and its `file_id` defaults to a hash of its path. Two
optional path segments override this: `file_id=<n>/` sets the ID, and `first_line=<n>/` marks the
file as a chunk of a larger upload, starting at line `n`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    floor,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    repeat,
    struct,
    when,
    xxhash64,
)

from spokecast.operators.uploads import parse_headers

READ_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
LINE_END = "\r\n"
LINES_PER_CHUNK = 100_000

# A file split is the byte range of a file read by a single task.
FILE_SPLIT_KEYS = ["file_path", "file_block_start"]

# A run is a group of up to RUN_LINES consecutive lines within a file split.
LINE_RUN_KEYS = [*FILE_SPLIT_KEYS, "run_no"]
RUN_LINES = 100_000


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files under `path`, with their file split metadata."""
    return _with_split_metadata(spark.read.text(path, **READ_OPTIONS))


def stream_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines with their file split metadata. All chunks of an upload must arrive together."""
    return _with_split_metadata(spark.readStream.text(path, **READ_OPTIONS))


def _with_split_metadata(df: DataFrame) -> DataFrame:
    line = col("value")
    trimmed = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return df.select(
        *(f"_metadata.{name}" for name in FILE_SPLIT_KEYS), trimmed.alias("line_text")
    )


def with_positions(raw_lines: DataFrame) -> DataFrame:
    """Add `position`, which increments within a split and is stable across passes over one scan."""
    return raw_lines.withColumn("position", monotonically_increasing_id())


def number_lines(lines_with_positions: DataFrame, folder: str) -> DataFrame:
    """Add `file_id`, `line_no` and the `parse_headers` columns to the upload lines from `folder`.

    A line number is the line's offset in its run plus the lengths of all preceding runs. Windows
    operate on one row per run and the join key is the run, so no task has to hold a whole file.
    """
    lines = lines_with_positions.withColumn("run_no", expr(f"position div {RUN_LINES}"))
    runs = (
        lines.groupBy(*LINE_RUN_KEYS)
        .agg(
            count("*").alias("n_lines"),
            F.min(struct("position", "line_text")).alias("top"),
        )
        .withColumn(
            "file_id",
            coalesce(_extract_partition_value("file_id"), xxhash64("file_path")),
        )
        .withColumn(
            "first_line", coalesce(_extract_partition_value("first_line"), lit(1))
        )
    )
    upload_window = Window.partitionBy("file_id").orderBy(
        "first_line", "file_block_start", "run_no"
    )
    chunk_window = Window.partitionBy("file_id", "first_line").orderBy(
        "file_block_start", "run_no"
    )
    run_start_line = (
        col("first_line") + F.sum("n_lines").over(chunk_window) - col("n_lines")
    )
    runs = runs.select(
        *LINE_RUN_KEYS,
        "file_id",
        lit(folder).alias("folder"),
        first("first_line").over(upload_window).alias("header_no"),
        first("top.line_text").over(upload_window).alias("header_text"),
        (run_start_line - col("top.position")).alias("shift"),
    )
    # Spark packs the largest files into one read task; the shuffle redistributes their runs.
    return (
        lines.join(parse_headers(runs).hint("shuffle_hash"), LINE_RUN_KEYS)
        .withColumn("line_no", col("position") + col("shift"))
        .drop(*LINE_RUN_KEYS, "position", "shift")
    )


def _extract_partition_value(key: str) -> Column:
    return regexp_substr("file_path", lit(rf"(?<=/{key}=)-?\d+(?=/)")).try_cast(
        "bigint"
    )


def restore_files(
    lines: DataFrame, path: str, piece_lines: int = LINES_PER_CHUNK
) -> None:
    """Write `lines` back to CSV files under `path`, preserving file IDs and line numbers.

    Large uploads are written in chunks by multiple tasks. Gaps in the line numbers are padded with
    blank lines, which all jobs skip.
    """
    line_no = col("line_no")
    chunk_window = Window.partitionBy("file_id", floor(line_no / piece_lines)).orderBy(
        line_no
    )
    gap_size = coalesce(line_no - lag(line_no).over(chunk_window) - 1, lit(0)).cast(
        "int"
    )
    chunks = lines.select(
        "file_id",
        line_no,
        first(line_no).over(chunk_window).alias("first_line"),
        concat(repeat(lit(LINE_END), gap_size), "line_text").alias("value"),
    )
    (
        chunks.sortWithinPartitions("file_id", "first_line", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_id", "first_line")
        .options(lineSep=LINE_END, maxRecordsPerFile=0)
        .text(path)
    )
