"""Streaming ingestion: landing, parsing, encoding and validating messages and files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import localtimestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spokecast.jobs.uploads import classified_uploads
from spokecast.ml.features import with_feature_array
from spokecast.operators.messages import (
    decode_messages,
    parse_messages,
    filter_rejected_messages,
    filter_valid_messages,
    filter_well_formed_records,
    clear_valid_message_bodies,
)
from spokecast.operators.records import with_parsed_datetime
from spokecast.operators.uploads import (
    SCORING_FOLDER,
    select_loadable_records,
    select_rejected_lines,
)
from spokecast.schema import LABEL, UNLABELLED_RECORD_SCHEMA, to_ddl
from spokecast.settings import Settings
from spokecast.streaming.runner import StreamRun

LANDING = "landing"
RECORDS = "feed_records"
FEATURES = "feed_features"
VALID_MESSAGES = "sound_messages"
REJECTED_MESSAGES = "feed"
SCORING_FILES = "scoring_files"

SCORING_FILE_SCHEMA = {
    "file_id": "bigint",
    "line_no": "bigint",
    **UNLABELLED_RECORD_SCHEMA,
    "datetime": "timestamp_ntz",
}


def start_landing(
    messages: DataFrame, settings: Settings, run: StreamRun
) -> StreamingQuery:
    """Land every delivery with its raw bytes, text and ingestion time, partitioned by date."""
    landing_df = decode_messages(messages).withColumn("taken_at", localtimestamp())
    return run.into_folder(landing_df, settings.path(LANDING), ["received_date"])


def start_parsing(
    messages: DataFrame, settings: Settings, run: StreamRun
) -> StreamingQuery:
    """Append a typed record for every message with nine fields and eight well-formed numbers."""
    return run.into_folder(
        filter_well_formed_records(parse_messages(messages)), settings.path(RECORDS)
    )


def start_encoding(
    messages: DataFrame, settings: Settings, run: StreamRun
) -> StreamingQuery:
    """Append a feature vector for every valid message, using the same layout as in training."""
    encoded_df = with_feature_array(filter_valid_messages(parse_messages(messages)))
    features_df = encoded_df.select("message_id", "datetime", "features")
    return run.into_folder(features_df, settings.path(FEATURES))


def start_sorting(
    messages: DataFrame, settings: Settings, run: StreamRun
) -> StreamingQuery:
    """Append valid messages and quarantine each invalid one once, with its raw bytes and reason.

    Redeliveries are deduplicated against quarantine appends with overlapping message ID ranges.
    This needs no rewrites and avoids streaming deduplication state that no watermark could expire.
    """
    parsed_df = parse_messages(messages)
    run_id = run.run_id(settings.spark)
    valid_table = settings.table(VALID_MESSAGES)
    columns = dict(filter_rejected_messages(parsed_df).dtypes)
    quarantine = settings.keyed_quarantine(REJECTED_MESSAGES, columns, ["message_id"])

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_table.append_batch(filter_valid_messages(batch_df), run_id, batch_id)
        quarantine.insert_missing(filter_rejected_messages(batch_df).distinct())

    return run.each_batch(clear_valid_message_bodies(parsed_df), route_batch)


def start_loading_files(
    raw_lines: DataFrame, settings: Settings, run: StreamRun
) -> StreamingQuery:
    """Append the rows of each incoming scoring file to a typed table exactly once.

    Malformed lines and files missing a required column are quarantined with their raw text.
    """
    run_id = run.run_id(settings.spark)
    table = settings.table(SCORING_FILES)
    quarantine = settings.quarantine(SCORING_FILES)
    table.create_if_absent(StructType.fromDDL(to_ddl(SCORING_FILE_SCHEMA)))

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with classified_uploads(batch_df, SCORING_FOLDER) as lines:
            table.append_batch(
                with_parsed_datetime(select_loadable_records(lines).drop(LABEL)),
                run_id,
                batch_id,
            )
            quarantine.append_batch(select_rejected_lines(lines), run_id, batch_id)

    return run.each_batch(raw_lines, load_batch)
