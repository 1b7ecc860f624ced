"""Data preparation jobs that clean, split and encode the raw history."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from spokecast.concurrency import run_concurrently
from spokecast.ml.features import with_feature_array
from spokecast.operators.frames import create_small_dataframe
from spokecast.operators.records import (
    unusable_records,
    usable_records,
    with_calendar_parts,
)
from spokecast.operators.splits import SplitFunction
from spokecast.schema import (
    HISTORY_SCHEMA,
    LABEL,
    CORRUPT_LINE_COLUMNS,
    require_columns,
)
from spokecast.settings import Settings

log = logging.getLogger(__name__)

MONTH_PARTITION_COLUMNS = ("year", "month")
ROW_COUNTS_SCHEMA = "n_read bigint, n_repeated bigint, n_kept bigint, n_rejected bigint"


def clean(history: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate reports, write valid ones partitioned by month, and quarantine the rest.

    Corrections have their own IDs, so they are retained. The `cleaning` report reconciles input
    and output row counts. Returns the clean table.
    """
    require_columns(history, HISTORY_SCHEMA)
    history = history.select(
        *HISTORY_SCHEMA,
        *(name for name in CORRUPT_LINE_COLUMNS if name in history.columns)
    )
    valid_df = usable_records(history.drop("loaded_at")).distinct()
    rebalanced_df = with_calendar_parts(valid_df).hint(
        "rebalance", *MONTH_PARTITION_COLUMNS
    )
    writes = [
        partial(
            settings.table("clean_history").replace,
            rebalanced_df,
            MONTH_PARTITION_COLUMNS,
        ),
        partial(
            settings.quarantine("cleaning").replace,
            unusable_records(history).distinct(),
        ),
    ]
    clean_df, rejected_df = run_concurrently(settings.spark, writes)

    count_actions = (df.count for df in (history, clean_df, rejected_df))
    n_read, n_kept, n_rejected = run_concurrently(settings.spark, count_actions)
    row_counts = (n_read, n_read - n_kept - n_rejected, n_kept, n_rejected)
    settings.report("cleaning").replace(
        create_small_dataframe(settings.spark, [row_counts], ROW_COUNTS_SCHEMA)
    )
    log.info("read %d rows: %d repeated, %d kept, %d rejected", *row_counts)
    return clean_df


def write_train_test_split(
    history: DataFrame, settings: Settings, split_fn: SplitFunction
) -> DataFrame:
    """Write all rows to training and test partitions in a single pass, without a shuffle."""
    split_df = split_fn(history, settings.train_share, settings.seed)
    return settings.table("sides").replace(split_df, ["side"])


def write_features(history: DataFrame, settings: Settings) -> DataFrame:
    """Write the feature vector and label for every valid row, and quarantine invalid rows."""
    features_df = with_feature_array(usable_records(history))
    labelled_df = features_df.select("record_id", "datetime", "features", LABEL)
    writes = [
        partial(settings.table("features").replace, labelled_df),
        partial(settings.quarantine("features").replace, unusable_records(history)),
    ]
    return run_concurrently(settings.spark, writes)[0]
