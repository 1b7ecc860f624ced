"""Split rows into train and test sets, folds and incremental batches."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    percentile_approx,
    rand,
    substring,
    when,
)

SEED = 123
TRAIN_FRACTION = 0.7
NUM_BUCKETS = 10
TRAIN, TEST = "train", "test"

# Adds the train/test `side` column to a file scan, given the training fraction and seed.
SplitFunction = Callable[[DataFrame, float, int], DataFrame]


def with_random_side(
    df: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Randomly assign each row to train or test in `side`; duplicates may land in different sets.

    The assignment depends on a row's position in its partition. Apply this to rows read from
    files, before any shuffle, so that a retried task sees the same order and produces the same
    split. Unlike `randomSplit`, it needs no sort and produces both sets in one pass.
    """
    return df.withColumn("side", when(rand(seed) < train_share, TRAIN).otherwise(TEST))


def stable_bucket(key: Column, n_buckets: int, seed: int = SEED) -> Column:
    """Hash `key` to a deterministic bucket in [0, `n_buckets`) that any engine can reproduce.

    The bucket is the first eight hex digits of the MD5 of "<seed>:<key>", modulo `n_buckets`.
    """
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )


def with_stable_side(
    df: DataFrame,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: str = "record_id",
) -> DataFrame:
    """Add `bucket_no` and `side` by hashing `key`, so the split stays stable as the data grows.

    `train_share` is rounded to the nearest tenth.
    """
    bucketed = df.withColumn("bucket_no", stable_bucket(col(key), NUM_BUCKETS, seed))
    is_train = col("bucket_no") < round(train_share * NUM_BUCKETS)
    return bucketed.withColumn("side", when(is_train, TRAIN).otherwise(TEST))


def compute_range_boundaries(df: DataFrame, column: str, n_splits: int) -> list[Column]:
    """Return `n_splits` - 1 ascending literals that divide `column` into similarly sized ranges."""
    data_type = df.schema[column].dataType
    probabilities = [i / n_splits for i in range(1, n_splits)]
    quantiles = percentile_approx(column, probabilities, accuracy=100).cast(
        "array<string>"
    )
    values = df.agg(quantiles).first()[0] or [None] * len(probabilities)
    return [lit(value).cast(data_type) for value in values]


def split_by_range(df: DataFrame, column: str, n_splits: int) -> list[DataFrame]:
    """Split all rows into `n_splits` consecutive ranges of `column`, which must not be null."""
    value = col(column)
    boundaries = compute_range_boundaries(df, column, n_splits)
    inner_predicates = [
        (value > low) & (value <= high) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(predicate)
        for predicate in (
            value <= boundaries[0],
            *inner_predicates,
            value > boundaries[-1],
        )
    ]
