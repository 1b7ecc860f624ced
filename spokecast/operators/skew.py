"""Join skewed data to lookup tables using key salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spokecast.operators.frames import with_shuffle_reuse

ROWS_PER_SALT = 10_000
MAX_SALTS = 50_000
MAX_SALTED_KEYS = 100_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    counted_in: str | None = None,
) -> DataFrame:
    """Perform `df.join(lookup, keys, how)`, salting hot keys in `df` to spread them across tasks.

    Adaptive query execution does not split a skewed join whose other side comes directly from an
    aggregation, as these lookups do. Instead, each key gets one salt per `rows_per_salt` rows, rows
    are assigned a salt by hashing `spread_by`, and only the lookup rows of hot keys are replicated.
    The broadcast hot key list is limited to the `MAX_SALTED_KEYS` largest; any hot key beyond that
    limit is joined unsalted and holds less than 1 / `MAX_SALTED_KEYS` of the rows.

    Counting rows per key takes an extra pass over `df`. To skip it, set `counted_in` to a lookup
    column holding those counts. The lookup must then have exactly one row for each key in `df`.

    `how` must be an inner, left, left semi or left anti join. Salting does not affect the result.
    """
    keys = list(keys)
    if counted_in:
        lookup_with_counts = with_shuffle_reuse(lookup)
        key_counts = lookup_with_counts.select(*keys, col(counted_in).alias("_n"))
        lookup = lookup_with_counts.drop(counted_in)
    else:
        key_counts = df.groupBy(*keys).agg(count("*").alias("_n"))
    hot_keys = broadcast(
        key_counts.select(*keys, ceil(col("_n") / rows_per_salt).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = least(coalesce("_salts", lit(1)), lit(MAX_SALTS))
    salted_df = df.join(hot_keys, keys, "left").select(
        *df.columns, pmod(xxhash64(*spread_by), n_salts).alias("_salt")
    )
    salted_lookup = lookup.join(hot_keys, keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
