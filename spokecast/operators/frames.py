"""DataFrame utilities shared by the other operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokecast.schema import quoted


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with logical OR."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with logical AND."""
    return reduce(and_, conditions)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expression exactly once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, so a
    line would be reparsed for each check on its fields. It does not look inside generators, and
    this one-row generator stays within whole-stage code generation. Each call also gets its own
    generated method, which keeps long parsing logic below the JVM's JIT method size limit.
    """
    passthrough = [quoted(name) for name in df.columns if name not in columns]
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    output_cols = dict.fromkeys([*df.columns, *columns])
    return df.select(*passthrough, inline(array(values))).select(
        *map(quoted, output_cols)
    )


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Add an optimiser barrier so all uses of `df` in a plan share upstream scans and shuffles.

    Spark only reuses a shuffle for identical subplans, and predicate pushdown and column pruning
    would make them differ for each use. Nothing is cached or materialised.
    """
    return with_columns_evaluated_once(
        df, {name: col(quoted(name)) for name in df.columns}
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric `columns` into rows of `keep`, `column_name` and `value` (as a double)."""
    double_cols = [col(quoted(name)).cast("double").alias(name) for name in columns]
    return df.unpivot(list(keep), double_cols, "column_name", "value")


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Sequence[Column]],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column, with `keys`, `column_name` and `build_aggs(name)`.

    The columns are aggregated in wide format and only the result is unpivoted. This is several
    times cheaper than aggregating the output of `unpivot_columns`, especially for sketches, where
    Spark sorts the input.
    """
    summaries = [
        F.struct(lit(name).alias("column_name"), *build_aggs(name)) for name in columns
    ]
    aggregated = df.groupBy(*keys).agg(array(*summaries).alias("summaries"))
    return aggregated.select(*keys, inline("summaries"))


def partition_count(scan: DataFrame) -> int:
    """Return a file scan's partition count. Triggers execution if the plan contains a shuffle."""
    return scan.rdd.getNumPartitions()


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores, only if it has fewer partitions than cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if partition_count(scan) < cores else scan


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` within a `with` block. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metric rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
