"""Profile the columns of any DataFrame before modelling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    sort_array,
    stddev_samp,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from spokecast.functions.numbers import finite_or_null, is_finite
from spokecast.operators.frames import (
    unpivot_columns,
    create_small_dataframe,
    summarise_columns,
)
from spokecast.schema import quoted

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
MAX_ONE_HOT_LEVELS = 20


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the position, name, type and nullability of every column."""
    rows = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    schema = "column_no int, column_name string, data_type string, nullable boolean"
    return create_small_dataframe(df.sparkSession, rows, schema)


def estimate_distinct_count(value: Column) -> Column:
    """Estimate the distinct non-null count: exact up to hundreds of values, then within about 2%.

    Uses a HyperLogLog sketch that grows with cardinality. `approx_count_distinct` at the same
    precision would need 410 aggregation buffer columns for every group.
    """
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)))
    return hll_sketch_estimate(sketch)


def describe_columns(
    df: DataFrame, **extra_aggregates: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with its type, null count, summary statistics and distinct count.

    Runs in a single pass. NaN counts as a value, but statistics cover finite numbers only. String
    columns get neither statistics nor a distinct count. `extra_aggregates` maps output column
    names to additional aggregations over the finite values.
    """

    def build_aggregates(name: str) -> list[Column]:
        value = col(quoted(name))
        data_type = df.schema[name].dataType
        numeric_value = (
            value if isinstance(data_type, NumericType) else lit(None)
        ).cast("double")
        finite_value = finite_or_null(numeric_value)
        distinct_count = (
            lit(None)
            if isinstance(data_type, StringType)
            else estimate_distinct_count(value)
        )
        return [
            lit(data_type.simpleString()).alias("data_type"),
            count(value).alias("n_values"),
            (count("*") - count(value)).alias("n_nulls"),
            (count(numeric_value) - count(finite_value)).alias("n_nonfinite"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("stddev_value"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            distinct_count.cast("bigint").alias("approx_distinct"),
            *(
                aggregate(finite_value).alias(alias)
                for alias, aggregate in extra_aggregates.items()
            ),
        ]

    return summarise_columns(df, df.columns, build_aggregates)


def describe_groups(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile numeric columns per group: finite and missing counts, range, distinct count, median.

    The distinct count and median are estimated with mergeable sketches, so groups can be any size.
    """

    def build_aggregates(name: str) -> list[Column]:
        value = col(name)
        return [
            count(value).alias("n_finite"),
            (count("*") - count(value)).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            estimate_distinct_count(value).alias("approx_distinct"),
            percentile_approx(value, 0.5, QUANTILE_ACCURACY).alias("approx_median"),
        ]

    finite_exprs = {name: finite_or_null(col(name)).cast("double") for name in columns}
    return summarise_columns(
        df.withColumns(finite_exprs), columns, build_aggregates, keys
    )


def suggest_encodings(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_ONE_HOT_LEVELS
) -> DataFrame:
    """Classify numeric columns as constant, binary, one_hot or numeric by distinct finite values.

    `levels` lists those values unless there are more than `max_levels`. Cardinality is checked
    first, so the values of a continuous column are never collected into a single array.
    """
    levels = unpivot_columns(df, columns).filter(is_finite(col("value"))).distinct()
    level_counts = levels.groupBy("column_name").agg(count("*").alias("n_levels"))
    # Each broadcast DataFrame has at most one row per column.
    level_lists = (
        levels.join(
            broadcast(level_counts.filter(col("n_levels") <= max_levels)), "column_name"
        )
        .groupBy("column_name")
        .agg(sort_array(collect_list("value")).alias("levels"))
    )
    column_names_df = create_small_dataframe(
        df.sparkSession, zip(columns), "column_name string"
    )
    n_levels = coalesce("n_levels", lit(0))
    return (
        column_names_df.join(broadcast(level_counts), "column_name", "left")
        .join(broadcast(level_lists), "column_name", "left")
        .select(
            "column_name",
            n_levels.alias("n_levels"),
            when(n_levels <= 1, "constant")
            .when(n_levels == 2, "binary")
            .when(n_levels <= max_levels, "one_hot")
            .otherwise("numeric")
            .alias("treatment"),
            when(n_levels <= max_levels, coalesce("levels", array())).alias("levels"),
        )
    )
