"""Correlations and exact least-squares fits, for the whole table or any number of groups.

Each task pre-aggregates its rows into one small matrix per group. Only those matrices are shuffled
and merged, so skewed groups are not a problem. The aggregation is a numpy matrix product: the SQL
equivalent needs an aggregate for each of 171 cells and costs four times as much.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import combinations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from spokecast.functions.datetimes import calendar_parts
from spokecast.ml import moments
from spokecast.ml.features import linear_terms
from spokecast.ml.moments import SUMMARY_SCHEMA, Moments, read_summaries
from spokecast.ml.regressors import NoTrainingRows
from spokecast.operators.frames import create_small_dataframe
from spokecast.schema import CODED_COLUMNS, LABEL, NUMERIC_COLUMNS
from spokecast.storage.workspace import materialise

MIN_CITY_ROWS = 50
ROUNDING_TOLERANCE = 1e-6

# Serialise the module with the task closure, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(moments)


def summarise_groups(
    records: DataFrame, variables: Mapping[str, Column], group_key: Column
) -> DataFrame:
    """Compute the moments of `variables` per integer `group_key`, as `SUMMARY_SCHEMA` rows."""
    double_cols = [expr.cast("double").alias(name) for name, expr in variables.items()]
    keyed_df = records.select(group_key.cast("bigint").alias("group"), *double_cols)
    sorted_df = keyed_df.sortWithinPartitions("group")
    return _merge_across_partitions(
        sorted_df.mapInPandas(moments.summarise_rows, SUMMARY_SCHEMA)
    )


def _merge_within_partitions(summaries: DataFrame) -> DataFrame:
    sorted_df = summaries.sortWithinPartitions("group")
    return sorted_df.mapInPandas(moments.merge_summaries, SUMMARY_SCHEMA)


def _merge_across_partitions(summaries: DataFrame) -> DataFrame:
    return _merge_within_partitions(summaries.repartition("group"))


def _collect_single_group(summaries: DataFrame) -> Moments | None:
    rows = summaries.drop("group").collect()
    return Moments(*rows[0]) if rows else None


def compute_correlations(records: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of numeric inputs and label; null for constants."""
    variables = {
        name: col(name) for name in NUMERIC_COLUMNS if name not in CODED_COLUMNS
    }
    variables = dict(sorted({**variables, **calendar_parts(col("datetime"))}.items()))
    summary = _collect_single_group(summarise_groups(records, variables, lit(0)))
    rows = [
        (
            (a, b, summary.n_rows, summary.correlation(i, j))
            if summary
            else (a, b, 0, None)
        )
        for (i, a), (j, b) in combinations(enumerate(variables), 2)
    ]
    schema = "column_a string, column_b string, n_rows bigint, correlation double"
    return create_small_dataframe(records.sparkSession, rows, schema)


def _regression_variables() -> dict[str, Column]:
    return {**linear_terms(), LABEL: col(LABEL)}


def _solve_coefficients(summary: Moments | None) -> dict[str, float]:
    if summary is None:
        raise NoTrainingRows("no usable rows to fit the linear model on")
    return dict(
        zip(["intercept", *linear_terms()], summary.solve().tolist(), strict=True)
    )


def fit_coefficients(records: DataFrame) -> dict[str, float]:
    """Fit the intercept and coefficients on usable `records`; constant terms get 0."""
    return _solve_coefficients(
        _collect_single_group(
            summarise_groups(records, _regression_variables(), lit(0))
        )
    )


def fit_by_city(records: DataFrame, min_rows: int = MIN_CITY_ROWS) -> DataFrame:
    """Fit a linear model per city with enough usable rows and compare it with the global model.

    Errors are computed on each city's rows. `coefficients` maps each term to the city's value.
    One pass is enough, because the per-city moments merge into those of the whole table.
    """
    summaries = materialise(
        summarise_groups(records, _regression_variables(), col("city_id"))
    )
    pooled = _merge_within_partitions(
        summaries.withColumn("group", lit(0).cast("bigint"))
    )
    global_coefs = _solve_coefficients(
        _collect_single_group(_merge_across_partitions(pooled))
    )

    def fit_city(city_id: int, summary: Moments) -> tuple:
        city_coefs = summary.solve()
        reference_rmses = (
            summary.rmse(list(global_coefs.values())),
            summary.rmse_of_mean(),
        )
        rmse = summary.rmse(city_coefs)
        rmse_bound = min(reference_rmses)
        # The least-squares fit cannot be worse than either reference model, except by rounding.
        if rmse - rmse_bound > ROUNDING_TOLERANCE * (1 + summary.rmse_of_mean()):
            raise ArithmeticError(
                f"city {city_id} fits with RMSE {rmse}, but {rmse_bound} is possible"
            )
        return (
            city_id,
            summary.n_rows,
            min(rmse, rmse_bound),
            *reference_rmses,
            city_coefs,
        )

    def fit_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([fit_city(*city) for city in read_summaries(batch)])

    rmse_fields = "own_rmse double, shared_rmse double, baseline_rmse double"
    schema = f"city_id bigint, n_rows bigint, {rmse_fields}, coefficients array<double>"
    fits = summaries.where(col("n_rows") >= min_rows).mapInPandas(fit_partition, schema)
    return fits.withColumn(
        "coefficients", map_from_arrays(lit(list(global_coefs)), "coefficients")
    )
