"""Test how training rows are partitioned across tasks when fitting tree models."""

import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import col, spark_partition_id

from spokecast.ml.regressors import (
    MAX_TASK_ROWS_SETTING,
    TASK_ROWS_SETTING,
    TREE_MODELS,
    fit_model,
    with_forecast,
)
from spokecast.operators.records import usable_records
from spokecast.schema import HISTORY_SCHEMA
from tests.helpers import (
    assert_same_rows,
    collect_column,
    make_dataframe,
    report,
    collect_rows,
)


@pytest.fixture
def session(spark):
    row_limited_session = spark.newSession()
    row_limited_session.conf.set(TASK_ROWS_SETTING, "1")
    row_limited_session.conf.set(MAX_TASK_ROWS_SETTING, "50")
    return row_limited_session


@pytest.fixture
def task_rows(monkeypatch):
    """Capture the row count of each partition in the most recent `Pipeline.fit` call."""
    partition_sizes, original_fit = [], Pipeline.fit

    def fit_spy(pipeline, features_df):
        partition_sizes[:] = collect_column(
            features_df.groupBy(spark_partition_id()).count(), "count"
        )
        return original_fit(pipeline, features_df)

    monkeypatch.setattr(Pipeline, "fit", fit_spy)
    return partition_sizes


def make_single_partition_df(spark, n_rows):
    reports = [
        report(n, f"5-1-2024 {n % 24}:00", count=(n % 24) ** 2) for n in range(n_rows)
    ]
    return usable_records(make_dataframe(spark, HISTORY_SCHEMA, reports)).repartition(1)


@pytest.mark.parametrize("name", TREE_MODELS)
def test_partition_size_stays_bounded_as_input_grows(session, task_rows, name):
    for n_rows in (150, 300):
        fit_model(name, make_single_partition_df(session, n_rows), maxDepth=1)
        assert sum(task_rows) == n_rows and max(task_rows) <= 50


def test_input_within_row_limit_is_not_repartitioned(session, task_rows):
    fit_model("tree", make_single_partition_df(session, 50))
    assert task_rows == [50]


def test_repartitioning_does_not_change_forecasts(spark, session):
    def fit_and_forecast(spark_session):
        records = make_single_partition_df(spark_session, 120).withColumn(
            "recent", col("record_id") % 2 * 1.0
        )
        model = fit_model("boosted", records, extra=["recent"], maxIter=2)
        return collect_rows(
            with_forecast(model, records, "forecast"), "record_id", "forecast"
        )

    assert_same_rows(fit_and_forecast(session), fit_and_forecast(spark))
