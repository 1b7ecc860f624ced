"""Intercept a query's tree model fits to inspect how the training rows are partitioned."""

from unittest.mock import patch

import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import spark_partition_id

from spokecast.ml.regressors import MAX_TASK_ROWS_SETTING
from spokecast.plans.rehearsal import EMBEDDED_DATABASE_CONF_KEY
from tests import awkward
from tests.helpers import collect_column, report


class FitIntercepted(Exception):
    """Raised to abort a query once the input to a tree model fit has been measured."""


def measure_max_fit_task_rows(query, spark, folder, max_rows):
    """Return the max rows per partition in the first tree fits, using 480 reports from two years."""
    partition_sizes, original_fit = [], Pipeline.fit

    def intercept_fit(pipeline, train_df):
        if not pipeline.getStages()[0].hasParam("maxDepth"):
            return original_fit(pipeline, train_df)
        partition_sizes.extend(
            collect_column(train_df.groupBy(spark_partition_id()).count(), "count")
        )
        raise FitIntercepted

    reports = [report(n, f"5-1-{2023 + n // 240} {n % 24}:00") for n in range(480)]
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS_SETTING, str(max_rows))
    session.conf.set(EMBEDDED_DATABASE_CONF_KEY, "false")
    with patch.object(Pipeline, "fit", intercept_fit), pytest.raises(FitIntercepted):
        query(session, awkward.write_tables(folder, {"rental_history": reports}))
    return max(partition_sizes)
