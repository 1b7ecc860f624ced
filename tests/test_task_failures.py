"""Tests for jobs whose tasks fail mid-execution and are retried, as on executor loss."""

from dataclasses import replace

import pytest
from pyspark import TaskContext

from spokecast.jobs import incremental, preparation, scoring, training
from spokecast.operators.splits import with_random_side
from spokecast.sources.tables import forecast_requests, rental_history
from tests.helpers import assert_same_rows, collect_rows


def fail_first_task_attempt(rows, marker_path):
    """Return the rows unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise OSError("lost")

    return rows.mapInArrow(yield_then_fail, rows.schema)


def split_at_random(history, settings):
    return preparation.write_train_test_split(history, settings, with_random_side)


def training_report(history, settings):
    training.evaluate(history, settings, "linear", with_random_side)
    return settings.report("training").read()


def predict(requests, settings):
    return scoring.predict(requests, settings).drop("run_id")


@pytest.mark.parametrize(
    ("job", "read"),
    [
        (split_at_random, rental_history),
        (preparation.clean, rental_history),
        (incremental.merge_reports, rental_history),
        (training_report, rental_history),
        (predict, forecast_requests),
    ],
)
def test_task_retries_do_not_change_result(
    spark, serving, small_tables, tmp_path, job, read
):
    input_df = read(spark, small_tables)
    marker_path = tmp_path / "a task has failed"
    baseline_df = job(input_df, replace(serving, home=serving.path("undisturbed")))
    retried_df = job(fail_first_task_attempt(input_df, marker_path), serving)

    assert marker_path.exists()
    assert_same_rows(collect_rows(retried_df), collect_rows(baseline_df))
