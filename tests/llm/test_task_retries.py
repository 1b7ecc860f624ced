"""Test operators whose read tasks fail midway and are retried, as happens on executor loss."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokecast.llm import pieces, simhash, substring_dedup, suffix_dedup
from spokecast.llm.queries import read_table
from tests.helpers import collect_rows
from tests.test_task_failures import fail_first_task_attempt

OPERATORS = {
    "simhash": simhash.drop_near_duplicates,
    "substrings": substring_dedup.remove_repeats,
    "suffixes": suffix_dedup.remove_repeats,
    "pieces": pieces.encode_pieces,
}


@pytest.fixture(scope="module")
def results(spark, small_tables, tmp_path_factory):
    docs = read_table(spark, small_tables, "documents")
    failure_marker = tmp_path_factory.mktemp("retries") / "a task has failed"
    inputs = docs, fail_first_task_attempt(docs, failure_marker)
    with ThreadPoolExecutor(4) as pool:
        results_by_operator = {
            name: pool.map(operator, inputs) for name, operator in OPERATORS.items()
        }
    assert failure_marker.exists()
    return results_by_operator


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_result(results, name):
    baseline_df, retried_df = results[name]
    assert collect_rows(retried_df) == collect_rows(baseline_df)
