"""Tests that apply to every named query in the catalog."""

from pathlib import Path

import pytest

from spokecast.plans.catalog import all_queries
from tests import awkward

# These queries return one row per column or column pair, regardless of the input data.
FIXED_ROW_COUNTS = {
    "explore_history": 10,
    "infer_history_schema": 14,
    "categorical_candidates": 8,
    "scoring_input_drift": 8,
    "feature_correlations": 66,
}


@pytest.fixture(scope="module")
def result_of(run_ahead, tmp_path_factory):
    empty_tables = awkward.write_tables(tmp_path_factory.mktemp("empty"), {})
    return run_ahead(all_queries().values(), empty_tables)


@pytest.mark.parametrize("query", all_queries().values())
def test_every_query_runs_on_empty_tables(result_of, query):
    assert result_of(query).count() == FIXED_ROW_COUNTS.get(query.__name__, 0)


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in all_queries() if f"| `{name}` |" not in documentation
    ] == []
