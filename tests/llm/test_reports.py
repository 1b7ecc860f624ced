"""Test the corpus reports against their reference SQL and on empty tables."""

import duckdb
import pytest

from spokecast.llm import queries
from tests.llm import corpus

SQL_BY_REPORT = {
    queries.contamination_report: queries.CONTAMINATION_SQL,
    queries.repeated_words_report: queries.REPEATED_WORDS_SQL,
}
REPORTS = [
    *SQL_BY_REPORT,
    queries.repeated_bytes_report,
    queries.near_duplicate_groups,
    queries.quality_report,
    queries.toxicity_scores,
    queries.license_report,
    queries.page_texts,
    queries.document_pieces,
]


@pytest.fixture(scope="module")
def result_of(run_ahead, medium_tables):
    return run_ahead(SQL_BY_REPORT, medium_tables)


@pytest.fixture(scope="module")
def empty_result_of(run_ahead, small_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages"):
        corpus.write_table(tables_dir, name, [], like=small_tables)
    return run_ahead(REPORTS, str(tables_dir))


@pytest.mark.parametrize("report", SQL_BY_REPORT)
def test_report_matches_reference_sql(result_of, medium_tables, report):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_tables}/{name}.parquet").create_view(name)
    expected = connection.sql(SQL_BY_REPORT[report])
    assert result_of(report).columns == expected.columns
    assert sorted(result_of(report).collect()) == sorted(expected.fetchall())


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_give_an_empty_report(empty_result_of, report):
    assert empty_result_of(report).collect() == []
