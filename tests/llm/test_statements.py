"""Check that jobs with a SQL equivalent return the same rows as DuckDB."""

import pytest

from spendloom.llm import queries, statements
from tests.support.tables import assert_rows, collect_rows, run_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_dedup, statements.EXACT_COPIES_SQL),
        (queries.license_scan, statements.BASE_LICENSES_SQL),
        (queries.warc_round_trip, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["copies", "licenses", "archive"],
)
def test_job_matches_reference_sql(spark, medium_data, job, statement):
    expected = run_sql(medium_data, statement)
    assert_rows(
        job(spark, medium_data).select(expected.column_names), collect_rows(expected)
    )
