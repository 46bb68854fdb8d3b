"""Test that reports with a fixed set of rows still return those rows on empty input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendloom.cli import get_queries
from tests.support.tables import collect_rows


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(small_data).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.mark.parametrize(
    ("name", "n_rows", "last_figures"),
    [
        ("amount_type_profile", 28, {(0, 0, 0)}),
        ("approx_amount_quantiles", 28, {(None, None, None)}),
        ("column_completeness", 83, {(0, 0, None)}),
        ("dimension_sizes", 1, {(0, 0, 0)}),
        ("duplicate_overstatement", 28, {(0, 0, 0)}),
        ("filter_impact", 1, {(0, 0, 0)}),
        ("foreign_key_violations", 4, {(0, 0, 0)}),
        ("grain_discovery", 1, {("key_value", 0, 0)}),
        ("join_orphans", 6, {(0, 0)}),
        ("star_reconciliation", 6, {(None, 0, "❌ REVISAR DIFERENCIA")}),
        ("varying_attributes", 1, {(0, 0, 0)}),
        ("varying_columns_by_key", 53, {(0, 0, 0)}),
        ("wide_column_totals", 35, {(None, 0), (0, 0)}),
    ],
)
def test_reports_return_fixed_rows_on_empty_input(
    spark, empty_data, name, n_rows, last_figures
):
    rows = collect_rows(get_queries()[name](spark, empty_data))
    n_trailing_columns = len(next(iter(last_figures)))
    assert len(rows) == n_rows
    assert {row[-n_trailing_columns:] for row in rows} == last_figures


@pytest.mark.parametrize(
    "name",
    [
        "fact_insert_ignore",
        "silver_fact_load",
        "stream_daily_quality",
        "unit_spending_clusters",
    ],
)
def test_jobs_return_no_rows_on_empty_input(spark, empty_data, name):
    assert collect_rows(get_queries()[name](spark, empty_data)) == []
