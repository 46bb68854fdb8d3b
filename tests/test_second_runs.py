"""Tests for incremental runs: jobs rerun against the same warehouse with additional input."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendloom.cli import get_queries
from spendloom.plans import star_refresh
from spendloom.queries import sql, star
from tests.support.tables import assert_rows, collect_rows, run_sql

LOG_TABLES = ("spend_revisions", "catalog_responses")


@pytest.fixture(scope="module")
def halves(rough_data, tmp_path_factory):
    """Return two data directories, one with the even rows of each log table and one with the odd rows."""
    data_dirs = [tmp_path_factory.mktemp("half") for _ in range(2)]
    for offset, data_dir in enumerate(data_dirs):
        shutil.copytree(rough_data, data_dir, dirs_exist_ok=True)
        for name in LOG_TABLES:
            pq.write_table(
                pq.read_table(Path(rough_data, f"{name}.parquet"))[offset::2],
                data_dir / f"{name}.parquet",
            )
    return [*map(str, data_dirs)]


@pytest.mark.parametrize("name", ["stream_current_totals", "stream_daily_quality"])
def test_restarted_stream_processes_new_log_records(
    spark, rough_data, halves, warehouse, name
):
    job = get_queries()[name]
    job(spark, halves[0], warehouse.root)
    assert_rows(
        job(spark, rough_data, warehouse.root),
        collect_rows(run_sql(rough_data, sql.render_sql(name))),
    )


def test_fact_stream_preserves_existing_rows_and_inserts_missing_keys(
    spark, rough_data, halves, warehouse
):
    name = "stream_fact_insert_ignore"
    first_rows, second_rows = (
        collect_rows(get_queries()[name](spark, data_dir, warehouse.root))
        for data_dir in (halves[0], rough_data)
    )

    assert set(first_rows) < set(second_rows)
    assert sorted(row[0] for row in second_rows) == sorted(
        run_sql(rough_data, sql.render_sql(name))["fact_key"].to_pylist()
    )


def test_resource_registry_counts_each_response_once(
    spark, rough_data, halves, warehouse
):
    job = get_queries()["stream_resource_registry"]
    job(spark, halves[0], warehouse.root)
    assert_rows(
        job(spark, rough_data, warehouse.root), collect_rows(job(spark, rough_data))
    )


def test_incremental_upsert_matches_single_batch(spark, rough_data, halves, warehouse):
    for data_dir in halves:
        merged_df = get_queries()["revision_upsert"](spark, data_dir, warehouse.root)
    assert_rows(
        merged_df, collect_rows(run_sql(rough_data, sql.render_sql("revision_upsert")))
    )


def test_incremental_loads_preserve_existing_dimension_members(
    spark, halves, warehouse
):
    batch_dirs = [*halves, halves[1]]
    first_rows, second_rows, replay_rows = (
        set(collect_rows(star.dimension_extend_ids(spark, data_dir, warehouse.root)))
        for data_dir in batch_dirs
    )
    assert any(is_new for *_, is_new in first_rows)
    assert first_rows < second_rows == replay_rows


def test_star_refresh_is_incremental_and_preserves_surrogate_keys(
    spark, rough_data, halves, warehouse
):
    def refresh(data_dir):
        changes_df = star.star_refresh_run(spark, data_dir, warehouse.root)
        return changes_df, set(
            collect_rows(warehouse.read(star_refresh.REFRESHED_STAR, "dim_institucion"))
        )

    (_, initial_institutions), (changes_df, institutions) = map(refresh, halves)
    compared_columns = ["fact_key", "monto", "old_monto"]
    assert initial_institutions < institutions
    single_batch_result = run_sql(rough_data, sql.render_sql("star_refresh_run"))
    assert_rows(
        changes_df.select(compared_columns),
        collect_rows(single_batch_result.select(compared_columns)),
    )
