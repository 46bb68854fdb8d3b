"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from spendloom.operators import grain, reshape
from spendloom.plans import (
    budget_reports,
    gold,
    gold_audits,
    revisions,
    route_comparison,
    star_audits,
)
from spendloom.runtime import session_setting
from spendloom.sources.parquet import read_table
from tests.support.tables import physical_plan


@pytest.fixture
def table(spark, small_data):
    with session_setting(spark, "spark.sql.debug.maxToStringFields", 500):
        yield lambda name: read_table(spark, small_data, name)


@pytest.mark.parametrize(
    "route",
    [
        lambda raw_df: gold.staged_gold(raw_df).accepted,
        lambda raw_df: gold.build_unified_gold(raw_df).accepted,
        lambda raw_df: reshape.melt_positive(raw_df, ["key_value"]),
        reshape.melt_measures,
    ],
)
def test_reshaping_uses_single_scan_without_shuffle_or_python_udfs(table, route):
    plan = physical_plan(route(table("spend_raw")))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_gold_report_prunes_label_columns(table):
    plan = physical_plan(
        budget_reports.compute_funding_shares(
            gold.staged_gold(table("spend_raw")).accepted
        )
    )
    assert "_nombre" not in re.search(r"FileScan parquet \[(.*?)\]", plan)[1]


def test_route_audit_and_orphan_report_use_single_scan_without_joins(table):
    for report_df in (
        gold_audits.audit_route(table("spend_raw")),
        star_audits.build_self_orphan_report(table("spend_bronze")),
    ):
        plan = physical_plan(report_df)
        assert plan.count("Scan ") == 1
        assert "Join " not in plan


def test_candidate_key_profile_scans_once_per_key_and_prunes_label_columns(table):
    plan = physical_plan(route_comparison.profile_candidate_keys(table("spend_raw")))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scans) == 4
    assert "_nombre" not in "".join(scans)


def test_varying_columns_profile_counts_digests_instead_of_raw_strings(table):
    plan = physical_plan(
        grain.profile_varying_columns(table("spend_raw"), "key_value", ["meta_nombre"])
    )
    assert "FileScan" not in plan
    assert "digests" in plan


def test_newest_versions_applies_window_group_limit_before_shuffle(table):
    pre_shuffle_plan = physical_plan(
        revisions.newest_versions(table("spend_revisions"))
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_renaming_all_amounts_after_wide_filter_does_not_stall_optimizer(table):
    active_df = gold.select_active_rows(gold.homogenize(table("spend_raw")).accepted)
    renamed_df = active_df.toDF(*(f"x_{name}" for name in active_df.columns))
    assert "FileScan" in physical_plan(
        renamed_df.join(renamed_df.select("x_key_value"), "x_key_value")
    )


def test_read_table_repartitions_only_tables_with_few_row_groups(spark, tmp_path):
    spark.range(0, 100, 1, 1).write.parquet(str(tmp_path / "one file.parquet"))
    spark.range(0, 100, 1, 20).write.parquet(str(tmp_path / "many.parquet"))
    is_parallel = spark.sparkContext.defaultParallelism >= 4
    assert (
        "Exchange"
        in physical_plan(read_table(spark, str(tmp_path), "one file", spread=True))
    ) is is_parallel
    assert "Exchange" not in physical_plan(
        read_table(spark, str(tmp_path), "many", spread=True)
    )
