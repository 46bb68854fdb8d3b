"""Budget reports and models built on the extracts and the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.layout import Layout
from spendloom.models import execution_rate, peer_groups, unusual_lines
from spendloom.plans import budget_reports, gold, month_ends
from spendloom.sources.parquet import read_table


def _build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.staged_gold(
        read_table(spark, data_dir, "spend_raw", spread=True)
    ).accepted


def execution_rate_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's accruals with its budget per year, and rank the units by unspent budget."""
    return budget_reports.compute_unit_execution(_build_gold(spark, data_dir))


def month_end_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's budget and accruals for the latest year, as of each month end."""
    bronze, revisions = (
        read_table(spark, data_dir, name)
        for name in ("spend_bronze", "spend_revisions")
    )
    return month_ends.compute_month_end_execution(
        bronze, revisions, Layout.of(revisions.columns).years[-1]
    )


def institution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly subtotals by level of government, sector, agency and unit, for drill-down."""
    return budget_reports.roll_up_institutions(_build_gold(spark, data_dir))


def budget_change_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each function's budget changes into increases and decreases, with a year-over-year comparison."""
    return budget_reports.compute_budget_changes_by_function(
        _build_gold(spark, data_dir)
    )


def funding_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each funding source's share of the budget by year, level of government and department."""
    return budget_reports.compute_funding_shares(_build_gold(spark, data_dir))


def top_projects_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten investment projects by accruals for each department served and year."""
    return budget_reports.get_top_projects(_build_gold(spark, data_dir), k=10)


def stage_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per unit and year, where a spending stage exceeds the previous one, e.g. paid > accrued."""
    raw = read_table(spark, data_dir, "spend_raw", spread=True)
    return budget_reports.find_stage_order_violations(
        gold.with_decimal_amounts(raw).accepted
    )


def execution_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each source key's execution rate for the latest year from prior years.

    The result includes the actual rate, so it also serves as a backtest of the model.
    """
    return execution_rate.backtest(read_table(spark, data_dir, "spend_raw"))


def unit_spending_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the units into five groups by expense mix, for peer comparison."""
    return peer_groups.cluster_units(
        peer_groups.compute_budget_shares(read_table(spark, data_dir, "spend_raw")), k=5
    )


def unusual_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each gold row relative to its peers, to prioritize audits."""
    return unusual_lines.score_lines(_build_gold(spark, data_dir))
