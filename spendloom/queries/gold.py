"""Jobs that build and audit the layers from raw to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.layout import SOURCE_KEY, UNIT
from spendloom.operators import grain, totals
from spendloom.operators.cleaning import is_active
from spendloom.plans import gold, gold_audits, route_comparison
from spendloom.queries.results import pack_amounts, pack_labels
from spendloom.sources.parquet import read_table
from spendloom.sources.warehouse import Warehouse


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spend_raw", spread=True)


def homogenize_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the homogenized table from raw: normalize text, cast amounts to decimal and quarantine invalid rows."""
    return pack_amounts(
        gold.load_homogenized(
            _read_raw(spark, data_dir), Warehouse(spark, out_dir), strict=strict
        )
    )


def filter_active_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the filtered table with the homogenized rows whose net amount is positive."""
    active_rows = gold.select_active_rows(
        gold.homogenize(_read_raw(spark, data_dir)).accepted
    )
    return pack_amounts(
        Warehouse(spark, out_dir).write_table(gold.FILTERED, active_rows)
    )


def gold_staged(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite and return the staged route's gold table.

    The table has one row per cleaned line and year with budget or spending, keyed by ``super_id``.
    """
    return pack_labels(
        gold.load_staged_gold(
            _read_raw(spark, data_dir), Warehouse(spark, out_dir), strict=strict
        )
    )


def gold_unified(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite and return the unified route's gold table.

    Unlike the staged route, it hashes unnormalized codes, and any of the seven measures can mark a year as active.
    """
    return pack_labels(
        gold.load_unified_gold(
            _read_raw(spark, data_dir), Warehouse(spark, out_dir), strict=strict
        )
    )


def filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows before and after the activity filter, and the number removed."""
    valid_rows = gold.with_decimal_amounts(_read_raw(spark, data_dir)).accepted
    return totals.filter_impact(
        valid_rows, is_active(valid_rows, gold.ROW_ACTIVITY_MEASURES)
    )


def varying_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of how attributes vary among rows with duplicate source keys.

    Distinct units, goals, funding sources and expense lines are counted across all active rows with a duplicate key.
    """
    columns_by_alias = {
        "ejecutoras_distintas": UNIT,
        "metas_distintas": "meta",
        "fuentes_distintas": "fuente_financ_nombre",
        "especificas_distintas": "especifica_det_nombre",
        "total_ids_unicos": SOURCE_KEY,
    }
    active_rows = gold.select_active_rows(
        gold.homogenize(_read_raw(spark, data_dir)).accepted
    )
    return grain.varying_attributes(active_rows, [SOURCE_KEY], columns_by_alias)


def gold_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ``super_id`` values with the number of distinct lines that share each one."""
    return gold_audits.repeated_super_ids(
        gold.staged_gold(_read_raw(spark, data_dir)).accepted
    )


def staged_route_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts from raw to gold, with a status for each check."""
    return gold_audits.audit_route(_read_raw(spark, data_dir))


def unit_materiality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the units and years whose opening budget differs between raw and gold.

    This detects errors that offset each other in the overall audit.
    """
    raw = _read_raw(spark, data_dir)
    return gold_audits.reconcile_units(raw, gold.staged_gold(raw).accepted)


def route_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hash keys whose rows or budget differ between the staged and unified gold routes."""
    raw = _read_raw(spark, data_dir)
    return gold_audits.compare_routes(
        gold.staged_gold(raw).accepted, gold.build_unified_gold(raw).accepted
    )


def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals across the silver, unified, staged and star routes."""
    return route_comparison.compute_totals_by_route(_read_raw(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct values and null rows for each candidate key of raw and gold."""
    return route_comparison.profile_candidate_keys(
        read_table(spark, data_dir, "spend_raw")
    )
