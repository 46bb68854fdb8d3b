"""Star schema loads, audits and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.layout import YEAR, Layout
from spendloom.operators import constraints
from spendloom.plans import (
    dimensions,
    star,
    star_audits,
    star_database,
    star_refresh,
    star_reports,
)
from spendloom.plans.dimensions import CLASSIFIER, GEOGRAPHY, INSTITUTION, PROGRAM
from spendloom.runtime import checkpoint
from spendloom.sources import jdbc
from spendloom.sources.parquet import read_table
from spendloom.sources.warehouse import Warehouse


def _read_bronze(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "spend_bronze", spread=spread)


def dim_institution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the institution dimension: units with their agency, sector and level of government."""
    return dimensions.load_dimension(
        _read_bronze(spark, data_dir), Warehouse(spark, out_dir), INSTITUTION
    )


def dim_geography(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the geography dimension of unit locations: districts with their province and department."""
    return dimensions.load_dimension(
        _read_bronze(spark, data_dir), Warehouse(spark, out_dir), GEOGRAPHY
    )


def dim_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the expense classifier dimension, keyed by expense group and detail code.

    Intermediate levels are not part of the key, so different expense lines can map to the same member.
    """
    return dimensions.load_dimension(
        _read_bronze(spark, data_dir), Warehouse(spark, out_dir), CLASSIFIER
    )


def dim_program(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the program dimension: activities with a project and program name."""
    return dimensions.load_dimension(
        _read_bronze(spark, data_dir), Warehouse(spark, out_dir), PROGRAM
    )


def dimension_extend_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new units from the revisions to the institution dimension.

    Builds the dimension first if it is missing from ``out_dir``. New surrogate keys continue after the
    existing ones, so foreign keys in stored facts remain valid.
    """
    warehouse = Warehouse(spark, out_dir)
    if warehouse.current(INSTITUTION.table) is None:
        dimensions.load_dimension(_read_bronze(spark, data_dir), warehouse, INSTITUTION)
    revisions = read_table(spark, data_dir, "spend_revisions")
    return dimensions.extend_dimension(
        revisions, warehouse, INSTITUTION, dataset=INSTITUTION.table
    )


def star_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the four dimensions and the fact table as one release, and return the fact table."""
    return star.load_star(
        _read_bronze(spark, data_dir, spread=True),
        Warehouse(spark, out_dir),
        strict=strict,
    ).fact


def fact_insert_ignore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert facts with new keys from the revisions, and return the full fact table.

    Builds the star schema first if it is missing from ``out_dir``. Existing amounts are never updated.
    """
    warehouse = Warehouse(spark, out_dir)
    if warehouse.current(star.STAR) is None:
        star.load_star(
            _read_bronze(spark, data_dir, spread=True), warehouse, strict=strict
        )
    return star.append_delivery(
        read_table(spark, data_dir, "spend_revisions"), warehouse, strict=strict
    )


def star_refresh_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Apply the revisions to the bronze, dimension and fact tables, updating amounts but preserving IDs.

    Initializes bronze and its star schema if they are missing from ``out_dir``. Returns one row per key
    in the initial or refreshed fact table, with both amounts and the change type.
    """
    warehouse = Warehouse(spark, out_dir)
    star_refresh.initialize_star(
        _read_bronze(spark, data_dir, spread=True), warehouse, strict=strict
    )
    refreshed = star_refresh.refresh_star(
        read_table(spark, data_dir, "spend_revisions"), warehouse, strict=strict
    )
    initial_fact = warehouse.read(
        star_refresh.REFRESHED_STAR, star_refresh.INITIAL_FACT
    )
    return star_refresh.diff_facts(initial_fact, refreshed.fact)


def star_database_load(
    spark: SparkSession, data_dir: str, url: str | None = None, mode: str = "replace"
) -> DataFrame:
    """Load the star schema into typed, keyed database tables, and read the facts back with their dimension codes.

    The dimensions and the earliest year are written using ``mode``; later years are appended. Without a
    JDBC ``url`` the target is an embedded database.
    """
    database = jdbc.Database(url) if url else jdbc.embedded_database(spark)
    dimension_tables, fact = star.build_star(_read_bronze(spark, data_dir, spread=True))
    fact = checkpoint(fact)
    is_earliest_year = F.col(YEAR) == F.lit(fact.agg(F.min(YEAR)).first()[0])
    star_database.publish_star(
        star.Star(dimension_tables, fact.filter(is_earliest_year)), database, mode
    )
    star_database.publish_star(
        star.Star({}, fact.filter(~is_earliest_year)), database, "append"
    )
    return star_database.with_codes(star_database.read_star(spark, database))


def dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the member count of each dimension derived from bronze."""
    return star_audits.count_members(
        dimensions.get_distinct_keys(_read_bronze(spark, data_dir))
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members with conflicting labels in bronze; a dimension keeps only one of the labels.

    ``n_cleaned`` is the number of distinct labels after normalizing case, accents and padding.
    """
    return dimensions.find_conflicting_labels(_read_bronze(spark, data_dir))


def join_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows dropped by the fact table's joins, per dimension and across all four."""
    return star_audits.build_self_orphan_report(_read_bronze(spark, data_dir))


def primary_key_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the null or duplicate fact keys.

    The star schema load resolves these conflicts silently; this report exposes them.
    """
    return star_audits.check_fact_key(
        _read_bronze(spark, data_dir, spread=True), Warehouse(spark, out_dir)
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per dimension, the revisions that reference a member missing from bronze.

    Those rows cannot be loaded into the fact table until the dimension is extended.
    """
    foreign_keys = dimensions.build_foreign_keys(
        dimensions.get_distinct_keys(_read_bronze(spark, data_dir))
    )
    return constraints.foreign_key_violations(
        read_table(spark, data_dir, "spend_revisions"), foreign_keys
    )


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table's 2024 and 2025 budget and accrual totals against bronze."""
    bronze = _read_bronze(spark, data_dir, spread=True)
    return star_audits.reconcile_star(bronze, star.fact_amounts(bronze))


def star_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize non-zero bronze amounts by outcome: loaded into the fact table, or dropped and why."""
    return star_audits.summarize_amount_outcomes(
        _read_bronze(spark, data_dir, spread=True)
    )


def fact_totals_by_type_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fact amounts by spending stage and year."""
    return star_reports.totals_by_type_and_year(
        star.fact_amounts(_read_bronze(spark, data_dir, spread=True))
    )


def fact_pivot_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the fact table to one column per amount type and year, to compare a key across years."""
    bronze = _read_bronze(spark, data_dir, spread=True)
    return star_reports.pivot_to_wide(
        star.fact_amounts(bronze), Layout.of(bronze.columns)
    )


def star_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to its dimensions and sum budget and accruals by department and expense group."""
    return star_reports.spend_by_department(
        star.build_star(_read_bronze(spark, data_dir, spread=True))
    )
