"""Ingestion and export queries: CSV loads, end-to-end pipelines, exports and upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.layout import BRONZE_COLUMNS, SOURCE_KEY, Layout
from spendloom.operators import cleaning
from spendloom.operators.ordering import cluster_by
from spendloom.operators.reshape import align_columns
from spendloom.plans import file_checks, ingest, revisions, runs, silver, star_reports
from spendloom.plans.dimensions import JOIN_CODES
from spendloom.plans.rejects import publish_rejects
from spendloom.queries.results import pack_amounts
from spendloom.sources import jdbc
from spendloom.sources.csv_records import FILE
from spendloom.sources.landing import read_records
from spendloom.sources.parquet import read_table, table_path
from spendloom.sources.warehouse import Warehouse

FIRST_LAYOUT_FILES = "v1/"
SECOND_LAYOUT_FILES = "v2/"


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded file so that invalid ones can be downloaded again before loading.

    Returns one row per file, with counts of empty, truncated, ragged and incorrectly encoded records.
    """
    return file_checks.validate_files(read_table(spark, data_dir, "csv_records"))


def header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the normalized column names that the loaders would assign to each file.

    Returns one row per header field. The bronze load skips files whose normalized names collide.
    """
    return file_checks.build_header_report(read_table(spark, data_dir, "csv_records"))


def raw_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the raw table from the ``v1/`` files and return it.

    All columns stay strings to preserve leading zeros in codes. Rejected files and records are stored alongside it.
    """
    records = read_records(
        spark, table_path(data_dir, "csv_records"), FIRST_LAYOUT_FILES
    )
    return pack_amounts(
        ingest.load_raw(records, Warehouse(spark, out_dir), strict=strict)
    )


def bronze_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the bronze table from the ``v2/`` files, whose headers and years may differ.

    Returns the standard bronze columns; extra columns are stored but not returned.
    """
    records = read_records(
        spark, table_path(data_dir, "csv_records"), SECOND_LAYOUT_FILES
    )
    bronze = ingest.load_bronze(records, Warehouse(spark, out_dir), strict=strict)
    return pack_amounts(align_columns(bronze, [FILE, *BRONZE_COLUMNS]))


def csv_to_gold_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the full staged pipeline on the ``v1/`` files, resuming any previous run in ``out_dir``.

    Returns one row per stored layer, with row counts, source key counts and amount totals, to locate data loss.
    """
    source = table_path(data_dir, "csv_records")
    warehouse = Warehouse(spark, out_dir)
    return runs.summarize_layers(
        runs.run_staged_route(
            source, warehouse, prefix=FIRST_LAYOUT_FILES, strict=strict
        )
    )


def csv_to_star_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the full star schema pipeline on the ``v2/`` files, resuming any previous run in ``out_dir``.

    Returns one row per year and amount type in the fact table. Audit results are stored with the star schema.
    """
    source = table_path(data_dir, "csv_records")
    warehouse = Warehouse(spark, out_dir)
    star = runs.run_star_route(
        source, warehouse, prefix=SECOND_LAYOUT_FILES, strict=strict
    )
    return star_reports.totals_with_institutions(star.fact)


def csv_to_silver_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot each ``v2/`` file directly into silver, bypassing bronze.

    Returns one status row per file: ``keyed``, ``unkeyed`` if it has duplicate primary keys, or ``rejected``.
    """
    records = read_records(
        spark, table_path(data_dir, "csv_records"), SECOND_LAYOUT_FILES
    )
    return silver.load_silver_by_file(records, Warehouse(spark, out_dir))


def silver_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver table with bronze unpivoted to one row per amount, and return it."""
    return silver.load_silver(
        read_table(spark, data_dir, "spend_bronze"), Warehouse(spark, out_dir)
    )


def silver_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys that violate the silver primary key, and whether their amounts match."""
    return silver.repeated_keys(read_table(spark, data_dir, "spend_bronze"))


def revision_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Upsert the latest revision of each budget line into bronze, on top of previously merged batches.

    Initializes bronze if it is missing from ``out_dir``. Returns the merged table, where ``change_kind``
    distinguishes unchanged rows from updated and inserted ones.
    """
    warehouse = Warehouse(spark, out_dir)
    bronze = read_table(spark, data_dir, "spend_bronze", spread=True)
    if warehouse.current(ingest.BRONZE) is None:
        warehouse.write_table(ingest.BRONZE, bronze)
    merged = revisions.upsert_revisions(
        read_table(spark, data_dir, "spend_revisions"), warehouse, strict=strict
    )
    return pack_amounts(
        align_columns(merged, [*bronze.columns, "arrival_id", revisions.CHANGE_KIND])
    )


def bronze_clustered_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write bronze clustered by its dimension codes so that filtering on one unit scans few files.

    Returns one row per code combination, with its row and file counts.
    """
    clustered = cluster_by(read_table(spark, data_dir, "spend_bronze"), JOIN_CODES)
    stored = Warehouse(spark, out_dir).write_table("bronze_clustered", clustered)
    file_count = F.count_distinct("_metadata.file_name").alias("n_files")
    return stored.groupBy(*JOIN_CODES).agg(F.count("*").alias("n_rows"), file_count)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export bronze as standard CSV and read the exported files back."""
    bronze = read_table(spark, data_dir, "spend_bronze", spread=True)
    return pack_amounts(
        Warehouse(spark, out_dir).write_table(
            "bronze_export", bronze, file_format="csv"
        )
    )


def database_bulk_load(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "spend_bronze",
    mode: str = "replace",
) -> DataFrame:
    """Bulk-load bronze into a database table in replace or append mode, and read it back.

    Without a JDBC ``url`` this is a dry run against an embedded database. That database is preloaded
    once, so the result shows the effect of ``mode`` on an existing table.
    """
    database = jdbc.Database(url) if url else jdbc.embedded_database(spark)
    bronze = read_table(spark, data_dir, "spend_bronze", spread=True)
    is_key_indexable = bronze.filter(
        F.octet_length(SOURCE_KEY) > jdbc.KEY_CHARACTERS
    ).isEmpty()
    target = jdbc.Table(table, indexed=SOURCE_KEY if is_key_indexable else None)
    if not url:
        jdbc.write_jdbc(bronze, database, target)
    jdbc.write_jdbc(bronze, database, target, mode)
    # Source keys are hexadecimal, so these bounds produce partitions of roughly equal size.
    partition_bounds = "123456789ABCDEF" if is_key_indexable else ""
    return pack_amounts(
        jdbc.read_jdbc(spark, database, table, SOURCE_KEY, partition_bounds)
    )


def amounts_blank_as_zero(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Cast the historical extract's amounts, treating blanks as 0 so that columns can be added together.

    Invalid rows are quarantined.
    """
    return _cast_amounts(
        spark,
        data_dir,
        "spend_history",
        cleaning.amounts_blank_as_zero,
        out_dir,
        strict,
    )


def amounts_blank_as_null(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Cast the bronze amounts, treating blanks as null to distinguish unreported values from 0.

    Invalid rows are quarantined.
    """
    return _cast_amounts(
        spark, data_dir, "spend_bronze", cleaning.amounts_blank_as_null, out_dir, strict
    )


def _cast_amounts(
    spark: SparkSession,
    data_dir: str,
    table: str,
    policy: Callable[..., DataFrame],
    out_dir: str | None,
    strict: bool,
) -> DataFrame:
    validated = cleaning.validate_rows(read_table(spark, data_dir, table, spread=True))
    accepted = publish_rejects(
        Warehouse(spark, out_dir), f"typed_{table}", validated, strict=strict
    )
    return pack_amounts(policy(accepted, Layout.of(accepted.columns).amount_names))
