"""Queries over the open-data catalog and the download directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans import catalog, downloads
from spendloom.runtime import checkpoint
from spendloom.sources.parquet import read_table
from spendloom.sources.warehouse import Warehouse


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_responses")


def recover_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON payload from each response, since those saved from a browser are wrapped in HTML."""
    return catalog.recover_payloads(_read_responses(spark, data_dir))


def catalog_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten search responses into one row per result, for looking up dataset names."""
    return catalog.extract_packages(_read_responses(spark, data_dir))


def catalog_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten dataset responses into one row per resource, with the period parsed from its name."""
    return catalog.extract_resources(_read_responses(spark, data_dir))


def record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract field names from each record sample to identify the layout before downloading."""
    return catalog.extract_record_fields(_read_responses(spark, data_dir))


def resource_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the resource to download for each response and period, and publish the mapping as JSON."""
    periods = catalog.map_periods(
        catalog.get_valid_dataset_responses(_read_responses(spark, data_dir))
    )
    return Warehouse(spark, out_dir).write_table(
        "resource_map", periods, file_format="json"
    )


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the downloaded file count and size in megabytes for each current catalog period."""
    periods = checkpoint(
        downloads.build_current_resource_map(_read_responses(spark, data_dir)).select(
            "dataset", "period"
        )
    )
    coverage = downloads.compute_period_coverage(
        periods, read_table(spark, data_dir, "landing_listing")
    )
    return coverage.select("dataset", "period", "present", "n_files", "size_mb")


def missing_period_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rediscover: bool = False,
) -> DataFrame:
    """Publish a download plan with the URL and target file for each missing period."""
    listing = read_table(spark, data_dir, "landing_listing")
    warehouse = Warehouse(spark, out_dir)
    return downloads.plan_downloads(
        _read_responses(spark, data_dir), listing, warehouse, rediscover=rediscover
    )
