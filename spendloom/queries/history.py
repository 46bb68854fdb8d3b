"""Queries over the historical extract, its data dictionary, and data spanning the three layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans import dictionary, history, labels
from spendloom.plans.rejects import publish_rejects
from spendloom.queries.results import pack_labels
from spendloom.sources.parquet import read_table
from spendloom.sources.warehouse import Warehouse

EXTRACTS = ("spend_bronze", "spend_raw", "spend_history")


def dictionary_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, separator: str = ";"
) -> DataFrame:
    """Publish the data dictionary as a plain CSV of its distinct variables, types and descriptions."""
    entries = dictionary.parse_dictionary_entries(
        read_table(spark, data_dir, "dictionary_lines"), separator
    )
    return Warehouse(spark, out_dir).write_table(
        "dictionary", entries, file_format="csv"
    )


def dictionary_conformance(
    spark: SparkSession, data_dir: str, separator: str = ";"
) -> DataFrame:
    """Validate the historical extract's columns and numeric values against its data dictionary."""
    entries = dictionary.parse_dictionary_entries(
        read_table(spark, data_dir, "dictionary_lines"), separator
    )
    return dictionary.check_conformance(
        read_table(spark, data_dir, "spend_history"), entries
    )


def history_melt(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Unpivot the historical extract's 98 sparse amount columns into one row per positive amount."""
    unpivoted = history.melt_history(
        read_table(spark, data_dir, "spend_history", spread=True)
    )
    return publish_rejects(
        Warehouse(spark, out_dir), "history_melt", unpivoted, strict=strict
    )


def layout_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Union the active years of all three extracts using the second layout's column names.

    ``source_table`` identifies each row's extract; a line present in two extracts appears twice.
    """
    combined = history.union_extracts(
        {name: read_table(spark, data_dir, name, spread=True) for name in EXTRACTS}
    )
    return pack_labels(
        publish_rejects(
            Warehouse(spark, out_dir), "layout_union", combined, strict=strict
        )
    )


def history_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the amounts that the publisher restated between the raw and historical extracts.

    Return one row per source key and year whose budget or accruals differ.
    """
    return history.find_restatements(
        read_table(spark, data_dir, "spend_raw"),
        read_table(spark, data_dir, "spend_history"),
    )


def project_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly timeline for each investment project, showing cumulative spend and whether it has stalled."""
    return history.build_project_timelines(read_table(spark, data_dir, "spend_history"))


def unit_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each unit code to a lineage of codes that share source keys, to track units across code changes."""
    return history.build_unit_lineages(
        read_table(spark, data_dir, "spend_raw"),
        read_table(spark, data_dir, "spend_history"),
    )


def label_variant_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map reworded, truncated and differently spelled labels to one preferred label per unit and expense line."""
    return labels.match_labels(
        {name: read_table(spark, data_dir, name) for name in EXTRACTS}
    )
