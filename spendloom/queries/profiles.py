"""Data profiling queries on the raw extract, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendloom.layout import RAW_LINE_KEY, SOURCE_KEY, UNIT, Layout
from spendloom.operators import duplicates, grain, profiling, sketches
from spendloom.queries.results import pack_amounts
from spendloom.sources.parquet import read_table
from spendloom.sources.warehouse import Warehouse


def _get_attribute_columns(df: DataFrame) -> list[str]:
    return [name for name in Layout.of(df.columns).descriptive if name != SOURCE_KEY]


def amount_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each amount column before casting.

    ``basura`` counts values not formatted as plain numbers; ``n_junk`` counts unparseable values.
    """
    raw = read_table(spark, data_dir, "spend_raw")
    return profiling.profile_numeric(raw, Layout.of(raw.columns).amount_names)


def junk_amount_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid amount strings that cause row rejections, for reporting to the publisher."""
    raw = read_table(spark, data_dir, "spend_raw")
    return profiling.profile_invalid_amounts(raw, Layout.of(raw.columns).amount_names)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's counts of null, empty and padded values, and its maximum value length.

    The ``*`` row counts the input rows with at least one such value.
    """
    return profiling.column_completeness(
        read_table(spark, data_dir, "spend_raw", spread=True)
    )


def wide_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a control total for each raw amount column, for reconciling downstream layers.

    A row without a year totals its measure across all years.
    """
    return profiling.control_totals(
        read_table(spark, data_dir, "spend_raw", spread=True)
    )


def duplicate_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate source rows overstate the totals.

    Returns one row per amount column, with its total before and after deduplication.
    """
    return profiling.duplicate_overstatement(
        read_table(spark, data_dir, "spend_raw", spread=True)
    )


def duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the duplicate source keys. The result is empty if the key is unique."""
    return duplicates.rank_duplicate_keys(
        read_table(spark, data_dir, "spend_raw"), [SOURCE_KEY]
    )


def source_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each budget line with the number of rows that share its source key."""
    return duplicates.with_key_count(
        read_table(spark, data_dir, "spend_raw").select(*RAW_LINE_KEY), [SOURCE_KEY]
    )


def grain_clash_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the five most duplicated source keys, to show how they differ.

    Rows within a key are sorted by 2024 accruals in descending lexicographic order.
    """
    columns = [
        "ejecutora_nombre",
        "programa_ppto_nombre",
        "meta",
        "especifica_det_nombre",
        "fuente_financ_nombre",
    ]
    return duplicates.find_grain_violations(
        read_table(spark, data_dir, "spend_raw"),
        SOURCE_KEY,
        columns,
        ["-devengado_2024"],
    )


def repeated_key_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all columns of the rows with a duplicate source key, and write a ten-row preview."""
    raw = read_table(spark, data_dir, "spend_raw")
    preview = duplicates.preview_duplicates(raw, [SOURCE_KEY], 10)
    Warehouse(spark, out_dir).write_table(
        "repeated_key_preview", preview, file_format="csv"
    )
    return pack_amounts(duplicates.rows_with_duplicate_key(raw, [SOURCE_KEY]))


def varying_columns_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each column, the source keys that have multiple distinct values in it.

    Columns with high counts are the ones needed to make the key unique.
    """
    raw = read_table(spark, data_dir, "spend_raw", spread=True)
    return grain.profile_varying_columns(raw, SOURCE_KEY, _get_attribute_columns(raw))


def grain_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search greedily for the columns that, with the source key, uniquely identify a budget line.

    Returns one row per added column, with the number of remaining duplicates.
    """
    raw = read_table(spark, data_dir, "spend_raw")
    return grain.discover_grain(raw, SOURCE_KEY, _get_attribute_columns(raw))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column in a single pass. Useful for sizing dimensions."""
    return sketches.estimate_column_cardinality(
        read_table(spark, data_dir, "spend_raw", spread=True)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the positive values in each amount column."""
    return sketches.estimate_amount_quantiles(
        read_table(spark, data_dir, "spend_raw", spread=True)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: values of four key columns that occur in at least 0.1% of rows."""
    raw = read_table(spark, data_dir, "spend_raw")
    return sketches.find_frequent_values(
        raw, [SOURCE_KEY, UNIT, "act_proy", "componente"]
    )
