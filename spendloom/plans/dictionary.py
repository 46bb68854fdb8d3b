"""Parse the publisher's data dictionary and validate extracts against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.errors import HeaderError
from spendloom.functions import csv_text, text
from spendloom.functions.columns import create_literal_df
from spendloom.operators.duplicates import distinct_rows
from spendloom.operators.profiling import profile_numeric
from spendloom.runtime import checkpoint
from spendloom.sources.csv_records import FILE, CsvRules, lacks_any, parse_records

# Required dictionary columns, and the data type label that marks numeric variables.
ENTRY_COLUMNS = ("VARIABLE", "TIPO_DATO", "DESCRIPCION")
NUMERIC_TYPE = "Número"


def parse_dictionary_entries(lines: DataFrame, separator: str = ";") -> DataFrame:
    """Parse and deduplicate dictionary entries from rows of ``line_no`` and ``line_text``."""
    records = lines.select(
        F.lit("dictionary").alias(FILE),
        F.col("line_no").alias("record_no"),
        F.col("line_text").cast("binary").alias("raw_record"),
    )
    rules = CsvRules(
        rename=text.unquoted_name,
        read_field=csv_text.value_unless_missing,
        skip_reason=lambda names: lacks_any(names, ENTRY_COLUMNS),
        separator=separator,
    )
    parsed = parse_records(records, rules, ENTRY_COLUMNS)
    if skipped := parsed.skipped.first():
        raise HeaderError(
            f"The data dictionary cannot be read: its {skipped.skip_reason}."
        )
    return distinct_rows(parsed.rows, ENTRY_COLUMNS).toDF(
        *map(str.lower, ENTRY_COLUMNS)
    )


def check_conformance(extract: DataFrame, entries: DataFrame) -> DataFrame:
    """Report the documentation status and invalid numeric value count of each extract or dictionary column."""
    documented_columns = (
        entries.dropna(subset="variable")
        .groupBy(F.lower("variable").alias("column_name"))
        .agg(F.bool_or(F.col("tipo_dato").eqNullSafe(NUMERIC_TYPE)).alias("is_numeric"))
    )
    column_rows = ({"column_name": name, "in_table": True} for name in extract.columns)
    extract_columns = create_literal_df(
        extract.sparkSession, column_rows, "column_name: string, in_table: boolean"
    )
    all_columns = checkpoint(
        documented_columns.join(extract_columns, "column_name", "full")
    )

    # Only column names from the extract's schema are collected; this lets profiling skip its text columns.
    numeric_columns = sorted(
        row.column_name
        for row in all_columns.filter("in_table AND is_numeric").collect()
    )
    invalid_counts = profile_numeric(extract, numeric_columns).select(
        "column_name", F.col("basura").alias("n_bad")
    )
    status = (
        F.when(F.isnull("in_table"), "absent")
        .when(F.isnull("is_numeric"), "undocumented")
        .otherwise("documented")
    )
    report = all_columns.join(invalid_counts, "column_name", "left")
    return report.select(
        "column_name", status.alias("status"), "is_numeric", "n_bad"
    ).fillna({"is_numeric": False})
