"""Read CSV files directly into a DataFrame and write standard CSV.

All columns are read as strings to preserve leading zeros. Files of any size are split across tasks, even
with multiline fields, and columns from multiple files are matched by name.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from spendloom.errors import HeaderError
from spendloom.functions import csv_text
from spendloom.runtime import measure, scratch_folder
from spendloom.sources.csv_records import FILE, CsvRules, parse_records, repeats_any
from spendloom.sources.files import HadoopFiles
from spendloom.sources.landing import ALL_FILES, read_lines, records_of_lines

# Spark reads a quoted empty field as null unless nullValue is set to another string.
_NULL_SENTINEL = "\x00no-value-3f0c5d1e-8f6b-4c53-9a7e-b1d24e6a90c7\x00"

# Spark's defaults would trim values and escape quotes with a backslash.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# For Spark's built-in reader on part files written with the options above, each of which fits in one task.
READ_BACK_OPTIONS = {
    **WRITE_OPTIONS,
    "nullValue": _NULL_SENTINEL,
    "enforceSchema": False,
    "multiLine": True,
}

logger = logging.getLogger(__name__)


def scan_lossy_csv(
    spark: SparkSession,
    path: str,
    *,
    separator: str = ",",
    rejected_to: str | None = None,
) -> DataFrame:
    """Read a CSV file, directory or glob as strings, replacing invalid UTF-8 with U+FFFD.

    Only unquoted empty fields are null. Records with malformed quoting or too many fields are quarantined,
    with a warning, in the new Parquet directory ``rejected_to``, which defaults to a path under the shared
    directory. A malformed or ambiguous header raises ``HeaderError``.
    """
    return _scan(spark, path, separator, csv_text.verbatim_value, rejected_to)


def scan_text_csv(
    spark: SparkSession,
    path: str,
    *,
    missing_tokens: tuple[str, ...] = csv_text.MISSING_TOKENS,
    separator: str = ",",
    rejected_to: str | None = None,
) -> DataFrame:
    """Read CSV like :func:`scan_lossy_csv`, but treat all empty fields and tokens such as ``NA`` as null."""

    def parse_field(field: Column) -> Column:
        return csv_text.null_if_missing(csv_text.verbatim_value(field), missing_tokens)

    return _scan(spark, path, separator, parse_field, rejected_to)


def scan_delimited(
    spark: SparkSession, path: str, separator: str, *, rejected_to: str | None = None
) -> DataFrame:
    """Read a spreadsheet export with a custom separator and an optional byte-order mark."""
    return scan_text_csv(spark, path, separator=separator, rejected_to=rejected_to)


def write_csv(df: DataFrame, path: str, *, separator: str = ",") -> None:
    """Write CSV files to a new directory, each with a header, preserving values exactly."""
    df.write.options(**WRITE_OPTIONS).csv(path, sep=separator)


def _scan(
    spark: SparkSession,
    path: str,
    separator: str,
    parse_field: Callable[[Column], Column],
    rejected_to: str | None,
) -> DataFrame:
    HadoopFiles(spark).require(path)
    records = records_of_lines(
        read_lines(spark, spark.read, path, ALL_FILES), separator
    )
    rules = CsvRules(
        lambda name: name, parse_field, repeats_any, separator=separator, arrange=list
    )
    parsed = parse_records(records, rules)
    if skipped := parsed.skipped.first():
        raise HeaderError(f"{skipped[FILE]} cannot be read: {skipped.skip_reason}.")
    rejected = measure(parsed.rejected)
    if rejected.n_rows or rejected_to:
        rejected_to = rejected_to or scratch_folder(spark)
        rejected.frame.write.parquet(rejected_to)
    if rejected.n_rows:
        logger.warning(
            "%d records of %s were set aside in %s.", rejected.n_rows, path, rejected_to
        )
    return parsed.rows.drop(FILE)
