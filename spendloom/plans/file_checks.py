"""Validate downloaded CSV files before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions import csv_text, text
from spendloom.functions.columns import with_column_once
from spendloom.operators.joins import lookup_join
from spendloom.sources.csv_records import FILE, file_headers

_ERROR_COUNT_COLUMNS = ("n_empty", "n_bad_quotes", "n_long", "n_short")


def build_header_report(records: DataFrame) -> DataFrame:
    """Return one row per header field, with its normalized names, output position and name collision flag."""
    fields = file_headers(records).select(
        FILE, F.posexplode("raw_names").alias("place", "raw_name")
    )
    normalized = fields.select(
        FILE,
        (F.col("place") + 1).alias("field_no"),
        "raw_name",
        text.snake_name(F.col("raw_name")).alias("snake_name"),
        text.simple_name(F.col("raw_name")).alias("simple_name"),
    ).withColumn("has_year", F.col("snake_name").rlike(text.FOUR_DIGITS))
    position_window = Window.partitionBy(FILE).orderBy(
        "has_year", F.when(F.col("has_year"), F.col("snake_name")), "field_no"
    )
    return normalized.withColumns(
        {
            "stored_no": F.row_number().over(position_window),
            "collides": F.count("*").over(Window.partitionBy(FILE, "snake_name")) > 1,
        }
    )


def validate_files(records: DataFrame) -> DataFrame:
    """Count the records in each file that are empty, truncated, invalid UTF-8 or have the wrong field count.

    The ``verdict`` is ``not_csv`` for a saved web page, otherwise ``no_data``, ``damaged`` or ``ok``.
    """
    headers = file_headers(records).select(
        FILE,
        "header_no",
        F.size("raw_names").alias("n_fields"),
        F.col("header").startswith("<").alias("is_page"),
    )
    record = F.col("raw_record")
    is_data = F.col("record_no") > F.col("header_no")
    fields = csv_text.split_fields(csv_text.lossy_text(record))
    parsed = with_column_once(lookup_join(records, headers, [FILE]), "fields", fields)
    error_type = (
        F.when(F.length(record) == 0, "n_empty")
        .when(csv_text.has_odd_quotes(F.element_at("fields", -1)), "n_bad_quotes")
        .when(F.size("fields") > F.col("n_fields"), "n_long")
        .when(F.size("fields") < F.col("n_fields"), "n_short")
    )
    counts = (
        parsed.withColumn("flaw", F.when(is_data, error_type))
        .groupBy(FILE, "n_fields", "is_page")
        .agg(
            F.count_if(is_data).alias("n_records"),
            *(
                F.count_if(F.col("flaw") == name).alias(name)
                for name in _ERROR_COUNT_COLUMNS
            ),
            F.count_if(is_data & ~csv_text.is_utf8(record)).alias("n_bad_utf8"),
        )
    )
    status = (
        F.when(F.col("is_page"), "not_csv")
        .when(F.col("n_records") == F.col("n_empty"), "no_data")
        .when(
            F.greatest("n_bad_quotes", "n_long", "n_short", "n_bad_utf8") > 0, "damaged"
        )
        .otherwise("ok")
    )
    return counts.withColumn("verdict", status).drop("is_page")
