"""Exact data profiles with one row per column.

The table is unpivoted into cells and aggregated by column. This keeps the generated code small
regardless of table width, and each task shuffles only one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.columns import (
    array_of,
    literal_array,
    create_literal_df,
    filter_wide,
)
from spendloom.functions.keys import row_digest
from spendloom.layout import YEAR, Layout

CELL_COLUMN = "cell"
POSITION_COLUMN = "place"


def unpivot_cells(
    df: DataFrame, columns: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot to one row per cell, with ``id_columns``, ``place`` (the index in ``columns``) and ``cell``."""
    return df.select(
        *id_columns, F.posexplode(array_of(columns)).alias(POSITION_COLUMN, CELL_COLUMN)
    )


def aggregate_per_column(
    cells_df: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate cells by column position, adding ``column_name`` and, for amount columns, ``measure`` and ``anio``.

    Columns with no cells still get a row, with null aggregates.
    """
    amount_metadata = {
        column.name: {"measure": column.measure, YEAR: column.year}
        for column in Layout.of(columns).amounts
    }
    metadata_df = create_literal_df(
        cells_df.sparkSession,
        (
            {
                POSITION_COLUMN: position,
                "column_name": name,
                **amount_metadata.get(name, {}),
            }
            for position, name in enumerate(columns)
        ),
        f"{POSITION_COLUMN}: int, column_name: string, measure: string, {YEAR}: int",
    )
    return metadata_df.join(
        cells_df.groupBy(POSITION_COLUMN).agg(*aggregates), POSITION_COLUMN, "left"
    ).drop(POSITION_COLUMN)


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, per column, all rows, values that are not plain numbers, and unparseable amounts."""
    cells_df = unpivot_cells(df, columns).withColumn(
        "not_plain", ~amounts.is_plain_number(CELL_COLUMN)
    )
    # A plain number can only be invalid if it has too many digits.
    may_be_invalid = F.col("not_plain") | (F.octet_length(CELL_COLUMN) > 16)
    profile_df = aggregate_per_column(
        cells_df,
        columns,
        F.count("*").alias("total_registros"),
        F.count_if("not_plain").alias("basura"),
        F.count_if(
            F.when(may_be_invalid, amounts.is_invalid_amount(CELL_COLUMN))
        ).alias("n_junk"),
    )
    return profile_df.drop("measure", YEAR).fillna(0)


def profile_invalid_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each unparseable amount string with its cell count and the columns it occurs in."""
    invalid_cells_df = unpivot_cells(
        filter_wide(df, amounts.has_invalid_amount(columns)), columns
    ).filter(amounts.is_invalid_amount(CELL_COLUMN))
    column_name = literal_array(columns, "string")[F.col(POSITION_COLUMN)]
    return invalid_cells_df.groupBy(F.col(CELL_COLUMN).alias("junk_text")).agg(
        F.count("*").alias("n_cells"),
        F.sort_array(F.collect_set(column_name)).alias("column_names"),
    )


def column_completeness(df: DataFrame) -> DataFrame:
    """Report null, empty and space-padded value counts and the maximum length for each string column.

    An extra ``*`` summary row counts the rows with at least one such value.
    """
    issue_bits = {"n_null": 1, "n_empty": 2, "n_padded": 4}

    def get_issue_flag(cell: Column) -> Column:
        whitespace_flag = F.when(F.trim(cell) == "", issue_bits["n_empty"]).otherwise(
            issue_bits["n_padded"]
        )
        is_empty_or_padded = (cell == "") | cell.startswith(" ") | cell.endswith(" ")
        return (
            F.when(cell.isNull(), issue_bits["n_null"])
            .when(is_empty_or_padded, whitespace_flag)
            .otherwise(0)
        )

    def count_flagged(flags_column: str, bit: int) -> Column:
        return F.sum(F.when(F.col(flags_column).bitwiseAND(bit) > 0, F.col("n")))

    row_flags = F.aggregate(
        "cells", F.lit(0), lambda acc, cell: acc.bitwiseOR(get_issue_flag(cell))
    )
    flag_counts_df = (
        df.select(array_of(df.columns).alias("cells"))
        .withColumn("row_flaws", row_flags)
        .select("row_flaws", F.posexplode("cells").alias(POSITION_COLUMN, CELL_COLUMN))
        .groupBy(
            POSITION_COLUMN,
            "row_flaws",
            get_issue_flag(F.col(CELL_COLUMN)).alias("cell_flaw"),
        )
        .agg(F.count("*").alias("n"), F.max(F.length(CELL_COLUMN)).alias("max_length"))
    )
    profile_df = aggregate_per_column(
        flag_counts_df,
        df.columns,
        F.sum("n").alias("n_rows"),
        F.max("max_length").alias("max_length"),
        *(
            count_flagged("cell_flaw", bit).alias(name)
            for name, bit in issue_bits.items()
        ),
        *(
            count_flagged("row_flaws", bit).alias(f"row_{name}")
            for name, bit in issue_bits.items()
        ),
    )
    is_summary = F.grouping("column_name") == 1
    issue_counts = (
        F.when(is_summary, F.max(f"row_{name}")).otherwise(F.max(name)).alias(name)
        for name in issue_bits
    )
    report_df = profile_df.rollup("column_name").agg(
        F.max("n_rows").alias("n_rows"),
        *issue_counts,
        F.max("max_length").alias("max_length"),
    )
    return report_df.fillna(
        {"column_name": "*", "n_rows": 0, **dict.fromkeys(issue_bits, 0)}
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Sum and count the numeric values per amount column, and per measure across all years.

    With no numeric values, a column's total is null, while a measure's subtotal (null ``anio``) is 0.
    """
    columns = Layout.of(df.columns).amount_names
    parsed_df = unpivot_cells(df, columns).withColumn(
        CELL_COLUMN, amounts.number(CELL_COLUMN)
    )
    yearly_df = aggregate_per_column(
        parsed_df,
        columns,
        F.sum(CELL_COLUMN).alias("total"),
        F.count(CELL_COLUMN).alias("n_numbers"),
    )
    total = F.when(F.grouping(YEAR) == 1, amounts.sum_or_zero("total")).otherwise(
        amounts.total("total")
    )
    return yearly_df.groupingSets(
        [["measure", YEAR], ["measure"]], "measure", YEAR
    ).agg(
        total.alias("total"),
        F.coalesce(F.sum("n_numbers"), F.lit(0)).alias("n_numbers"),
    )


def duplicate_overstatement(df: DataFrame) -> DataFrame:
    """Compare each amount column's total before and after removing exact duplicate rows."""
    columns = Layout.of(df.columns).amount_names
    row_counts_df = df.groupBy(row_digest(df.columns).alias("_digest"), *columns).agg(
        F.count("*").alias("copies")
    )
    value = F.col("value")
    n_duplicates = F.col("copies") - 1
    profile_df = aggregate_per_column(
        unpivot_cells(row_counts_df, columns, "copies").withColumn(
            "value", amounts.number(CELL_COLUMN)
        ),
        columns,
        amounts.total(value).alias("total_distinct"),
        amounts.total(F.when(n_duplicates > 0, value * n_duplicates)).alias(
            "overstated"
        ),
        F.sum(F.when(value != 0, n_duplicates)).alias("n_surplus_rows"),
    ).fillna(0)
    total_all = (
        (F.col("total_distinct") + F.col("overstated"))
        .cast(amounts.TOTAL_TYPE)
        .alias("total_all")
    )
    return profile_df.select(
        "measure", YEAR, total_all, "total_distinct", "overstated", "n_surplus_rows"
    )
