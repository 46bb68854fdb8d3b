"""Helpers for multi-column expressions and literal DataFrames.

Wide extracts have up to 151 columns, and every Column call is a round trip to the JVM. These helpers
pass a single SQL string instead, with names quoted so that dots and spaces are treated literally.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_of(columns: Sequence[str]) -> Column:
    """Combine the columns into an array, or return an empty string array if none are given."""
    return F.expr(
        f"array({', '.join(map(quote, columns))})"
        if columns
        else "CAST(array() AS ARRAY<STRING>)"
    )


def struct_of(columns: Sequence[str]) -> Column:
    """Combine the columns into a struct."""
    return F.expr(f"struct({', '.join(map(quote, columns))})")


def sum_of(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of the columns."""
    return F.expr(" + ".join(map(quote, columns)) or "0")


def any_null(columns: Sequence[str]) -> Column:
    """Check whether any of the columns is null."""
    return F.expr(" OR ".join(f"{quote(name)} IS NULL" for name in columns) or "false")


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal, converting mappings to structs."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants, such as the fixed row labels of a report."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(literal_array(rows, f"struct<{schema}>"))
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    After ``withColumn``, Spark inlines the expression into every filter that references the column.
    Generator output is not inlined.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def filter_wide(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a condition that references dozens of columns.

    Constraint propagation derives a variant of each filter for every combination of its columns aliased
    later, which never finishes for a wide condition. Filtering on a computed flag limits it to one column.
    """
    return with_column_once(df, "_keep", condition).filter("_keep").drop("_keep")
