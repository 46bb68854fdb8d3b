"""Single-row control totals and counts, each computed in one pass over a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.columns import any_null, quote
from spendloom.operators.materiality import merge_summaries


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum each decimal column, keeping its name. A column with no non-null values sums to null."""
    return df.agg(*amounts.sum_columns(*columns))


def grand_total(columns: Sequence[str]) -> Column:
    """Build an aggregate expression for the combined sum of decimal ``columns``, treating nulls as 0."""
    return amounts.total(sum(F.zeroifnull(quote(name)) for name in columns))


def measure_key_uniqueness(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``n_rows``, ``n_keys`` (the exact count of distinct keys with no nulls) and any extra ``aggregates``."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*key).alias("n_keys"),
        *aggregates,
    )


def count_rows_with_nulls(columns: Sequence[str]) -> Column:
    """Build an aggregate expression that counts rows with a null in any of ``columns``."""
    return F.count_if(any_null(columns))


def filter_impact(df: DataFrame, condition: Column) -> DataFrame:
    """Count the input rows and how many the filter ``condition`` keeps and removes."""
    counts_df = df.agg(
        F.count("*").alias("total_original"),
        F.count_if(condition).alias("total_filtrado"),
    )
    return counts_df.withColumn(
        "filas_eliminadas", F.col("total_original") - F.col("total_filtrado")
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count in a column named after its key in ``tables``."""
    return merge_summaries(
        *(df.agg(F.count("*").alias(name)) for name, df in tables.items())
    )
