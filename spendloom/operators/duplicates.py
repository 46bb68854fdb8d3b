"""Duplicate key detection and deduplication.

All operators aggregate map-side before shuffling to tolerate skew, so a hot key with a third of all
rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import quote
from spendloom.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    null_safe_lookup_join,
)
from spendloom.operators.ordering import preview, sort_order, sort_report, with_rank
from spendloom.runtime import SizedDataFrame, checkpoint, measure

DUPLICATE_COUNT_COLUMN = "repeticiones"


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``repeticiones``. Nulls compare equal."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias(DUPLICATE_COUNT_COLUMN))
        .filter(F.col(DUPLICATE_COUNT_COLUMN) > 1)
    )


def rank_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rank and sort duplicate keys by descending count. Ties share the same ``repeat_rank``."""
    ranked_df = with_rank(
        checkpoint(find_duplicate_keys(df, key)),
        [f"-{DUPLICATE_COUNT_COLUMN}"],
        "repeat_rank",
    )
    return sort_report(ranked_df, ["repeat_rank", *key])


def top_duplicate_keys(df: DataFrame, key: Sequence[str], k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent duplicate keys, breaking ties by ascending key."""
    return preview(
        find_duplicate_keys(df, key), k, [f"-{DUPLICATE_COUNT_COLUMN}", *key]
    )


def rows_with_duplicate_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows whose key is non-null and duplicated."""
    return lookup_join(df, find_duplicate_keys(df, key).select(*key), key, "left_semi")


def preview_duplicates(df: DataFrame, key: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows of :func:`rows_with_duplicate_key` in key order, joining at most ``n`` keys."""
    first_keys_df = preview(find_duplicate_keys(df, key).dropna(), n, key)
    return preview(df.join(F.broadcast(first_keys_df), [*key], "left_semi"), n, key)


def with_key_count(
    df: DataFrame, key: Sequence[str], count_column: str = "repeticiones_id"
) -> DataFrame:
    """Add a column with the row count for each row's key. Nulls compare equal."""
    duplicate_keys_df = find_duplicate_keys(df, key).withColumnRenamed(
        DUPLICATE_COUNT_COLUMN, count_column
    )
    return null_safe_lookup_join(df, duplicate_keys_df, key, "left").fillna(
        {count_column: 1}
    )


def find_grain_violations(
    df: DataFrame, key: str, columns: Sequence[str], order_by: Sequence[str], k: int = 5
) -> DataFrame:
    """Return all rows for the top ``k`` duplicate keys, to help diagnose why the key is not unique.

    The output contains the key, ``columns``, the key's row count and a ``sort_rank`` ordered by the key
    and then ``order_by``. A null key can count towards the top ``k`` but contributes no rows.
    """
    top_keys_df = top_duplicate_keys(df, [key], k).withColumnRenamed(
        DUPLICATE_COUNT_COLUMN, "repeticiones_id"
    )
    required_columns = dict.fromkeys(
        [key, *columns, *(name.removeprefix("-") for name in order_by)]
    )
    duplicates_df = checkpoint(
        df.select(*required_columns).join(F.broadcast(top_keys_df), key)
    )
    ranked_df = with_rank(duplicates_df, [key, *order_by], "sort_rank").withColumn(
        "_origin", F.spark_partition_id()
    )
    return ranked_df.orderBy("sort_rank", "_origin").select(
        key, *columns, "repeticiones_id", "sort_rank"
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``. Nulls compare equal."""
    return df.selectExpr(*map(quote, columns)).distinct()


def distinct_on(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``. Nulls compare equal.

    Spark optimizes a ``row_number() = 1`` filter into a window group limit before and after the shuffle,
    so each input partition shuffles only one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def most_common_per_key(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the most frequent combination of ``columns`` per key, breaking ties by ascending value."""
    counts_df = df.groupBy(*key, *columns).agg(F.count("*").alias("_rows"))
    return distinct_on(counts_df, key, sort_order(["-_rows", *columns])).drop("_rows")


def filter_new_rows(
    incoming: SizedDataFrame, existing_df: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``incoming`` whose key is not in ``existing_df``.

    Keys must be unique and non-null in both inputs. A small incoming batch is broadcast to prefilter
    the existing keys, so the target table is scanned but not shuffled.
    """
    if existing_df is None:
        return incoming.frame
    existing_keys_df = prefilter_by_keys(existing_df.select(*key), incoming, key)
    return incoming.frame.join(existing_keys_df, [*key], "left_anti").select(
        *incoming.frame.columns
    )


def insert_ignore(
    incoming_df: DataFrame,
    existing_df: DataFrame | None,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the rows to append: the first incoming row for each key not already in ``existing_df``."""
    deduplicated_df = distinct_on(incoming_df, key, order_by)
    return (
        deduplicated_df
        if existing_df is None
        else filter_new_rows(measure(deduplicated_df), existing_df, key)
    )
