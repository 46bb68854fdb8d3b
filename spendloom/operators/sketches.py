"""Approximate data profiles built from mergeable sketches whose size does not grow with the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.columns import with_column_once, literal_array, quote
from spendloom.layout import YEAR, Layout
from spendloom.operators.profiling import (
    CELL_COLUMN,
    POSITION_COLUMN,
    unpivot_cells,
    aggregate_per_column,
)

# Sketches are merged in two stages so that no task receives a sketch from every input partition.
_MERGE_BUCKETS = 256


def _group_by_merge_bucket(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "_lane", *keys
    )


def estimate_column_cardinality(df: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count.

    The default sketch size gives a standard error below 1%.
    """

    def build_sketch_sql(name: str) -> str:
        # Hash the values first because the sketch ignores empty strings.
        hash_sql = f"nvl2({quote(name)}, xxhash64({quote(name)}), NULL)"
        return f"struct(count({quote(name)}) AS n, hll_sketch_agg({hash_sql}, {log2_buckets}) AS sketch)"

    partial_df = _group_by_merge_bucket(df).agg(
        F.expr(f"array({', '.join(map(build_sketch_sql, df.columns))})").alias(
            "columns"
        )
    )
    profile_df = aggregate_per_column(
        partial_df.select(F.posexplode("columns").alias(POSITION_COLUMN, CELL_COLUMN)),
        df.columns,
        F.sum("cell.n").alias("n_filled"),
        F.hll_sketch_estimate(F.hll_union_agg("cell.sketch")).alias("approx_distinct"),
    )
    return profile_df.drop("measure", YEAR).fillna(0)


def estimate_amount_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (50, 90, 99), sketch_size: int = 4096
) -> DataFrame:
    """Return the count, approximate percentiles and maximum of each amount column's positive values.

    A KLL sketch over integer cents returns values that occur in the data, regardless of magnitude. The
    default sketch size gives a normalized rank error of about 0.07%.
    """
    columns = Layout.of(df.columns).amount_names
    parsed_df = with_column_once(
        unpivot_cells(df, columns).filter(~amounts.is_zero_literal(CELL_COLUMN)),
        "value",
        amounts.number(CELL_COLUMN),
    )
    partial_df = _group_by_merge_bucket(
        parsed_df.filter("value > 0"), POSITION_COLUMN
    ).agg(
        F.count("*").alias("n"),
        F.max("value").alias("largest"),
        F.kll_sketch_agg_bigint(
            (F.col("value") * 100).cast("bigint"), sketch_size
        ).alias("sketch"),
    )
    merged_df = aggregate_per_column(
        partial_df,
        columns,
        F.sum("n").alias("n_values"),
        F.max("largest").alias("max_value"),
        F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
    )

    def estimate_percentile(percentile: int) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        return (
            (cents.cast("decimal(18,0)") / 100)
            .cast(amounts.MONEY_TYPE)
            .alias(f"p{percentile}")
        )

    return merged_df.select(
        "measure", YEAR, "n_values", *map(estimate_percentile, percentiles), "max_value"
    ).fillna({"n_values": 0})


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], one_in: int = 1000
) -> DataFrame:
    """Return each column's non-null values with a frequency of at least ``1 / one_in``, and their row counts.

    The first pass counts rows per hash bucket. Only buckets that reach the threshold can contain a
    frequent value, and each column has at most ``one_in`` of them. The second pass counts only values
    in those buckets, which gives exact counts without shuffling the long tail of rare values.
    """
    is_frequent = F.col("count") * one_in >= df.count()
    cells_df = (
        unpivot_cells(df, columns)
        .dropna()
        .withColumn("bucket", F.pmod(F.xxhash64(CELL_COLUMN), F.lit(16 * one_in)))
    )
    frequent_buckets_df = (
        cells_df.groupBy(POSITION_COLUMN, "bucket").count().filter(is_frequent)
    )
    value_counts_df = (
        cells_df.join(
            F.broadcast(frequent_buckets_df), [POSITION_COLUMN, "bucket"], "left_semi"
        )
        .groupBy(POSITION_COLUMN, CELL_COLUMN)
        .count()
    )
    return value_counts_df.filter(is_frequent).select(
        literal_array(columns, "string")[F.col(POSITION_COLUMN)].alias("column_name"),
        F.col(CELL_COLUMN).alias("key_text"),
        F.col("count").alias("approx_rows"),
    )
