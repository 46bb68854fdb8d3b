"""Sort, number and rank rows without moving a large table into a single partition.

Strings sort by code point, and null sorts as the largest value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.operators.joins import null_safe_lookup_join
from spendloom.runtime import checkpoint, measure, get_max_rows_per_task

# An aggregate function that can merge its own partial results, such as sum or max, and its input expression.
RunningAggregate = tuple[Callable[[str], Column], Column]


def sort_order(keys: Sequence[str]) -> list[Column]:
    """Build sort expressions from column names; a leading ``-`` means descending."""
    return [
        F.desc_nulls_first(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in keys
    ]


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ``df`` by ``keys``, given in :func:`sort_order` syntax."""
    return df.orderBy(*sort_order(keys))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if no order is given."""
    return (sort_report(df, order_by) if order_by else df).limit(n)


def cluster_by(
    df: DataFrame, keys: Sequence[str], n_files: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` so that each output file covers its own range of ``keys``.

    This enables file skipping based on Parquet statistics. The input partition ID breaks ties, so a
    hot key is spread over several adjacent files instead of one oversized file.
    """
    partition_exprs = [*sort_order(keys), F.col("_origin")]
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = (
        tagged_df.repartitionByRange(n_files, *partition_exprs)
        if n_files
        else tagged_df.repartitionByRange(*partition_exprs)
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*sort_order(keys))


def with_surrogate_ids(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive surrogate IDs beginning at ``start``. ``order_by`` must uniquely identify a row."""
    numbered_df = with_preceding_sum(df, order_by, F.lit(1), "_before")
    return numbered_df.withColumn(
        output_column, (F.col("_before") + start).cast("int")
    ).drop("_before")


def with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's rank in its ``within`` group: 1 plus the number of rows that sort strictly earlier.

    Only distinct sort values are ranked, so tied rows collapse into one. ``df`` is read twice.
    """
    join_keys = [*within, *(key.removeprefix("-") for key in order_by)]
    tie_counts_df = df.groupBy(*join_keys).agg(F.count("*").alias("_tied"))
    ranked_df = with_preceding_sum(
        tie_counts_df, order_by, F.col("_tied"), "_before", within
    )
    return null_safe_lookup_join(
        df,
        ranked_df.select(*join_keys, (F.col("_before") + 1).alias(output_column)),
        join_keys,
    )


def with_preceding_sum(
    df: DataFrame,
    order_by: Sequence[str],
    weight: Column,
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of ``weight`` per ``within`` group, excluding the current row."""
    return with_preceding_aggregates(
        df, order_by, {output_column: (F.sum, weight)}, within
    ).fillna({output_column: 0})


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows of each ``within`` group; the first row gets null.

    Rows are split into range partitions of bounded size. The window is evaluated on each partition
    independently, seeded with the aggregates of the preceding partitions.
    """
    sized_df = measure(df)
    n_partitions = math.ceil(sized_df.n_rows / get_max_rows_per_task(df.sparkSession))
    inputs_df = sized_df.frame.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    range_keys = ["_range", *within]

    def apply_window(
        source_df: DataFrame, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_order(sort_keys))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return source_df.withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )

    if n_partitions <= 1:
        partitioned_df = inputs_df.coalesce(1).withColumn(
            "_range", F.spark_partition_id()
        )
        return apply_window(partitioned_df, range_keys, order_by).drop("_range")

    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    partitioned_df = inputs_df.repartitionByRange(
        n_partitions, *sort_order([*within, *order_by])
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy(*range_keys).agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
    )
    # Seed each partition with the preceding partitions' aggregates, as an extra row per group that sorts first.
    seeds_df = apply_window(totals_df, within, ["_range"]).withColumn(
        "_carried", F.lit(True)
    )
    union_df = partitioned_df.unionByName(
        seeds_df, allowMissingColumns=True
    ).repartitionById(n_partitions, "_range")
    return (
        apply_window(union_df, range_keys, ["_carried", *order_by])
        .filter("_carried IS NULL")
        .drop("_range", "_carried")
    )
