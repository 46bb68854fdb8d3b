"""Compare the four pipeline routes on a single extract in the first layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.layout import (
    MEASURES,
    RAW_LINE_KEY,
    SHORT_MEASURE_NAMES,
    SOURCE_KEY,
    YEAR,
)
from spendloom.operators.reshape import union_all
from spendloom.operators.totals import measure_key_uniqueness, count_rows_with_nulls
from spendloom.plans import gold, silver, star
from spendloom.plans.history import with_bronze_names


def compute_totals_by_route(raw: DataFrame) -> DataFrame:
    """Compute each route's total per year and measure.

    Silver retains every numeric value, so it is the baseline for comparison. The star schema has no amount
    type for the annual commitment, and uses it as a fallback when a key has no monthly commitment.
    """
    renamed = with_bronze_names(raw)
    long_tables = {
        "silver": silver.silver_fact(renamed).select(
            YEAR, F.col("tipo_metrica").alias("measure"), "monto"
        ),
        "unified": _sum_by_measure(gold.build_unified_gold(raw).accepted),
        "staged": _sum_by_measure(gold.staged_gold(raw).accepted),
        "star": star.fact_amounts(renamed).select(
            YEAR, F.lower("tipo_monto").alias("measure"), "monto"
        ),
    }
    combined = union_all(
        table.withColumnRenamed("monto", route) for route, table in long_tables.items()
    )
    return combined.groupBy(YEAR, "measure").agg(
        *(amounts.sum_or_zero(route).alias(route) for route in long_tables)
    )


def _sum_by_measure(gold_table: DataFrame) -> DataFrame:
    sums = (
        amounts.total(SHORT_MEASURE_NAMES.get(measure, measure)).alias(measure)
        for measure in MEASURES
    )
    return (
        gold_table.groupBy(YEAR)
        .agg(*sums)
        .unpivot(YEAR, [*MEASURES], "measure", "monto")
    )


def profile_candidate_keys(raw: DataFrame) -> DataFrame:
    """Report uniqueness and null counts for the source key, the line key and the two hash keys."""
    candidates = [
        ("raw", raw, [SOURCE_KEY]),
        ("raw", raw, RAW_LINE_KEY),
        (gold.GOLD, gold.staged_gold(raw).accepted, [gold.SUPER_ID]),
        (gold.UNIFIED_GOLD, gold.build_unified_gold(raw).accepted, [gold.SUPER_ID]),
    ]
    report = union_all(_compute_key_stats(*candidate) for candidate in candidates)
    return report.withColumn("is_primary_key", F.col("n_rows") == F.col("n_keys"))


def _compute_key_stats(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    stats = measure_key_uniqueness(
        df, key_columns, count_rows_with_nulls(key_columns).alias("n_null_rows")
    )
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.lit(", ".join(key_columns)).alias("key_columns"),
        "*",
    )
