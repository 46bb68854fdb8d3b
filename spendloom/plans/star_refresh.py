"""Refresh a stored star schema with batches of revised budget lines.

Bronze, the dimensions and the fact table form one dataset here, so each batch is applied atomically.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.keys import fact_key
from spendloom.layout import SOURCE_KEY, YEAR
from spendloom.operators.cleaning import validate_rows
from spendloom.plans.dimensions import DIMENSIONS, append_members
from spendloom.plans.ingest import BRONZE
from spendloom.plans.revisions import CHANGE_KIND, merge_into
from spendloom.plans.star import FACT, FACT_KEY, GRAIN, Star, star_fact, write_star
from spendloom.runtime import run_concurrently
from spendloom.sources.warehouse import Warehouse

REFRESHED_STAR = "refreshed_star"
INITIAL_FACT = "first_fact"


def initialize_star(
    bronze: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> None:
    """Publish bronze and its star schema if not yet published. The initial fact table is retained as ``first_fact``."""
    if warehouse.current(REFRESHED_STAR) is None:
        with warehouse.publish(REFRESHED_STAR) as release:
            write_star(release, release.write(BRONZE, bronze), strict=strict)
            release.tables[INITIAL_FACT] = release.tables[FACT]


def refresh_star(
    revisions: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> Star:
    """Merge revisions into bronze, append new dimension members, and rebuild the fact table with the stored IDs.

    A revision can lower or remove an amount, or change which line takes precedence for a source key, so
    amounts are recomputed rather than updated in place. The refresh is idempotent.
    """
    with warehouse.publish(REFRESHED_STAR, update=True) as release:
        merged = merge_into(release, revisions, strict=strict)
        # The dimensions already contain the keys of unchanged rows. Those rows are in separate files, which the scan skips.
        revised = merged.filter(F.col(CHANGE_KIND) != "kept")
        dimension_tables = run_concurrently(
            release.spark,
            *(
                partial(append_members, release, dimension, revised)
                for dimension in DIMENSIONS
            ),
        )
        fact = star_fact(
            validate_rows(merged, [SOURCE_KEY]).accepted,
            dict(zip(DIMENSIONS, dimension_tables)),
            merged,
        )
        release.write(FACT, fact, partition_by=[YEAR])
        star = Star.of(release)
        star.verify_keys()
    return star


def diff_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per key in either fact table, with ``old_monto``, marked inserted, deleted, updated or kept.

    The fact key is an incompressible hash of the grain, so rows are matched on the grain columns and hashed
    afterwards. Repartitioning by source key co-locates its facts, at most one per year and amount type.
    """
    value_columns = [name for name in new.columns if name not in (FACT_KEY, *GRAIN)]
    is_new = F.col("is_new")

    def aggregate_version(condition: Column) -> Column:
        return F.when(
            F.bool_or(condition),
            F.struct(
                *(
                    F.max(F.when(condition, F.col(name))).alias(name)
                    for name in value_columns
                )
            ),
        )

    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    grouped = combined.drop(FACT_KEY).repartition(SOURCE_KEY).groupBy(*GRAIN)
    version_pairs = grouped.agg(
        aggregate_version(~is_new).alias("old"), aggregate_version(is_new).alias("new")
    )
    change_kind = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .when(F.col("old") == F.col("new"), "kept")
        .otherwise("updated")
    )
    row_struct = F.coalesce("new", "old").withField("monto", F.col("new.monto"))
    diff = version_pairs.withColumn("row", row_struct).select(
        fact_key(GRAIN).alias(FACT_KEY), *GRAIN, "row.*", "old", "new"
    )
    return diff.select(
        *new.columns,
        F.col("old.monto").alias("old_monto"),
        change_kind.alias("change_kind"),
    )
