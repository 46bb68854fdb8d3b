"""Upsert revised budget lines into the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import struct_of
from spendloom.layout import LINE_KEY, SOURCE_KEY
from spendloom.operators.cleaning import validate_rows
from spendloom.operators.duplicates import distinct_on
from spendloom.operators.joins import bloom_split, null_safe_lookup_join
from spendloom.operators.reshape import union_all
from spendloom.plans.ingest import BRONZE
from spendloom.plans.rejects import quarantine_rows
from spendloom.runtime import SizedDataFrame, checkpoint, measure
from spendloom.sources.warehouse import Release, Warehouse

REJECTED_REVISIONS = "rejected_revisions"
CHANGE_KIND = "change_kind"


def newest_versions(revisions: DataFrame) -> DataFrame:
    """Return the latest row per line by ``published_at`` (nulls are oldest), breaking ties by latest arrival."""
    return distinct_on(
        revisions, LINE_KEY, [F.desc_nulls_last("published_at"), F.desc("arrival_id")]
    )


def merge_revisions(target: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return ``target`` with all rows of each revised line replaced by that line's latest version.

    Merged rows retain ``published_at`` and ``arrival_id`` for comparison with later batches, so the
    result is independent of batch order. ``change_kind`` is ``kept``, ``updated`` or ``inserted``,
    always relative to the table before any merge. Unchanged rows are filtered but never sorted.
    """
    if CHANGE_KIND not in target.columns:
        target = target.withColumn(CHANGE_KIND, F.lit("kept"))
    change_kind = F.col(CHANGE_KIND)
    versions = union_all(
        [target.filter(change_kind != "kept"), revisions.drop("landed_at")]
    )
    latest_versions = checkpoint(newest_versions(versions).drop(CHANGE_KIND))
    revised_keys = latest_versions.select(*LINE_KEY)

    original_keys = target.filter(change_kind != "inserted").select(*LINE_KEY)
    updated_keys = null_safe_lookup_join(
        original_keys, revised_keys, LINE_KEY, "left_semi"
    ).distinct()
    merged = null_safe_lookup_join(
        latest_versions,
        updated_keys.withColumn(CHANGE_KIND, F.lit("updated")),
        LINE_KEY,
        "left",
    )
    unchanged = _exclude_lines(
        target.filter(change_kind == "kept"), measure(revised_keys)
    )
    return union_all([unchanged, merged.fillna({CHANGE_KIND: "inserted"})])


def _exclude_lines(df: DataFrame, line_keys: SizedDataFrame) -> DataFrame:
    """Anti-join against ``line_keys``. If it is too large to broadcast, shuffle only Bloom filter matches from ``df``."""
    if line_keys.fits_broadcast:
        join_condition = struct_of(LINE_KEY) == F.col("_line")
        return df.join(
            F.broadcast(line_keys.compact.select(struct_of(LINE_KEY).alias("_line"))),
            join_condition,
            "left_anti",
        )
    candidates, unmatched = bloom_split(df, line_keys, LINE_KEY)
    return union_all(
        [
            unmatched,
            null_safe_lookup_join(candidates, line_keys.frame, LINE_KEY, "left_anti"),
        ]
    )


def upsert_revisions(
    revisions: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Upsert a batch of revisions into the published bronze table and return the updated table."""
    with warehouse.publish(BRONZE, update=True) as release:
        return merge_into(release, revisions, strict=strict)


def merge_into(
    release: Release, revisions: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Merge revisions into a draft release's bronze table, quarantining rows with invalid amounts or no source key."""
    accepted, rejected = validate_rows(revisions, [SOURCE_KEY])

    def write_merged() -> None:
        release.write(BRONZE, merge_revisions(release.read(BRONZE), accepted))

    quarantine_rows(
        release, rejected, write_merged, strict=strict, table=REJECTED_REVISIONS
    )
    return release.read(BRONZE)
