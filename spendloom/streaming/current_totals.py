"""Incrementally maintain per-unit totals from budget line revisions, including late and duplicate ones.

The totals sum the latest version of each line. A new version must retract the previous version's
contribution, which chained streaming aggregations cannot do. The latest versions are therefore
stored in a separate table, and each micro-batch applies only its deltas to the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.functions import amounts
from spendloom.layout import LINE_KEY, SOURCE_KEY, UNIT
from spendloom.operators.cleaning import validate_rows
from spendloom.operators.joins import null_safe_lookup_join
from spendloom.plans.revisions import newest_versions
from spendloom.runtime import checkpoint, run_concurrently
from spendloom.sources.warehouse import Release, Warehouse
from spendloom.streaming.sink import add_to_totals, append_versions, publish_batches

CURRENT_TOTALS = "current_totals"
LINE_VERSIONS = "line_versions"

TRACKED_MEASURES = ("pim", "devengado", "girado")


def track_current_totals(
    revisions: DataFrame,
    warehouse: Warehouse,
    year: int,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each unit's line count and its budget, accrual and payment totals for ``year``.

    Rows with invalid amounts or a null source key are ignored. Late data is never dropped.
    """
    measures = (
        amounts.screened_number(f"{measure}_{year}").alias(measure)
        for measure in TRACKED_MEASURES
    )
    versions = validate_rows(revisions, [SOURCE_KEY]).accepted.select(
        *LINE_KEY, "published_at", "arrival_id", *measures
    )
    return publish_batches(
        versions, warehouse, CURRENT_TOTALS, _apply_versions, interval=interval
    )


def _apply_versions(batch: DataFrame, release: Release) -> None:
    incoming = checkpoint(newest_versions(batch))
    stored = release.get(LINE_VERSIONS)
    if stored is None:
        new_versions, deltas = incoming, _signed_contribution(incoming, 1)
    else:
        matched = null_safe_lookup_join(
            stored, incoming.select(*LINE_KEY), LINE_KEY, "left_semi"
        )
        previous = checkpoint(newest_versions(matched))
        latest = newest_versions(previous.unionByName(incoming))
        new_versions = latest.join(
            previous.select("arrival_id"), "arrival_id", "left_anti"
        )
        deltas = _signed_contribution(latest, 1).unionByName(
            _signed_contribution(previous, -1)
        )
    run_concurrently(
        release.spark,
        lambda: append_versions(release, LINE_VERSIONS, new_versions, newest_versions),
        lambda: add_to_totals(release, CURRENT_TOTALS, deltas, [UNIT]),
    )


def _signed_contribution(versions: DataFrame, sign: int) -> DataFrame:
    measures = (
        (F.col(measure) * sign).cast(amounts.TOTAL_TYPE).alias(measure)
        for measure in TRACKED_MEASURES
    )
    return versions.select(UNIT, F.lit(sign).cast("bigint").alias("n_lines"), *measures)
