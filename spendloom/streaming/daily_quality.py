"""Compute daily data quality metrics from a stream of budget line revisions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.functions.amounts import has_invalid_amount
from spendloom.functions.dates import MICROSECOND, utc_date
from spendloom.functions.keys import row_digest
from spendloom.layout import SOURCE_KEY, Layout
from spendloom.operators.duplicates import filter_new_rows
from spendloom.operators.reshape import union_all
from spendloom.runtime import measure
from spendloom.sources.warehouse import Release, Warehouse
from spendloom.streaming.sink import add_to_totals, publish_batches

DAILY_QUALITY = "daily_quality"
SEEN_ROWS = "seen_rows"


def monitor_daily_quality(
    revisions: DataFrame,
    warehouse: Warehouse,
    *,
    late_after: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of total, late, invalid-amount and null-key rows per UTC publication date.

    ``n_redelivered`` counts duplicates of previously received rows. A digest of every distinct row is
    stored, so duplicates are detected no matter how late they arrive.
    """
    published_micros = F.unix_micros("published_at")
    landed_micros = F.unix_micros("landed_at")
    payload_columns = [
        name
        for name in revisions.columns
        if name not in ("arrival_id", "landed_at", "published_at")
    ]
    flagged = revisions.withColumn("published", published_micros).select(
        utc_date("published_at").alias("published_on"),
        row_digest(["published", *payload_columns]).alias("digest"),
        (landed_micros - published_micros > late_after // MICROSECOND).alias("is_late"),
        has_invalid_amount(Layout.of(payload_columns).amount_names).alias("is_junk"),
        F.isnull(SOURCE_KEY).alias("has_null_key"),
    )
    return publish_batches(
        flagged, warehouse, DAILY_QUALITY, _update_daily_counts, interval=interval
    )


def _update_daily_counts(flagged: DataFrame, release: Release) -> None:
    digest_counts = measure(
        flagged.groupBy("published_on", "digest").agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_late").alias("n_late"),
            F.count_if("is_junk").alias("n_junk"),
            F.count_if("has_null_key").alias("n_null_key"),
        )
    )
    new_digests = filter_new_rows(digest_counts, release.get(SEEN_ROWS), ["digest"])
    appended = release.append(SEEN_ROWS, new_digests.select("published_on", "digest"))
    # Count every row as redelivered, then subtract one for the first occurrence of each new digest.
    deltas = union_all(
        [
            digest_counts.frame.drop("digest").withColumn(
                "n_redelivered", F.col("n_rows")
            ),
            appended.select("published_on", F.lit(-1).alias("n_redelivered")),
        ]
    )
    add_to_totals(release, DAILY_QUALITY, deltas, ["published_on"])
