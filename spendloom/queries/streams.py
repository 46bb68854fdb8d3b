"""Queries that backfill the streaming jobs from the logs in a data directory, stopping once caught up."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendloom.layout import Layout
from spendloom.plans.dimensions import build_dimensions
from spendloom.sources.parquet import read_table
from spendloom.sources.warehouse import Warehouse
from spendloom.streaming.backfill import backfill
from spendloom.streaming.current_totals import CURRENT_TOTALS, track_current_totals
from spendloom.streaming.daily_quality import DAILY_QUALITY, monitor_daily_quality
from spendloom.streaming.fact_feed import STREAMED_FACT, feed_fact
from spendloom.streaming.resource_registry import (
    RESOURCE_REGISTRY,
    read_registry,
    track_resources,
)

StreamingJob = Callable[[DataFrame, Warehouse], StreamingQuery]


def _run_backfill(
    events: DataFrame,
    order_by: str,
    job: StreamingJob,
    dataset: str,
    out_dir: str | None,
) -> Warehouse:
    warehouse = Warehouse(events.sparkSession, out_dir)
    backfill(
        events,
        order_by,
        f"{warehouse.root}/{dataset}/backfill",
        lambda stream: job(stream, warehouse),
    )
    return warehouse


def stream_fact_insert_ignore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a fact table from the revisions in arrival order, keeping the first amount for each key."""
    job = partial(
        feed_fact,
        dimensions=build_dimensions(read_table(spark, data_dir, "spend_bronze")),
    )
    revisions = read_table(spark, data_dir, "spend_revisions")
    return _run_backfill(revisions, "arrival_id", job, STREAMED_FACT, out_dir).read(
        STREAMED_FACT
    )


def stream_current_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each unit's totals for the latest year, using the latest revision of each budget line."""
    revisions = read_table(spark, data_dir, "spend_revisions")
    job = partial(track_current_totals, year=Layout.of(revisions.columns).years[-1])
    return _run_backfill(revisions, "arrival_id", job, CURRENT_TOTALS, out_dir).read(
        CURRENT_TOTALS
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain counts of received, late, invalid, missing-key and duplicate rows per publication day."""
    revisions = read_table(spark, data_dir, "spend_revisions")
    return _run_backfill(
        revisions, "arrival_id", monitor_daily_quality, DAILY_QUALITY, out_dir
    ).read(DAILY_QUALITY)


def stream_resource_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track when each resource was first and last seen in the catalog."""
    responses = read_table(spark, data_dir, "catalog_responses")
    return read_registry(
        _run_backfill(
            responses, "request_id", track_resources, RESOURCE_REGISTRY, out_dir
        )
    )
