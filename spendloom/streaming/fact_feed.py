"""Incrementally load a star schema fact table from a stream of budget lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.layout import SOURCE_KEY
from spendloom.operators.cleaning import validate_rows
from spendloom.plans.dimensions import DimensionLookups, DimensionTables
from spendloom.plans.rejects import REJECTED
from spendloom.plans.star import new_facts
from spendloom.runtime import run_concurrently
from spendloom.sources.warehouse import Release, Warehouse
from spendloom.streaming.sink import publish_batches

STREAMED_FACT = "streamed_fact"


def feed_fact(
    lines: DataFrame,
    warehouse: Warehouse,
    dimensions: DimensionTables,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first amount received for each fact key, preferring monthly over annual within a line.

    Keys are deduplicated against the fact table itself, with no watermark, so a key is never
    loaded twice no matter how late a duplicate arrives.
    """
    lookups = DimensionLookups(dimensions)

    def append_new_facts(batch: DataFrame, release: Release) -> None:
        accepted, rejected = validate_rows(batch, [SOURCE_KEY])
        existing_facts = release.get(STREAMED_FACT)
        order_by = ["arrival_id", "precedence"]
        run_concurrently(
            release.spark,
            lambda: release.append(
                STREAMED_FACT, new_facts(accepted, lookups, existing_facts, order_by)
            ),
            lambda: release.append(REJECTED, rejected),
        )

    return publish_batches(
        lines, warehouse, STREAMED_FACT, append_new_facts, interval=interval
    )
