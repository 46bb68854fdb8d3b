"""Track when each catalog resource was first and last seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.plans.catalog import get_valid_dataset_responses, parse_resources
from spendloom.runtime import session_setting
from spendloom.sources.warehouse import Release, Warehouse

RESOURCE_REGISTRY = "resource_registry"

_RESOURCE_KEY = ("dataset", "resource_id")


def read_registry(warehouse: Warehouse) -> DataFrame:
    """Return one row per dataset and resource ID, as of the last published batch."""
    return _get_latest_state(warehouse.read(RESOURCE_REGISTRY))


def _get_latest_state(versions: DataFrame) -> DataFrame:
    """Return the latest state per resource. Each column is monotonic, so its min or max is its latest value."""
    aggregations = {"first_seen": F.min, "last_seen": F.max, "n_responses": F.max}
    return versions.groupBy(*_RESOURCE_KEY).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
