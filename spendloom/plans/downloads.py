"""Compare published periods with the download folders to find those that still need fetching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.operators.duplicates import distinct_on
from spendloom.operators.joins import lookup_join
from spendloom.plans.catalog import get_valid_dataset_responses, map_periods
from spendloom.sources.warehouse import Warehouse

CURRENT_MAP = "current_resource_map"
MISSING_PERIODS = "missing_periods"

# File name template for a downloaded period.
TARGET_FILE = "saldos_%s.csv"
EXTENSION = ".csv"


def build_current_resource_map(responses: DataFrame) -> DataFrame:
    """Map each period to its resource, using the latest valid response for each dataset."""
    newest_first = [F.desc("requested_at"), F.desc("request_id")]
    return map_periods(
        distinct_on(get_valid_dataset_responses(responses), ["dataset"], newest_first)
    )


def compute_period_coverage(resource_map: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the count and total size of the dataset's CSV files whose names contain each period.

    To avoid comparing every file with every period of its dataset, each file name is exploded into the
    few substrings that match some period's first character and length, which are then equi-joined.
    ``resource_map`` is read twice.
    """
    period = F.col("period")
    pattern = F.struct(
        F.substring(period, 1, 1).alias("initial"), F.length(period).alias("length")
    )
    patterns = resource_map.groupBy("dataset").agg(
        F.collect_set(pattern).alias("shapes")
    )
    file_name = F.col("file_name")
    stems = listing.filter(file_name.endswith(EXTENSION)).select(
        "dataset",
        "size_bytes",
        F.left(file_name, F.length(file_name) - len(EXTENSION)).alias("stem"),
    )
    candidates = F.array_distinct(
        F.flatten(
            F.transform(
                "shapes", lambda pattern: _candidate_substrings(F.col("stem"), pattern)
            )
        )
    )
    file_stats = (
        lookup_join(stems, patterns, ["dataset"])
        .select("dataset", "size_bytes", F.explode(candidates).alias("period"))
        .groupBy("dataset", "period")
        .agg(
            F.count("*").alias("n_files"), (F.sum("size_bytes") / 1e6).alias("size_mb")
        )
    )
    coverage = resource_map.join(file_stats, ["dataset", "period"], "left").fillna(
        0, ["n_files", "size_mb"]
    )
    return coverage.withColumn("present", F.col("n_files") > 0)


def _candidate_substrings(stem: Column, pattern: Column) -> Column:
    """Return the substrings of ``stem`` with the first character and length given by ``pattern``."""
    substrings = F.transform(
        F.sequence(F.lit(1), F.length(stem) + 1),
        lambda start: F.substr(stem, start, pattern["length"]),
    )
    return F.filter(
        substrings,
        lambda s: s.startswith(pattern["initial"]) & (F.length(s) == pattern["length"]),
    )


def plan_downloads(
    responses: DataFrame,
    listing: DataFrame,
    warehouse: Warehouse,
    *,
    rediscover: bool = False,
) -> DataFrame:
    """Write and return the periods with no downloaded file, each with its URL and target file name.

    The resource map is saved as JSON and reused by later runs unless ``rediscover`` is set.
    """
    if rediscover or warehouse.current(CURRENT_MAP) is None:
        warehouse.write_table(
            CURRENT_MAP, build_current_resource_map(responses), file_format="json"
        )
    missing = compute_period_coverage(warehouse.read(CURRENT_MAP), listing).filter(
        "NOT present"
    )
    target = F.format_string(TARGET_FILE, "period").alias("target_file")
    return warehouse.write_table(
        MISSING_PERIODS,
        missing.select("dataset", "period", "resource_id", "url", target),
    )
