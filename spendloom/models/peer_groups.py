"""K-means clustering of spending units into peer groups with similar budget allocations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.columns import array_of, sum_of
from spendloom.functions.text import trimmed_or_null
from spendloom.layout import UNIT, Layout
from spendloom.operators.cleaning import parse_amounts
from spendloom.runtime import measure

# The top-level codes of the expense classification.
EXPENSE_GROUPS = ("1", "2", "3", "4", "5", "6", "7")
SHARE_COLUMNS = tuple(f"share_{group}" for group in EXPENSE_GROUPS)

CLUSTER_COLUMN = "cluster_no"


def compute_budget_shares(raw_df: DataFrame) -> DataFrame:
    """Compute each unit's budget share per expense group across all years.

    Only positive amounts are counted, and units with no positive budget are excluded.
    """
    pim_columns = Layout.of(raw_df.columns).only(["pim"]).amount_names
    lines_df = raw_df.select(
        trimmed_or_null(UNIT).alias(UNIT),
        F.trim("generica").alias("generica"),
        *pim_columns,
    )
    lines_df = lines_df.filter(
        F.isnotnull(UNIT) & F.col("generica").isin(*EXPENSE_GROUPS)
    )
    clipped_df = parse_amounts(
        lines_df,
        pim_columns,
        lambda name: F.greatest(amounts.number(name), amounts.zero_amount()),
    )
    budget = F.col("budget")
    group_totals = (
        F.sum(F.when(F.col("generica") == group, budget).otherwise(0))
        for group in EXPENSE_GROUPS
    )
    return (
        clipped_df.withColumn("budget", sum_of(pim_columns))
        .filter(budget > 0)
        .groupBy(UNIT)
        .agg(
            *(
                amounts.ratio(total, F.sum(budget)).alias(name)
                for name, total in zip(SHARE_COLUMNS, group_totals)
            )
        )
    )


def cluster_units(shares_df: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Add each unit's k-means ``cluster_no`` and its ``distance`` to the cluster centroid."""
    units = measure(shares_df)
    if units.n_rows == 0:
        return _with_centroid_distance(units.frame.withColumn(CLUSTER_COLUMN, F.lit(0)))
    features_df = units.frame.withColumn(
        "features", array_to_vector(array_of(SHARE_COLUMNS))
    )
    model = KMeans(
        k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol=CLUSTER_COLUMN
    ).fit(features_df)
    clustered_df = model.transform(features_df).drop("features")
    non_empty_clusters = {
        cluster_id for cluster_id, size in enumerate(model.summary.clusterSizes) if size
    }
    for cluster_id in sorted(set(range(k)) - non_empty_clusters):
        clustered_df = _reseed_empty_cluster(clustered_df, cluster_id)
    return _with_centroid_distance(clustered_df)


def _with_centroid_distance(clustered_df: DataFrame) -> DataFrame:
    centroids_df = clustered_df.groupBy(CLUSTER_COLUMN).agg(
        F.array(*map(F.avg, SHARE_COLUMNS)).alias("centre")
    )
    squared_diffs = (
        (F.col(name) - F.col("centre")[index]) ** 2
        for index, name in enumerate(SHARE_COLUMNS)
    )
    joined_df = clustered_df.join(F.broadcast(centroids_df), CLUSTER_COLUMN)
    return joined_df.select(
        UNIT,
        *SHARE_COLUMNS,
        CLUSTER_COLUMN,
        F.sqrt(sum(squared_diffs)).alias("distance"),
    )


def _reseed_empty_cluster(clustered_df: DataFrame, cluster_id: int) -> DataFrame:
    """Reassign the unit farthest from its centroid, and any with identical shares, to an empty cluster.

    Only clusters with multiple distinct share vectors are considered, so no other cluster becomes empty.
    """
    share_vector = array_of(SHARE_COLUMNS)
    splittable_df = (
        clustered_df.groupBy(CLUSTER_COLUMN)
        .agg(F.count_distinct(share_vector).alias("profiles"))
        .filter("profiles > 1")
    )
    farthest_unit = (
        _with_centroid_distance(clustered_df)
        .join(F.broadcast(splittable_df), CLUSTER_COLUMN)
        .orderBy(F.desc("distance"), UNIT)
        .first()
    )
    if farthest_unit is None:
        return clustered_df
    should_reassign = share_vector == F.lit(
        [farthest_unit[name] for name in SHARE_COLUMNS]
    )
    return clustered_df.withColumn(
        CLUSTER_COLUMN,
        F.when(should_reassign, cluster_id).otherwise(F.col(CLUSTER_COLUMN)),
    )
