"""Readers for Parquet input tables."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.sources.files import HadoopFiles

_MAX_REPARTITION_TASKS = 64


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; see :func:`read_parquet`."""
    return read_parquet(spark, table_path(data_dir, name), spread=spread)


def read_parquet(spark: SparkSession, path: str, *, spread: bool = False) -> DataFrame:
    """Read a Parquet file or directory.

    A task reads whole row groups, so a table with very few of them leaves most cores idle. Jobs
    with expensive per-row work pass ``spread`` to repartition such a table first. A table with enough
    files or row groups is never repartitioned.
    """
    files = HadoopFiles(spark)
    files.require(path)
    df = spark.read.parquet(path)
    n_partitions = min(spark.sparkContext.defaultParallelism, _MAX_REPARTITION_TASKS)
    return (
        df.repartition(n_partitions)
        if spread and _has_fewer_row_groups(path, files, n_partitions // 2)
        else df
    )


def _has_fewer_row_groups(path: str, files: HadoopFiles, threshold: int) -> bool:
    """Return whether ``path`` has fewer than ``threshold`` row groups.

    Stops reading footers once the threshold is reached. A glob is assumed to have enough row groups.
    """
    running_totals = accumulate(map(files.row_groups, files.data_files(path)))
    return files.exists(path) and all(total < threshold for total in running_totals)


def compute_listing_signature(spark: SparkSession, path: str) -> str:
    """Return a short fingerprint that changes when a file under ``path`` is added, removed or rewritten."""
    HadoopFiles(spark).require(path)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
