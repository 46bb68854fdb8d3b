"""Session configuration, the shared scratch directory, checkpoints and concurrent Spark actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from spendloom.errors import SpendloomError
from spendloom.functions.columns import quote

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.spendloom.broadcastBytes"
ROWS_PER_TASK = "spark.spendloom.rowsPerTask"

_CONCURRENT_ACTIONS = 8
_BYTES_PER_TASK = 64 * 1024 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The jobs also run on any other session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every expression dominates planning time on wide tables.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The jobs run many similar plans, and the codegen cache holds only 100 entries by default.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # With a per-session class loader, tasks resolve every class name over the network during compilation.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName("spendloom").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should process for one join key or sort range."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting within a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise SpendloomError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="spendloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/spendloom-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use this instead of :func:`checkpoint` for iterative state.

    A checkpoint retains its plan's size estimate. A loop that self-joins its state squares that estimate
    on every iteration, until arithmetic on it stalls the planner.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    @property
    def compact(self) -> DataFrame:
        """The DataFrame coalesced according to its size. A single partition is aggregated without a shuffle."""
        n_tasks = max(
            1,
            self.n_rows / get_max_rows_per_task(self.frame.sparkSession),
            self.n_bytes / _BYTES_PER_TASK,
        )
        return self.frame.coalesce(math.ceil(n_tasks))


def measure(
    df: DataFrame | SizedDataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
) -> SizedDataFrame:
    """Materialize ``df``, by default as a checkpoint, and collect its size metrics in the same pass."""
    if isinstance(df, SizedDataFrame):
        return df
    observation = Observation()
    materialized = store(
        df.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(_row_bytes(df)).alias("bytes"),
        )
    )
    metrics = observation.get
    return SizedDataFrame(materialized, metrics["rows"], metrics["bytes"] or 0)


def _row_bytes(df: DataFrame) -> Column:
    terms = [str(16 * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            terms.append(
                f"coalesce(octet_length(CAST({quote(field.name)} AS STRING)), 0)"
            )
    return F.expr(" + ".join(terms))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
