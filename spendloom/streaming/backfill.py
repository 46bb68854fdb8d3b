"""Backfill a streaming job by replaying a stored log in order."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendloom.errors import ConcurrentWriteError
from spendloom.operators.joins import broadcast_if_small
from spendloom.sources.files import HadoopFiles


def backfill(
    log: DataFrame,
    order_by: str,
    folder: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Replay ``log`` as a file stream, split into ``n_batches`` ranges of the integer column ``order_by``.

    A file source orders files only by modification time, so batches are staged under ``folder`` and moved
    to its inbox one at a time. ``start_query`` must return a query that terminates once it has processed
    all available data. Rerunning with the same folder resumes the backfill, then replays rows with new
    ``order_by`` values. ``order_by`` must uniquely identify a row.
    """
    spark = log.sparkSession
    files = HadoopFiles(log.sparkSession)
    staged_dir = f"{folder}/staged"
    inbox_dir = f"{folder}/inbox"
    files.make_folder(inbox_dir)
    stream = (
        spark.readStream.schema(log.schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox_dir)
    )

    def move(source: str, target: str) -> None:
        if not files.move(source, target):
            raise ConcurrentWriteError(
                f"Could not move {source} to {target}; is another backfill running?"
            )

    def process_staged_batches() -> None:
        for run_id in files.names(staged_dir):
            for name in files.names(f"{staged_dir}/{run_id}"):
                if name.startswith("batch="):
                    move(
                        f"{staged_dir}/{run_id}/{name}",
                        f"{inbox_dir}/{run_id}-{name.removeprefix('batch=')}",
                    )
                    start_query(stream).awaitTermination()

    if files.names(inbox_dir):
        start_query(stream).awaitTermination()
    process_staged_batches()
    if files.names(inbox_dir):
        seen = (
            spark.read.schema(log.schema)
            .option("recursiveFileLookup", True)
            .parquet(inbox_dir)
        )
        log = log.join(
            broadcast_if_small(log.select(order_by).subtract(seen.select(order_by))),
            order_by,
            "left_semi",
        )
        if log.isEmpty():
            return
    temp_dir = f"{folder}/staging-{uuid.uuid4().hex}"
    _stage_batches(log, order_by, temp_dir, n_batches)
    move(temp_dir, f"{staged_dir}/{len(files.names(staged_dir)):06d}")
    process_staged_batches()


def _stage_batches(log: DataFrame, order_by: str, folder: str, n_batches: int) -> None:
    low, high = log.agg(F.min(order_by), F.max(order_by)).first()
    if low is None:
        # Stage one empty batch so that the job still publishes its empty tables.
        log.write.parquet(f"{folder}/batch=0000")
        return
    boundaries = (
        low + (high - low) * step // n_batches for step in range(1, n_batches)
    )
    batch_index = sum(
        ((F.col(order_by) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    log.withColumn("batch", F.format_string("%04d", batch_index)).write.partitionBy(
        "batch"
    ).parquet(folder)
