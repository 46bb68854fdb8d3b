"""A deterministic sharded WARC writer.

Records are built and compressed map-side, then range-partitioned by URL and page ID in a single shuffle.
The output is independent of wall-clock time, input partitioning and cluster size, so the same pages always
produce byte-identical files and tasks are safe to retry.
"""

from __future__ import annotations

import gzip
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.errors import ConcurrentWriteError
from spendloom.llm.documents import or_empty
from spendloom.llm.tasks import Batches, map_rows, iter_rows, split_batches
from spendloom.llm.warc.folder import MANIFEST, MANIFEST_SCHEMA, PENDING, ArchiveFolder
from spendloom.llm.warc.records import (
    PageRef,
    build_warcinfo_record,
    labelled_digest,
    build_response_record,
    build_revisit_record,
)
from spendloom.operators.joins import lookup_join
from spendloom.runtime import checkpoint, measure
from spendloom.sources.files import HadoopFiles

_HEADER_BYTES = 500
_SAMPLE_PER_SHARD = 100
_LARGEST_SAMPLE = 1_000_000
_SORT_COLUMNS = ("url", "page_id", "digest")


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and compression settings for an archive.

    A shard is a URL range written by a single task. There is one shard per ``shard_bytes`` of input, with a
    minimum of ``min_shards``. Files roll over before exceeding ``file_bytes`` compressed bytes, so only a
    single-page file can exceed the limit. ``date`` is the ``WARC-Date`` of every record.
    """

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 4_000_000_000
    min_shards: int = 16
    min_revisit_bytes: int = 100
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"

    def compress(self, content: bytes) -> bytes:
        """Compress ``content`` into a single gzip member with no timestamp."""
        return gzip.compress(content, self.compression_level, mtime=0)


def write_warc(
    pages_df: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write one record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to the directory ``path``.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the lowest ``page_id`` gets a response record and the rest get revisit records. The archive is
    committed by renaming its manifest into place; a directory with a manifest is never overwritten.

    Null HTML is treated as empty, and a null or empty URL becomes ``urn:page:<id>``. Whitespace, control and
    non-ASCII characters in URLs are percent-encoded. Duplicate rows produce identical records. A row with a
    null ``page_id`` is still archived; it can be a revisit but never the target of one. Empty input produces
    an archive with no WARC files.
    """
    fs = HadoopFiles(pages_df.sparkSession)
    path = fs.qualified(path)
    if fs.exists(f"{path}/{MANIFEST}"):
        raise ConcurrentWriteError(f"There is an archive in {path} already.")
    fs.make_folder(f"{path}/{PENDING}")

    payload = or_empty("html").cast("binary").alias("payload")
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"), or_empty("url"), payload
    )
    payloads_df = payloads_df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    metadata_df = checkpoint(
        payloads_df.select(
            "page_id", "url", "digest", F.length("payload").alias("n_bytes")
        )
    )

    bounds = _compute_range_bounds(metadata_df, layout)
    records = _build_compressed_records(
        _build_record_contents(payloads_df, metadata_df, layout), bounds, layout
    )
    staging_path = f"{path}/{PENDING}/{MANIFEST}-{uuid.uuid4().hex}"
    _write_shards(
        _partition_by_shard(records, len(bounds) + 1), path, layout
    ).write.json(staging_path)
    if not fs.move(staging_path, f"{path}/{MANIFEST}"):
        raise ConcurrentWriteError(f"Another job finished an archive in {path} first.")


def _build_record_contents(
    payloads_df: DataFrame, metadata_df: DataFrame, layout: ArchiveLayout
) -> DataFrame:
    """Return a row with ``payload`` set for each response and a row with ``original`` set for each revisit.

    Payloads are never shuffled for the join with the originals. If the originals are too large to broadcast,
    every page gets a response, and responses superseded by a revisit are dropped after partitioning by shard.
    """
    by_digest = metadata_df.filter(
        F.col("n_bytes") >= layout.min_revisit_bytes
    ).groupBy("digest")
    first_page = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url")))
    groups_df = by_digest.agg(first_page.alias("original"), F.count("*").alias("n"))
    originals = measure(groups_df.filter("n > 1").drop("n"))
    is_revisit = F.expr(
        "original IS NOT NULL AND page_id IS DISTINCT FROM original.page_id"
    )
    if originals.fits_broadcast:
        payloads_df = (
            lookup_join(payloads_df, originals, ["digest"], "left")
            .filter(~is_revisit)
            .drop("original")
        )
    return payloads_df.unionByName(
        lookup_join(metadata_df, originals, ["digest"]).filter(is_revisit),
        allowMissingColumns=True,
    )


def _partition_by_shard(records: DataFrame, n_shards: int) -> DataFrame:
    """Repartition into one sorted partition per shard, dropping responses superseded by a revisit."""
    sort_columns = ["shard", *_SORT_COLUMNS]
    has_revisit = F.max("is_revisit").over(Window.partitionBy(*sort_columns))
    partitioned_df = records.repartitionById(n_shards, "shard").withColumn(
        "has_revisit", has_revisit
    )
    return (
        partitioned_df.filter("is_revisit = has_revisit")
        .sortWithinPartitions(*sort_columns)
        .select("shard", "record")
    )


def _sort_key(url: str, page_id: int | None, digest: bytes) -> tuple:
    """Return a record's sort key. Null IDs sort first, matching Spark's ordering."""
    return url, -math.inf if page_id is None else page_id, bytes(digest)


def _compute_range_bounds(metadata_df: DataFrame, layout: ArchiveLayout) -> list[tuple]:
    """Compute boundaries for shards of roughly equal byte size from a hash-based, size-weighted sample."""
    weight = F.col("n_bytes") + _HEADER_BYTES
    n_shards = max(
        layout.min_shards,
        math.ceil(
            (metadata_df.agg(F.sum(weight)).first()[0] or 0) / layout.shard_bytes
        ),
    )
    sample_priority = F.shiftrightunsigned(F.xxhash64(*_SORT_COLUMNS), 1) / weight
    sample_df = metadata_df.orderBy(sample_priority, *_SORT_COLUMNS).limit(
        min(n_shards * _SAMPLE_PER_SHARD, _LARGEST_SAMPLE)
    )
    keys = sorted(_sort_key(*row) for row in sample_df.select(*_SORT_COLUMNS).collect())
    return (
        sorted({keys[len(keys) * shard // n_shards] for shard in range(1, n_shards)})
        if keys
        else []
    )


def _build_compressed_records(
    contents_df: DataFrame, bounds: list[tuple], layout: ArchiveLayout
) -> DataFrame:
    broadcast_bounds = contents_df.sparkSession.sparkContext.broadcast(bounds)

    def serialize_partition(batches: Batches) -> Iterator[tuple]:
        for page_id, url, digest, payload, n_bytes, original in iter_rows(
            split_batches(batches, "payload")
        ):
            if original:
                record = build_revisit_record(
                    PageRef(page_id, url),
                    digest,
                    n_bytes,
                    layout.date,
                    PageRef(**original),
                )
            else:
                record = build_response_record(
                    PageRef(page_id, url), payload, layout.date
                )
            shard = bisect_right(
                broadcast_bounds.value, _sort_key(url, page_id, digest)
            )
            yield shard, url, page_id, digest, bool(original), layout.compress(
                record.to_bytes()
            )

    schema = "shard int, url string, page_id long, digest binary, is_revisit boolean, record binary"
    return map_rows(
        contents_df.select(
            "page_id", "url", "digest", "payload", "n_bytes", "original"
        ),
        serialize_partition,
        schema,
    )


def _write_shards(records: DataFrame, path: str, layout: ArchiveLayout) -> DataFrame:
    """Return the manifest DataFrame. Evaluating it writes the sorted records as a side effect."""

    def write_partition(batches: Batches) -> Iterator[tuple]:
        for shard, rows in groupby(
            iter_rows(split_batches(batches, "record")), key=itemgetter(0)
        ):
            yield from _ShardWriter(
                ArchiveFolder(path), shard, map(itemgetter(1), rows), layout
            ).write_files()

    return map_rows(records, write_partition, MANIFEST_SCHEMA)


class _ShardWriter:
    """Streams one shard's compressed records to files, rolling over at the file size limit."""

    def __init__(
        self,
        folder: ArchiveFolder,
        shard: int,
        records: Iterator[bytes],
        layout: ArchiveLayout,
    ) -> None:
        self._folder = folder
        self._shard = shard
        self._records = records
        self._layout = layout
        self._waiting = next(records, None)
        self._pages_in_file = 0

    def write_files(self) -> Iterator[tuple]:
        file_counter = count()
        while self._waiting:
            stem = f"part-{self._shard:06d}-{next(file_counter):05d}"
            name, size, digest = self._folder.commit(stem, self._next_file(stem))
            yield name, self._shard, self._pages_in_file, size, digest

    def _next_file(self, stem: str) -> Iterator[bytes]:
        warcinfo = build_warcinfo_record(
            f"{stem} {labelled_digest(self._waiting)}", self._layout.date
        )
        compressed_warcinfo = self._layout.compress(warcinfo.to_bytes())
        yield compressed_warcinfo
        remaining_bytes, self._pages_in_file = (
            self._layout.file_bytes - len(compressed_warcinfo),
            0,
        )
        while self._waiting and (
            len(self._waiting) <= remaining_bytes or not self._pages_in_file
        ):
            yield self._waiting
            remaining_bytes -= len(self._waiting)
            self._pages_in_file += 1
            self._waiting = next(self._records, None)
