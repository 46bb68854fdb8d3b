"""Read a committed WARC archive, using one stream per file."""

from __future__ import annotations

import io
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from spendloom.llm.tasks import Batches, map_rows, iter_rows
from spendloom.llm.warc.folder import MANIFEST, MANIFEST_SCHEMA, ArchiveFolder
from spendloom.llm.warc.records import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    DamagedArchiveError,
    Record,
    labelled_digest,
    parse_records,
)
from spendloom.sources.files import HadoopFiles

_PAGE_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, payload binary, file string"
)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, with one row per file: ``file``, ``shard``, ``n_pages``, ``n_bytes`` and ``sha256``."""
    HadoopFiles(spark).require(f"{path}/{MANIFEST}")
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{path}/{MANIFEST}", mode="FAILFAST"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per page record from the files listed in the manifest; other files are ignored.

    The columns are ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``,
    ``refers_to`` (the response's ``page_id``), ``url``, ``payload`` (null for a revisit) and ``file``. The
    job fails on a digest mismatch or if a file's page count differs from the manifest.
    """
    manifest = read_manifest(spark, path).select("file", "n_pages")
    path = HadoopFiles(spark).qualified(path)

    def read_files(batches: Batches) -> Iterator[tuple]:
        for name, n_expected in iter_rows(batches):
            n_found = 0
            with io.BufferedReader(ArchiveFolder(path).open(name), 1 << 20) as stream:
                for record in parse_records(stream):
                    if record.fields["WARC-Type"] in ("response", "revisit"):
                        n_found += 1
                        yield *_parse_page_row(record), name
            if n_found != n_expected:
                raise DamagedArchiveError(
                    f"{name} holds {n_found} pages instead of {n_expected}."
                )

    return map_rows(
        manifest.repartitionByRange(max(1, manifest.count()), "file"),
        read_files,
        _PAGE_SCHEMA,
    )


def _parse_page_row(record: Record) -> tuple:
    headers, (http_headers, body) = record.fields, record.http_message()
    is_response = headers["WARC-Type"] == "response"
    if is_response and labelled_digest(body) != headers["WARC-Payload-Digest"]:
        raise DamagedArchiveError(
            f"The payload of record {headers['WARC-Record-ID']} does not match its digest."
        )
    return (
        int(headers[PAGE_ID_HEADER]) if PAGE_ID_HEADER in headers else None,
        len(body) if is_response else int(http_headers["Content-Length"]),
        headers["WARC-Payload-Digest"].partition(":")[2],
        headers["WARC-Type"],
        None if is_response else int(headers[REFERS_TO_PAGE_ID_HEADER]),
        headers["WARC-Target-URI"],
        body if is_response else None,
    )
