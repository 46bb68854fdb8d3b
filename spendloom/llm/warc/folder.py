"""Executor-side access to an archive directory."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, shard int, n_pages long, n_bytes long, sha256 string"
PENDING = "_pending"


class ArchiveFolder:
    """An archive directory, identified by its fully qualified Hadoop path."""

    def __init__(self, path: str) -> None:
        scheme, _, location = path.partition(":")
        uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
        self._system, self._root = fs.FileSystem.from_uri(uri)

    def open(self, name: str) -> pa.NativeFile:
        """Open a gzip file as a decompressed input stream."""
        return self._system.open_input_stream(
            f"{self._root}/{name}", compression="gzip"
        )

    def commit(self, stem: str, chunks: Iterable[bytes]) -> tuple[str, int, str]:
        """Write to a temporary file, rename it, and return the final name, size and digest.

        The name includes a prefix of the content digest, which makes task retries idempotent. If the file
        already exists, it has the same content and this attempt's copy is discarded.
        """
        temp_path = f"{self._root}/{PENDING}/{stem}.{uuid.uuid4().hex}"
        digest, size = hashlib.sha256(), 0
        with self._system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for chunk in chunks:
                size += stream.write(chunk)
                digest.update(chunk)
        name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
        if (
            self._system.get_file_info(f"{self._root}/{name}").type
            == fs.FileType.NotFound
        ):
            self._system.move(temp_path, f"{self._root}/{name}")
        else:
            self._system.delete_file(temp_path)
        return name, size, digest.hexdigest()
