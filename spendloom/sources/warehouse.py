"""A file-based warehouse with versioned datasets and atomic commits.

Spark's ``overwrite`` deletes the old table before it writes the new one, and cannot replace a fact
table and its dimensions atomically. Here every write goes to a new directory, and a JSON manifest,
written last, lists the directories that make up the dataset::

    <root>/<dataset>/<table>/<part>/...     standard Spark output
    <root>/<dataset>/_releases/<n>.json     release manifest; the highest n is current

Partial writes from a failed job are never visible to readers. This module never deletes data;
:meth:`Warehouse.superseded` lists the directories that a retention policy may expire. Each dataset
supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendloom.errors import ConcurrentWriteError, MissingInputError
from spendloom.functions.columns import quote
from spendloom.runtime import run_concurrently, scratch_folder
from spendloom.sources import csv_files
from spendloom.sources.files import HadoopFiles

_WRITE_OPTIONS = {
    # Hex keys make up much of every table. Zstandard halves their size; Spark's default codec cannot compress them.
    "parquet": {"compression": "zstd"},
    "csv": csv_files.WRITE_OPTIONS,
    "json": {"ignoreNullFields": False},
}
_READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_BACK_OPTIONS, "json": {}}


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: data directories, schema, row count, file format and partition columns."""

    parts: list[str]
    fields: list[dict[str, Any]]
    n_rows: int
    file_format: str
    partition_by: list[str]


@dataclass
class Release:
    """One version of a dataset, with its tables and metadata such as key validation results."""

    spark: SparkSession
    folder: str
    number: int
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def paths(self, table: str) -> list[str]:
        """Return a table's data directories, for use by external readers."""
        return [f"{self.folder}/{part}" for part in self.tables[table].parts]

    def read(self, table: str) -> DataFrame:
        """Read a table from this release."""
        if table not in self.tables:
            raise MissingInputError(f"{self.folder} has no table '{table}'.")
        return self._load(self.tables[table])

    def get(self, table: str) -> DataFrame | None:
        """Read a table from this release, or return ``None`` if it does not exist."""
        return self.read(table) if table in self.tables else None

    def write(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored table."""
        self.tables[table] = self._write_part(table, df, partition_by, file_format)
        return self.read(table)

    def write_partitions(
        self,
        table: str,
        partition_by: Sequence[str],
        partitions: Mapping[tuple[object, ...], DataFrame],
    ) -> DataFrame:
        """Overwrite a table like :meth:`write`, from one DataFrame per combination of partition values.

        Writing directly to the partition directories avoids the per-task sort that ``partitionBy`` adds.
        """
        part = self._new_part(table)

        def write_partition(values: tuple[object, ...], df: DataFrame) -> int:
            folders = (
                f"{name}={_escape_partition_value(str(value))}"
                for name, value in zip(partition_by, values)
            )
            return _save(
                df.drop(*partition_by), "/".join([self.folder, part, *folders])
            )

        row_counts = run_concurrently(
            self.spark,
            *(partial(write_partition, *item) for item in partitions.items()),
        )
        fields = next(iter(partitions.values())).schema.jsonValue()["fields"]
        self.tables[table] = StoredTable(
            [part], fields, sum(row_counts), "parquet", [*partition_by]
        )
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows without rewriting existing files, and return the appended rows as stored.

        New columns are added to the schema and read as null in existing rows.
        """
        existing = self.tables.get(table) or StoredTable([], [], 0, "parquet", [])
        appended = self._write_part(
            table, df, existing.partition_by, existing.file_format
        )
        existing_columns = {column["name"] for column in existing.fields}
        self.tables[table] = StoredTable(
            parts=(
                existing.parts + appended.parts
                if appended.n_rows or not existing.parts
                else existing.parts
            ),
            fields=existing.fields
            + [
                column
                for column in appended.fields
                if column["name"] not in existing_columns
            ],
            n_rows=existing.n_rows + appended.n_rows,
            file_format=existing.file_format,
            partition_by=existing.partition_by,
        )
        return self._load(appended)

    def _load(self, stored: StoredTable) -> DataFrame:
        paths = [f"{self.folder}/{part}" for part in stored.parts]
        schema = StructType.fromJson({"fields": stored.fields})
        reader = (
            self.spark.read.schema(schema)
            .format(stored.file_format)
            .options(**_READ_OPTIONS[stored.file_format])
        )
        if not stored.partition_by:
            return reader.load(paths)
        return reduce(DataFrame.unionByName, map(reader.load, paths)).selectExpr(
            *map(quote, schema.names)
        )

    def _write_part(
        self, table: str, df: DataFrame, partition_by: Sequence[str], file_format: str
    ) -> StoredTable:
        part = self._new_part(table)
        n_rows = _save(df, f"{self.folder}/{part}", partition_by, file_format)
        return StoredTable(
            [part],
            df.schema.jsonValue()["fields"],
            n_rows,
            file_format,
            [*partition_by],
        )

    def _new_part(self, table: str) -> str:
        return f"{table}/{self.number:06d}-{uuid.uuid4().hex[:12]}"


def _escape_partition_value(value: str) -> str:
    """Escape a partition value for use in a Hive-style directory name."""
    escaped = (
        c if c.isalnum() or c == "_" or not c.isascii() else f"%{ord(c):02X}"
        for c in value
    )
    return "".join(escaped) or "__HIVE_DEFAULT_PARTITION__"


def _save(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> int:
    """Write ``df`` to a new directory and return the number of rows written."""
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.partitionBy(
        *partition_by
    )
    writer.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)
    return observation.get["rows"]


class Warehouse:
    """Datasets stored under one root directory, by default a new one in the session's shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or scratch_folder(spark)).rstrip("/")
        self._files = HadoopFiles(spark)

    def current(self, dataset: str) -> Release | None:
        """Return the latest release of a dataset, or ``None`` if it has not been published."""
        folder = f"{self.root}/{dataset}"
        manifest_path = self._files.last_match(f"{folder}/_releases/[0-9]*.json")
        if manifest_path is None:
            return None
        manifest = json.loads(self._files.read_text(manifest_path))
        tables = {
            name: StoredTable(**stored) for name, stored in manifest["tables"].items()
        }
        return Release(
            self.spark, folder, manifest["number"], tables, manifest["notes"]
        )

    def require(self, dataset: str) -> Release:
        """Return the latest release of a dataset, or raise ``MissingInputError`` if there is none."""
        release = self.current(dataset)
        if release is None:
            raise MissingInputError(
                f"'{dataset}' has not been published in {self.root}."
            )
        return release

    def read(self, dataset: str, table: str | None = None) -> DataFrame:
        """Read a published table. ``table`` defaults to the dataset name."""
        return self.require(dataset).read(table or dataset)

    @contextmanager
    def publish(self, dataset: str, *, update: bool = False) -> Iterator[Release]:
        """Yield a draft of the next release and commit it if the ``with`` block succeeds.

        The draft starts empty, or from the current tables and notes if ``update`` is set.
        """
        current = self.current(dataset)
        draft = Release(
            self.spark, f"{self.root}/{dataset}", current.number + 1 if current else 1
        )
        if update and current:
            draft.tables, draft.notes = current.tables, current.notes
        yield draft
        tables = {name: asdict(stored) for name, stored in draft.tables.items()}
        temp_path = f"{draft.folder}/_releases/{uuid.uuid4().hex}.pending"
        self._files.write_text(
            temp_path,
            json.dumps(
                {"number": draft.number, "tables": tables, "notes": draft.notes}
            ),
        )
        if not self._files.move(
            temp_path, f"{draft.folder}/_releases/{draft.number:010d}.json"
        ):
            raise ConcurrentWriteError(
                f"Another job published release {draft.number} of {draft.folder} first."
            )

    def write_table(
        self,
        name: str,
        df: DataFrame,
        *,
        mode: str = "replace",
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replace or append to a single-table dataset and return the stored table."""
        if mode not in ("replace", "append"):
            raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}.")
        with self.publish(name, update=mode == "append") as release:
            if name in release.tables:
                release.append(name, df)
            else:
                release.write(
                    name, df, partition_by=partition_by, file_format=file_format
                )
        return release.read(name)

    def compact(self, dataset: str) -> None:
        """Compact each multi-part table into one directory. Stop any stream writing to the dataset first."""
        with self.publish(dataset, update=True) as release:
            for name, stored in [*release.tables.items()]:
                if len(stored.parts) > 1:
                    df = release.read(name)
                    release.write(
                        name,
                        df,
                        partition_by=stored.partition_by,
                        file_format=stored.file_format,
                    )

    def superseded(self, dataset: str) -> list[str]:
        """List table directories from earlier releases and failed runs that the current release does not reference."""
        release = self.require(dataset)
        return [
            f"{release.folder}/{table}/{name}"
            for table, stored in release.tables.items()
            for name in self._files.names(f"{release.folder}/{table}")
            if f"{table}/{name}" not in stored.parts
            and int(name.partition("-")[0]) <= release.number
        ]
