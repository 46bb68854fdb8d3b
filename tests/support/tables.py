"""Helpers for building small test DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom import Layout
from spendloom.layout import BRONZE_COLUMNS


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def _make_row(columns: Sequence[str], overrides: Mapping) -> list:
    amount_columns = set(Layout.of(columns).amount_names)
    return [
        overrides.get(name, "0" if name in amount_columns else "1") for name in columns
    ]


def make_extract_df(
    spark: SparkSession, columns: Sequence[str], *records: Mapping
) -> DataFrame:
    """Build a wide DataFrame of strings, defaulting amounts to ``0`` and all other columns to ``1``."""
    return frame(
        spark,
        ", ".join(f"{name} string" for name in columns),
        (_make_row(columns, record) for record in records),
    )


def make_timestamp(day: int, hour: int = 0, microsecond: int = 0) -> datetime:
    return datetime(2026, 3, day, hour, 0, 0, microsecond, UTC)


def make_revisions_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Build a revisions DataFrame with the defaults of :func:`make_extract_df`. Each record requires an ``arrival_id``."""
    bronze_ddl = ", ".join(f"{name} string" for name in BRONZE_COLUMNS)
    rows = (
        [
            record["arrival_id"],
            record.get("published_at"),
            record.get("landed_at", make_timestamp(1)),
            *_make_row(BRONZE_COLUMNS, record),
        ]
        for record in records
    )
    return frame(
        spark,
        f"arrival_id bigint, published_at timestamp, landed_at timestamp, {bronze_ddl}",
        rows,
    )


def make_records_df(
    spark: SparkSession, files: Mapping[str, Sequence[bytes]]
) -> DataFrame:
    """Build a DataFrame of raw records in reverse order, numbered with gaps and a different offset per file."""
    rows = [
        (path, 3 * i + offset, record)
        for offset, (path, records) in enumerate(files.items())
        for i, record in enumerate(records)
    ]
    return frame(
        spark, "file_path string, record_no bigint, raw_record binary", reversed(rows)
    )


def pack_rows(rows: Iterable[Mapping], columns: Sequence[str]) -> list[tuple]:
    """Convert rows to the loader output format: file path, descriptive columns and a list of amounts."""
    layout = Layout.of(["file_path", *columns])
    return [
        (*map(row.get, layout.descriptive), [*map(row.get, layout.amount_names)])
        for row in rows
    ]


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``, optionally overriding tables by name."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            name, path = file.stem, str(file)
            table = (
                connection.from_arrow(overrides[name])
                if name in overrides
                else connection.read_parquet(path)
            )
            table.create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_for_comparison(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_for_comparison, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(map(_normalize_for_comparison, collect_rows(actual)))
    expected_counts = Counter(map(_normalize_for_comparison, expected))
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert not (
        missing or extra
    ), f"{len(missing)} missing {missing[:2]}; {len(extra)} extra {extra[:2]}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
