"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendloom.runtime import scratch_folder
from spendloom.sources.files import HadoopFiles

Batches = Iterable[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 256
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_columns(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield tuples of equal-length columns in ``schema`` order."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_func(batches: Batches) -> Batches:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(batch for batch in batches if batch.num_rows)
        )

    return df.mapInArrow(apply_func, schema)


def map_struct(
    spark: SparkSession,
    inputs: Column,
    func: Callable[[Batches], Iterable[tuple]],
    schema: str,
) -> Column:
    """Apply ``func`` to the struct column ``inputs``, like :func:`map_columns` but as a column expression.

    ``func`` must produce one output row per input row, in order. The other columns stay in the JVM, so the
    result does not need to be joined back.
    """
    _prepare_session(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_func(rows: pa.Array) -> pa.Array:
        results = func([pa.RecordBatch.from_struct_array(rows)])
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    return F.arrow_udf(apply_func, return_type)(inputs)


def map_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`map_columns`, but ``func`` yields one row at a time."""
    return map_columns(
        df,
        lambda batches: (
            zip(*rows) for rows in batched(func(batches), _ROWS_PER_BATCH)
        ),
        schema,
    )


def batched(items: Iterable, n: int) -> Iterator[list]:
    """Yield lists of ``n`` items; the last may be shorter."""
    iterator = iter(items)
    while batch := list(islice(iterator, n)):
        yield batch


def split_batches(
    batches: Batches, column: str, target_bytes: int = 1 << 17
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``column``, plus at most one large value.

    The default keeps the arrays derived from a batch small enough to fit in the CPU cache.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        _to_arrow_array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _to_arrow_array(column: object, data_type: pa.DataType) -> pa.Array:
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _prepare_session(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless it is already configured, and ship the package to the executors.

    By default, Arrow batches of long texts can reach 64 MB, with several copies held outside the JVM heap.
    """
    spark.conf.set(_MAX_BATCH_BYTES_KEY, spark.conf.get(_MAX_BATCH_BYTES_KEY, "4m"))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    files = HadoopFiles(spark)
    path = files.qualified(f"{scratch_folder(spark)}.zip")
    files.write_bytes(path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)
