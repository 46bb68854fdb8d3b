"""Shared helpers for quarantining rejected rows during a load."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from spendloom.errors import RejectedRowsError
from spendloom.operators.cleaning import ValidationResult
from spendloom.runtime import run_concurrently
from spendloom.sources.warehouse import Release, Warehouse

REJECTED = "rejected"


def quarantine_rows(
    release: Release,
    rejected: DataFrame,
    *other_writes: Callable[[], object],
    strict: bool = False,
    table: str = REJECTED,
) -> None:
    """Write rejected rows to a quarantine table and run ``other_writes`` concurrently.

    In strict mode, rejected rows are written first. If there are any, ``RejectedRowsError`` aborts the release.
    """
    if not strict:
        run_concurrently(
            release.spark, *other_writes, lambda: release.write(table, rejected)
        )
        return
    release.write(table, rejected)
    if n_rejected := release.tables[table].n_rows:
        raise RejectedRowsError(
            f"{n_rejected} rows were rejected and nothing was published; see {release.paths(table)[0]}."
        )
    run_concurrently(release.spark, *other_writes)


def write_with_rejects(
    release: Release,
    table: str,
    validated: ValidationResult,
    *,
    strict: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write accepted rows to ``table``, quarantine rejected rows, and return the stored table."""
    write_accepted = partial(
        release.write, table, validated.accepted, partition_by=partition_by
    )
    quarantine_rows(release, validated.rejected, write_accepted, strict=strict)
    return release.read(table)


def publish_with_rejects(
    warehouse: Warehouse,
    name: str,
    validated: ValidationResult,
    *,
    strict: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the dataset ``name`` with a table of the same name and a table of rejected rows."""
    with warehouse.publish(name) as release:
        return write_with_rejects(
            release, name, validated, strict=strict, partition_by=partition_by
        )


def publish_rejects(
    warehouse: Warehouse,
    dataset: str,
    validated: ValidationResult,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish only the rejected rows and return the accepted rows."""
    with warehouse.publish(dataset) as release:
        quarantine_rows(release, validated.rejected, strict=strict)
    return validated.accepted
