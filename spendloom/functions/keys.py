"""Hash keys for budget lines and facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.columns import quote


def super_key(columns: Sequence[str], separator: str = "") -> Column:
    """Return the MD5 hash of the columns concatenated with ``separator``, skipping nulls.

    Published keys use no separator, so ``('1', '12')`` and ``('11', '2')`` collide.
    """
    return F.md5(F.concat_ws(separator, *columns))


def case_insensitive_key(columns: Sequence[str], separator: str = "") -> Column:
    """Return a case-insensitive :func:`super_key` by uppercasing the text before hashing."""
    return F.md5(F.upper(F.concat_ws(separator, *columns)))


def fact_key(columns: Sequence[str]) -> Column:
    """Return the MD5 hash of the columns concatenated without a separator, or null if any is null."""
    return F.md5(F.concat(*(F.col(name).cast("string") for name in columns)))


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of the columns for null-safe row comparison.

    Grouping by the digest instead of the row keeps long labels out of the shuffle. The separator
    and null marker bytes never occur in UTF-8, so distinct rows always serialize differently.
    """
    casts_sql = ", ".join(f"CAST({quote(name)} AS STRING)" for name in columns)
    serialized = F.expr(
        f"array_join(array({casts_sql}), CAST(X'FF' AS STRING), CAST(X'FE' AS STRING))"
    )
    return F.unhex(F.sha2(serialized, 256))
