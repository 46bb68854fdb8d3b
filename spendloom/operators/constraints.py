"""Primary and foreign key validation, since file-based tables do not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.errors import ConstraintError
from spendloom.functions.columns import any_null, array_of, create_literal_df
from spendloom.operators.joins import lookup_join
from spendloom.operators.reshape import union_all
from spendloom.runtime import measure, run_concurrently


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key whose ``columns`` reference the columns of the same name in ``parent``."""

    name: str
    columns: Sequence[str]
    parent: DataFrame


def primary_key_violations(
    df: DataFrame, key: Sequence[str], *figures: Column
) -> DataFrame:
    """Return null and duplicate keys with ``n_rows``, ``problem`` and any extra aggregates in ``figures``."""
    violation_type = F.when(any_null(key), "null_key").when(
        F.col("n_rows") > 1, "repeated_key"
    )
    key_counts_df = df.groupBy(*key).agg(F.count("*").alias("n_rows"), *figures)
    return key_counts_df.withColumn("problem", violation_type).filter(
        "problem IS NOT NULL"
    )


def verify_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ConstraintError`` unless ``key`` is unique and non-null.

    Distinct hashes imply distinct keys, so the full keys are shuffled only if there is a duplicate hash or a null key.
    """
    hashes_df = df.select(F.when(~any_null(key), F.xxhash64(*key)).alias("hash"))
    if not primary_key_violations(hashes_df, ["hash"]).count():
        return
    if n_violations := primary_key_violations(df, key).count():
        raise ConstraintError(
            f"{n_violations} values of the primary key ({', '.join(key)}) are null or repeated."
        )


def foreign_key_violations(
    df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one row of violation counts per foreign key, computed in a single pass over ``df``.

    ``n_null`` counts rows with a null in the key, which are not violations, and ``n_checked`` counts the
    rest. ``n_violations`` counts checked rows with no parent, and ``n_missing_keys`` their distinct keys.
    """

    def build_key_columns(key: ForeignKey) -> list[Column]:
        return [
            F.lit(key.name).alias("dimension_name"),
            array_of(key.columns).cast("array<string>").alias("member"),
        ]

    child_keys_df = df.select(
        F.inline(F.array(*(F.struct(*build_key_columns(key)) for key in foreign_keys))),
        F.lit(1).alias("rows"),
    )
    parent_key_dfs = (
        key.parent.select(*build_key_columns(key), F.lit(True).alias("found"))
        for key in foreign_keys
    )
    names_df = create_literal_df(
        df.sparkSession,
        ({"dimension_name": key.name} for key in foreign_keys),
        "dimension_name: string",
    )
    key_counts_df = (
        union_all([child_keys_df, *parent_key_dfs, names_df])
        .groupBy("dimension_name", "member")
        .agg(F.count("rows").alias("rows"), F.max("found").alias("found"))
    )
    n_rows = F.col("rows")
    has_null = F.exists("member", F.isnull)
    is_missing = ~has_null & F.isnull("found")
    return key_counts_df.groupBy("dimension_name").agg(
        F.sum(F.when(has_null, n_rows).otherwise(0)).alias("n_null"),
        F.sum(F.when(~has_null, n_rows).otherwise(0)).alias("n_checked"),
        F.sum(F.when(is_missing, n_rows).otherwise(0)).alias("n_violations"),
        F.count_if(is_missing).alias("n_missing_keys"),
    )


def verify_foreign_keys(df: DataFrame, foreign_keys: Sequence[ForeignKey]) -> None:
    """Raise ``ConstraintError`` if any row references a missing parent row."""
    violations = (
        foreign_key_violations(df, foreign_keys).filter("n_violations > 0").collect()
    )
    if violations:
        details = ", ".join(
            f"{row.n_violations} in {row.dimension_name}" for row in violations
        )
        raise ConstraintError(f"Rows point at missing members: {details}.")


def count_orphans(df: DataFrame, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Count the rows an inner join would drop, per foreign key and overall (``all``).

    Unlike the foreign key constraint check, this also counts rows with a null in the join key.
    """
    key_columns = dict.fromkeys(name for key in foreign_keys for name in key.columns)
    key_counts_df = df.groupBy(*key_columns).agg(F.count("*").alias("_rows"))
    match_flags = {
        key.name: f"_found_{index}" for index, key in enumerate(foreign_keys)
    }
    parent_key_dfs = (
        key.parent.select(
            *key.columns, F.lit(True).alias(match_flags[key.name])
        ).distinct()
        for key in foreign_keys
    )
    for key, lookup in zip(
        foreign_keys,
        run_concurrently(
            df.sparkSession, *(partial(measure, keys_df) for keys_df in parent_key_dfs)
        ),
    ):
        key_counts_df = lookup_join(key_counts_df, lookup, key.columns, "left")
    return count_null_keys(
        key_counts_df,
        {name: [flag] for name, flag in match_flags.items()},
        F.col("_rows"),
    )


def count_null_keys(
    df: DataFrame, keys: Mapping[str, Sequence[str]], weight: Column | None = None
) -> DataFrame:
    """Count the rows with a null in the join key, per named key and overall (``all``)."""
    weight = F.lit(1) if weight is None else weight

    def build_check(name: str, columns: Sequence[str]) -> Column:
        n_orphans = F.sum(F.when(any_null(columns), weight))
        return F.struct(
            F.lit(name).alias("check_name"),
            F.sum(weight).alias("n_rows"),
            n_orphans.alias("n_orphans"),
        )

    checks = [
        *starmap(build_check, keys.items()),
        build_check("all", [*chain(*keys.values())]),
    ]
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks")).fillna(0)
