"""Skew-aware joins that keep partitions balanced when one key dominates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import quote, struct_of
from spendloom.runtime import (
    SizedDataFrame,
    get_broadcast_threshold,
    checkpoint,
    measure,
    get_max_rows_per_task,
)

# Caps the broadcast list of salted keys. Any key beyond the cap holds under 1/50,000 of the rows and is
# joined unsalted.
MAX_SALTED_KEYS = 50_000

# The Bloom filter is stored as a table of blocks of 64-bit words. Its false positive rate is under 1% at
# the minimum number of keys per block and about 40% at the maximum.
_BLOCK_WORDS, _BLOCK_BYTES = 16, 192
_FEWEST_KEYS_PER_BLOCK = 32
_MOST_KEYS_PER_BLOCK = 512


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to a lookup table with one row per key.

    The lookup's size is measured first. If it is small, it is broadcast and ``df`` is not shuffled.
    Otherwise both sides are shuffled, and each hot key is salted across as many tasks as it needs.
    Null keys never match. Column order is preserved, with the columns of ``df`` first.

    If ``df`` is expensive to compute, pass a cheaper DataFrame as ``keys_like`` for hot key detection.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps or filters its left side; {how!r} does neither."
        )
    lookup = measure(lookup)
    if lookup.fits_broadcast:
        joined_df = df.join(F.broadcast(lookup.compact), [*on], how)
    else:
        joined_df = _salted_join(
            df, lookup.frame, [*on], how, df if keys_like is None else keys_like
        )
    added_columns = [name for name in joined_df.columns if name not in df.columns]
    return joined_df.selectExpr(*map(quote, [*df.columns, *added_columns]))


def null_safe_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` with null-safe equality, so null keys match each other."""
    join_key = struct_of(on).alias("_whole_key")
    joined_df = lookup_join(
        df.select("*", join_key),
        lookup.select("*", join_key).drop(*on),
        ["_whole_key"],
        how,
    )
    return joined_df.drop("_whole_key")


def broadcast_if_small(df: DataFrame | SizedDataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits within the broadcast threshold.

    Intended for joins whose other side has no hot keys; otherwise use :func:`lookup_join`.
    """
    sized_df = measure(df)
    return F.broadcast(sized_df.compact) if sized_df.fits_broadcast else sized_df.frame


def prefilter_by_keys(
    df: DataFrame, keys: SizedDataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop rows that cannot match ``keys``, as far as possible without shuffling ``df``.

    This is only an optimization: false positives may remain, so the actual join must still follow.
    """
    if keys.fits_broadcast:
        return df.join(F.broadcast(keys.compact.select(*on)), [*on], "left_semi")
    return bloom_split(df, keys, on)[0]


def bloom_split(
    df: DataFrame, keys: SizedDataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    The Bloom filter fits the broadcast threshold and holds about 90 times as many keys as a direct
    broadcast. Beyond that capacity, or if the key types differ, every row is treated as a possible match.
    """
    n_blocks = min(
        get_broadcast_threshold(df.sparkSession) // _BLOCK_BYTES,
        keys.n_rows // _FEWEST_KEYS_PER_BLOCK + 1,
    )
    if (
        keys.n_rows >= n_blocks * _MOST_KEYS_PER_BLOCK
        or df.select(*on).dtypes != keys.frame.select(*on).dtypes
    ):
        return df, df.limit(0)
    hash_sql = f"xxhash64({', '.join(map(quote, on))})"
    block_index = F.expr(f"pmod({hash_sql} >> 16, {n_blocks})")
    word_index = F.expr(f"int(pmod({hash_sql} >> 12, {_BLOCK_WORDS}))")
    bitmask = F.expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(({hash_sql} >> 6) & 63))"
    )
    words = F.array(
        *(
            F.bit_or(F.when(word_index == i, bitmask).otherwise(0))
            for i in range(_BLOCK_WORDS)
        )
    )
    bloom_df = F.broadcast(
        checkpoint(
            keys.compact.groupBy(block_index.alias("_block")).agg(words.alias("_words"))
        )
    )
    might_match = (block_index == bloom_df["_block"]) & (
        F.get(bloom_df["_words"], word_index).bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str, keys_like: DataFrame
) -> DataFrame:
    """Run a shuffle join that replicates each hot key's lookup row once per salt bucket.

    The salt comes from the input partition ID. Unlike a row hash, this also spreads exact duplicates.
    Unlike a random number, it lets a recomputed task send its rows to the same shuffle partitions.
    """
    n_salt_buckets = (
        F.ceil(F.count("*") / get_max_rows_per_task(df.sparkSession))
        .cast("int")
        .alias("_shares")
    )
    bucket_counts_df = keys_like.groupBy(*on).agg(n_salt_buckets).filter("_shares > 1")
    hot_keys_df = F.broadcast(
        checkpoint(bucket_counts_df.orderBy(F.desc("_shares")).limit(MAX_SALTED_KEYS))
    )

    def with_salt_bucket_count(side_df: DataFrame) -> DataFrame:
        hot_key_structs_df = hot_keys_df.select(
            struct_of(on).alias("_hot_key"), "_shares"
        )
        return (
            side_df.join(hot_key_structs_df, struct_of(on) == F.col("_hot_key"), "left")
            .fillna({"_shares": 1})
            .drop("_hot_key")
        )

    left_df = with_salt_bucket_count(df).withColumn(
        "_salt", F.spark_partition_id() % F.col("_shares")
    )
    right_df = with_salt_bucket_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    return (
        left_df.drop("_shares")
        .join(right_df.drop("_shares"), [*on, "_salt"], how)
        .drop("_salt")
    )
