"""Projections and filters on the documents table, shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.operators.joins import (
    bloom_split,
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
)
from spendloom.runtime import measure

WHITESPACE = " \t\n\x0b\x0c\r"


def or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def has_words() -> Column:
    """Check whether the ``text`` column contains a non-whitespace character."""
    return or_empty("text").rlike(f"[^{WHITESPACE}]")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), or_empty("text"))


def without(docs: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``dropped_df``.

    Text is shuffled only if the ID list is too large to broadcast, and then only for rows matching its Bloom filter.
    """
    ids = measure(dropped_df.select("doc_id"))
    lookup_df = broadcast_if_small(ids).toDF("dropped_id")
    candidates_df, unmatched_df = (
        (docs, docs.limit(0))
        if ids.fits_broadcast
        else bloom_split(docs, ids, ["doc_id"])
    )
    return candidates_df.join(
        lookup_df, F.col("doc_id") == lookup_df["dropped_id"], "left_anti"
    ).union(unmatched_df)


def split_by_id_uniqueness(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split into rows with a unique ``doc_id`` and rows with a duplicate or null one (``None`` if there are none)."""
    ambiguous_ids = measure(
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .select("doc_id")
    )
    if ambiguous_ids.n_rows == 0:
        return docs, None
    candidates_df = prefilter_by_keys(
        docs.select("doc_id", F.struct("*").alias("row")), ambiguous_ids, ["doc_id"]
    )
    duplicates_df = lookup_join(
        candidates_df, ambiguous_ids, ["doc_id"], "left_semi"
    ).select("row.*")
    return without(
        docs.dropna(subset="doc_id"), ambiguous_ids.frame
    ), duplicates_df.union(docs.filter(F.isnull("doc_id")))
