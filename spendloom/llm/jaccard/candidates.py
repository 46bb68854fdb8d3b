"""Candidate generation by prefix filtering on each document's rarest shingles.

With shingles sorted by ascending frequency, similar sets share several shingles in their prefixes. A small
set is indexed by every pair of prefix shingles, so one shared posting list makes a candidate. A large set is
indexed by each individual prefix shingle and must share at least ``hits`` posting lists with a candidate.

Similar sets also have similar sizes, so posting lists are partitioned by size band. An entry that could
match a set in the next band is replicated to that band and flagged with ``is_guest``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.jaccard.ordering import ShingleOrder
from spendloom.llm.jaccard.settings import SUBSET_SIZE, Similarity, Tuning
from spendloom.llm.tasks import Batches, map_columns, split_batches
from spendloom.llm.words import (
    combine_hashes,
    positions_within_groups,
    mix64,
    shingle_sets,
)
from spendloom.operators.joins import lookup_join
from spendloom.runtime import measure

# Long texts share some rare shingles by chance, so require one extra hit per this many shingles.
_SHINGLES_PER_HIT = 200


class _PostingEntries(NamedTuple):
    """Posting entries as parallel arrays. ``frequency`` is an upper bound on the posting list length."""

    owner: np.ndarray
    signature: np.ndarray
    frequency: np.ndarray
    size: np.ndarray
    hits: np.ndarray
    largest: np.ndarray


def build_shared_postings(
    texts: DataFrame, order: ShingleOrder, similarity: Similarity, tuning: Tuning
) -> DataFrame:
    """Return the entries of all posting lists that contain multiple sets, plus the first entry of every set.

    Each entry has the list's ``signature``, the set's ``doc_id`` and ``size``, the required number of ``hits``,
    and ``largest``, the maximum set size it can match through this list. ``crowded`` is true for lists that
    are too long to scan pairwise, and null for single-entry lists.
    """
    broadcast_order = texts.sparkSession.sparkContext.broadcast(order)
    shard_size = tuning.list_piece + 2 * int(np.median(order.counters))
    band_starts = similarity.band_starts()

    def generate_postings(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            entries, is_replica = _assign_bands(
                _build_entries(sets, broadcast_order.value, similarity), band_starts
            )
            doc_ids = batch["doc_id"].to_numpy()[entries.owner]
            n_shards = entries.frequency // shard_size + 1
            shard_ids = np.where(
                n_shards > 1, 1 + mix64(doc_ids.view(np.uint64)) % n_shards, 0
            )
            is_first = np.zeros(len(doc_ids), np.bool_)
            is_first[np.unique(entries.owner, return_index=True)[1]] = True
            signatures = entries.signature.view(np.int64)
            yield signatures, shard_ids, doc_ids, entries.size, entries.hits, entries.largest, is_replica, is_first

    schema = "signature long, piece int, doc_id long, size int, hits int, largest long, is_guest boolean, is_first boolean"
    list_length = F.count("*").over(Window.partitionBy("signature", "piece"))
    is_long_list = F.expr(
        f"CASE WHEN piece > 0 OR length > {tuning.short_list} THEN true WHEN length > 1 THEN false END"
    )
    entries = (
        map_columns(texts, generate_postings, schema)
        .withColumn("length", list_length)
        .withColumn("crowded", is_long_list)
    )
    return entries.filter("crowded IS NOT NULL OR is_first").drop("piece", "length")


def find_candidate_groups(postings: DataFrame) -> DataFrame:
    """Build candidate groups such that every similar pair appears together in at least one group.

    Returns ``hood`` (the group ID), ``doc_id``, ``size`` and ``votes``, the number of times the document was
    assigned to the group. The group ID is its smallest ``doc_id``, which merges the many posting lists
    shared by one cluster of near-duplicates.
    """
    members = _short_list_candidates(postings.filter("NOT crowded")).unionByName(
        _long_list_candidates(postings.filter("crowded"))
    )
    return members.groupBy("hood", "doc_id").agg(
        F.max("size").alias("size"), F.count("*").alias("votes")
    )


def _short_list_candidates(postings: DataFrame) -> DataFrame:
    """Self-join the short posting lists and group the pairs that co-occur the required number of times."""
    join_condition = "a.signature = b.signature AND a.doc_id < b.doc_id AND a.size <= b.largest AND b.size <= a.largest"
    pairs = measure(
        postings.alias("a")
        .join(postings.alias("b"), F.expr(join_condition))
        .filter("NOT (a.is_guest AND b.is_guest)")
        .groupBy(F.col("a.doc_id").alias("low"), F.col("b.doc_id").alias("high"))
        .agg(
            F.max("a.size").alias("low_size"),
            F.max("b.size").alias("high_size"),
            (F.count("*") >= F.min(F.least("a.hits", "b.hits"))).alias("enough"),
        )
        .filter("enough")
    )
    # The window size is bounded: a document has at most one short list of candidates per prefix shingle.
    grouped_pairs = pairs.compact.withColumn(
        "hood", F.min("low").over(Window.partitionBy("high"))
    )
    return grouped_pairs.selectExpr(
        "hood", "stack(2, low, low_size, high, high_size) AS (doc_id, size)"
    )


def _long_list_candidates(postings: DataFrame) -> DataFrame:
    """Group the sets in each long posting list without enumerating pairs, dropping those that fail the size filter."""
    list_stats = postings.groupBy("signature").agg(
        F.min("doc_id").alias("hood"),
        F.min("size").alias("least_size"),
        F.max("largest").alias("most_size"),
    )
    members = lookup_join(
        postings, list_stats.filter("least_size <= most_size"), ["signature"]
    )
    return members.filter("least_size <= largest AND size <= most_size").select(
        "hood", "doc_id", "size"
    )


def _build_entries(
    sets: list[np.ndarray], order: ShingleOrder, similarity: Similarity
) -> _PostingEntries:
    """Build posting entries from single shingles for large sets and from shingle pairs for small sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    is_small = sizes <= order.boundary
    required_hits = np.minimum(
        SUBSET_SIZE + ~is_small * (sizes // _SHINGLES_PER_HIT),
        similarity.least_overlap(sizes),
    )
    prefix_lengths = similarity.prefix_length(sizes, required_hits)
    prefixes = np.concatenate(
        [
            _rarest_shingles(shingles, length, order)
            for shingles, length in zip(sets, prefix_lengths.tolist())
        ]
    )
    set_idx = np.repeat(np.arange(len(sets)), prefix_lengths)
    position = positions_within_groups(prefix_lengths)

    # Also index a small set by single shingles if it could match a large set, or if one shared shingle could suffice.
    needs_singles = (sizes >= similarity.least_overlap(order.boundary + 1)) | (
        required_hits < SUBSET_SIZE
    )
    single_idx = np.flatnonzero(needs_singles[set_idx])
    n_preceding = position * is_small[set_idx]
    right_idx = np.repeat(np.arange(len(prefixes)), n_preceding)
    left_idx = right_idx - 1 - positions_within_groups(n_preceding)

    last_idx = np.concatenate([single_idx, right_idx])
    entry_set_idx = set_idx[last_idx]
    return _PostingEntries(
        entry_set_idx,
        np.concatenate(
            [
                prefixes[single_idx],
                combine_hashes(prefixes[left_idx], prefixes[right_idx]),
            ]
        ),
        order.frequencies(prefixes[np.concatenate([single_idx, left_idx])]),
        sizes[entry_set_idx],
        np.concatenate([required_hits[set_idx[single_idx]], np.ones_like(right_idx)]),
        similarity.largest_partner(
            sizes[entry_set_idx], position[last_idx], required_hits[entry_set_idx]
        ),
    )


def _assign_bands(
    entries: _PostingEntries, band_starts: np.ndarray
) -> tuple[_PostingEntries, np.ndarray]:
    """Hash the size band into each signature, replicating entries that could match a set in the next band.

    Returns the entries followed by their replicas, and a boolean mask marking the replicas.
    """
    own_band, max_band = np.searchsorted(
        band_starts, [entries.size, entries.largest], side="right"
    )
    indices = np.concatenate(
        [np.arange(len(own_band)), np.flatnonzero(max_band > own_band)]
    )
    is_replica = np.arange(len(indices)) >= len(own_band)
    banded = _PostingEntries(*(column[indices] for column in entries))
    return (
        banded._replace(
            signature=combine_hashes(
                banded.signature, (own_band[indices] + is_replica).view(np.uint64)
            )
        ),
        is_replica,
    )


def _rarest_shingles(shingles: np.ndarray, n: int, order: ShingleOrder) -> np.ndarray:
    """Return the ``n`` rarest shingles of a sorted set, ordered by frequency and then by hash."""
    sort_keys = order.frequencies(shingles).astype(np.uint64) << 32 | np.arange(
        len(shingles), dtype=np.uint64
    )
    return shingles[np.sort(sort_keys)[:n] & 0xFFFFFFFF]
