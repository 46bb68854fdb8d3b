"""Count each document's near-duplicates without materialising the similar pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.documents import has_words
from spendloom.llm.jaccard.candidates import (
    find_candidate_groups,
    build_shared_postings,
)
from spendloom.llm.jaccard.keys import KeyedDocs
from spendloom.llm.jaccard.ordering import count_shingles
from spendloom.llm.jaccard.settings import Similarity, Tuning
from spendloom.llm.jaccard.tiles import (
    all_block_indices,
    block_count,
    map_tiles,
    intersection_sizes,
    block_index,
)
from spendloom.operators.joins import broadcast_if_small, lookup_join
from spendloom.runtime import measure


def count_links(
    docs: DataFrame, similarity: Similarity = Similarity(), tuning: Tuning = Tuning()
) -> DataFrame:
    """Count the other documents similar to each row of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id`` and ``n_links``.

    Identical texts are compared once and weighted by their count. Every candidate pair of distinct texts must
    be checked, so unlike grouping, run time is quadratic in cluster size, although task size stays bounded.

    Duplicate rows count once and get the same result. Different texts with the same ``doc_id``, including null,
    are separate documents. A row without words has no matches, and empty input returns an empty result.
    """
    keyed = KeyedDocs.of(docs.select("doc_id", "text"))
    texts = keyed.texts.filter(has_words())
    digests = measure(
        texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    ).compact
    exact_groups = measure(
        digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("weight")
        )
    )
    distinct_texts = texts.join(broadcast_if_small(exact_groups), "doc_id", "left_semi")

    postings = measure(
        build_shared_postings(
            distinct_texts,
            count_shingles(distinct_texts, similarity, tuning),
            similarity,
            tuning,
        )
    )
    assignments = lookup_join(
        _assign_all_tiles(find_candidate_groups(postings.compact), tuning),
        exact_groups,
        ["doc_id"],
    ).drop("digest")
    tile_counts = map_tiles(
        distinct_texts,
        assignments,
        similarity,
        _count_tile_pairs,
        "doc_id long, n long",
    )

    exact_counts = exact_groups.compact.selectExpr("digest", "weight - 1 AS n")
    partial_counts = exact_counts.union(
        lookup_join(
            tile_counts, exact_groups, ["doc_id"], keys_like=assignments
        ).select("digest", "n")
    )
    link_counts = lookup_join(
        digests,
        partial_counts.groupBy("digest").agg(F.sum("n").alias("n_links")),
        ["digest"],
    )
    results = keyed.texts.join(link_counts, "doc_id", "left")
    return keyed.per_row(
        results.selectExpr("doc_id AS key", "coalesce(n_links, 0) AS n_links")
    )


def _assign_all_tiles(members: DataFrame, tuning: Tuning) -> DataFrame:
    """Assign documents to one tile per pair of blocks in a candidate group, including each block with itself."""
    members = measure(members).compact
    with_block_counts = lookup_join(
        members,
        members.groupBy("hood").agg(block_count(tuning).alias("n_blocks")),
        ["hood"],
    )
    with_group_ids = lookup_join(
        with_block_counts,
        members.groupBy("doc_id").agg(F.collect_set("hood").alias("hoods")),
        ["doc_id"],
    )
    block_pairs = with_group_ids.select(
        "*",
        block_index("n_blocks").alias("block"),
        F.explode(all_block_indices("n_blocks")).alias("other"),
    )
    return block_pairs.selectExpr(
        "hood",
        "least(block, other) * n_blocks + greatest(block, other) AS tile",
        "doc_id",
        "block",
        "other",
        "filter(hoods, earlier -> earlier < hood) AS earlier_hoods",
    )


def _count_tile_pairs(linked: np.ndarray, *columns: Sequence) -> Iterator[tuple]:
    """Return each document's weighted match count within a tile.

    To avoid double counting, a pair counts only in the tile for its two blocks, in the first candidate
    group that contains both documents.
    """
    _, _, doc_ids, block, other_block, earlier_groups, weights = columns
    in_earlier_group = (
        intersection_sizes(
            [np.array(group_ids, np.int64) for group_ids in earlier_groups]
        )
        > 0
    )
    should_count = (
        linked
        & ~in_earlier_group
        & np.equal.outer(other_block, block)
        & np.not_equal.outer(doc_ids, doc_ids)
    )
    return zip(doc_ids, should_count @ np.array(weights))
