"""Exact similarity verification within each candidate group, without materialising the pairs.

Each candidate group is split into blocks. The first pass compares the documents within each block, together
with the group's most representative member, the pivot. Documents connected to the pivot are transitively
connected across blocks, so a cluster of near-duplicates needs one pass regardless of its size. Only the
members not connected to the pivot are then compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.jaccard.settings import Similarity, Tuning
from spendloom.llm.jaccard.tiles import (
    all_block_indices,
    block_count,
    map_tiles,
    block_index,
)
from spendloom.operators.joins import lookup_join
from spendloom.runtime import measure


def find_spanning_edges(
    texts: DataFrame, members: DataFrame, similarity: Similarity, tuning: Tuning
) -> DataFrame:
    """Return edges (``doc_id``, ``root``) with the same connected components as the candidate groups' similar pairs."""
    members = measure(members).compact
    pivot = F.max_by("doc_id", F.struct("votes", F.xxhash64("doc_id"))).alias("pivot")
    members = lookup_join(
        members,
        members.groupBy("hood").agg(pivot, block_count(tuning).alias("n_blocks")),
        ["hood"],
    )
    is_pivot = F.col("doc_id") == F.col("pivot")
    tile_ids = F.when(is_pivot, all_block_indices("n_blocks")).otherwise(
        F.array(block_index("n_blocks"))
    )
    assignments = members.select(
        "hood", F.explode(tile_ids).alias("tile"), "doc_id", is_pivot.alias("is_pivot")
    )
    edges = measure(_compare_tiles(texts, assignments, similarity)).compact

    multi_block_members = members.filter("n_blocks > 1")
    unresolved = measure(
        lookup_join(
            multi_block_members,
            edges.filter("NOT with_pivot"),
            ["hood", "doc_id"],
            "left_semi",
        )
    )
    if unresolved.n_rows:
        edges = edges.union(
            _compare_tiles(
                texts,
                _assign_cross_block_tiles(
                    unresolved.compact, multi_block_members, tuning
                ),
                similarity,
            )
        )
    return edges.select("doc_id", "root")


def _assign_cross_block_tiles(
    unresolved: DataFrame, members: DataFrame, tuning: Tuning
) -> DataFrame:
    """Assign tiles that pair each block of unresolved members with each block of their candidate group."""
    block_counts = measure(
        unresolved.groupBy("hood").agg(block_count(tuning).alias("n_left"))
    )
    sides = [
        (unresolved, block_index("n_left"), F.explode(all_block_indices("n_blocks"))),
        (members, F.explode(all_block_indices("n_left")), block_index("n_blocks")),
    ]
    rows, columns = (
        lookup_join(side, block_counts, ["hood"]).select(
            "hood", "doc_id", "n_blocks", row.alias("i"), column.alias("j")
        )
        for side, row, column in sides
    )
    return (
        rows.union(columns)
        .selectExpr("hood", "i * n_blocks + j AS tile", "doc_id", "false AS is_pivot")
        .distinct()
    )


def _compare_tiles(
    texts: DataFrame, placed: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find the connected components within each tile, given the tile assignments in ``placed``.

    Returns, for each tile member, the smallest ``doc_id`` in its component and whether it is connected to the pivot.
    """

    def summarise_components(
        adjacency: np.ndarray, *columns: Sequence
    ) -> Iterator[tuple]:
        group_ids, _, doc_ids, is_pivot = columns
        roots = _label_components(adjacency)
        pivot_roots = {root for root, flag in zip(roots, is_pivot) if flag}
        return zip(
            group_ids,
            doc_ids,
            (doc_ids[root] for root in roots),
            (root in pivot_roots for root in roots),
        )

    return map_tiles(
        texts,
        placed,
        similarity,
        summarise_components,
        "hood long, doc_id long, root long, with_pivot boolean",
    )


def _label_components(adjacency: np.ndarray) -> list[int]:
    """Label each node with the smallest node index in its connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots.tolist()
