"""Vectorised all-pairs comparison of the documents in a tile, a group of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.jaccard.settings import Similarity, Tuning
from spendloom.llm.tasks import Batches, map_rows, iter_rows, split_batches
from spendloom.llm.words import shingle_sets
from spendloom.operators.joins import bloom_split, broadcast_if_small
from spendloom.runtime import measure

_MAX_MATRIX_CELLS = 1 << 22


def block_count(tuning: Tuning) -> Column:
    """Return an aggregate expression for the number of blocks a group of documents needs."""
    return F.ceil(
        F.greatest(
            F.count("*") / tuning.block_docs, F.sum("size") / tuning.block_shingles
        )
    )


def block_index(n_blocks_col: str) -> Column:
    """Hash a document to a block index within its candidate group."""
    return F.pmod(F.xxhash64("hood", "doc_id"), F.col(n_blocks_col))


def all_block_indices(n_blocks_col: str) -> Column:
    """Return an array of all block indices."""
    return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)


def map_tiles(
    texts: DataFrame,
    assignments: DataFrame,
    similarity: Similarity,
    summarise: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Join texts to their tiles, compare all pairs in each tile and apply ``summarise`` to the result.

    ``assignments`` has ``hood``, ``tile``, ``doc_id`` and any extra columns. ``summarise`` receives a tile's
    adjacency matrix followed by those columns, sorted by ``doc_id``, and yields output rows.
    """

    def iter_shingled_rows(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            yield from (
                (*row, shingles)
                for row, shingles in zip(iter_rows([batch.drop_columns("text")]), sets)
            )

    def process_partition(batches: Batches) -> Iterator[tuple]:
        for _, tile in groupby(iter_shingled_rows(batches), key=itemgetter(0, 1)):
            *columns, sets = zip(*tile)
            sizes = np.array([len(shingles) for shingles in sets])
            yield from summarise(
                similarity.links(intersection_sizes(sets), sizes[:, None] + sizes),
                *columns,
            )

    measured_assignments = measure(assignments)
    candidate_texts = (
        texts
        if measured_assignments.fits_broadcast
        else bloom_split(texts, measured_assignments, ["doc_id"])[0]
    )
    tiles = candidate_texts.join(
        broadcast_if_small(measured_assignments), "doc_id"
    ).select(*assignments.columns, "text")
    return map_rows(
        tiles.repartition("hood", "tile").sortWithinPartitions(
            "hood", "tile", "doc_id"
        ),
        process_partition,
        schema,
    )


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of different sets by multiplying membership matrices.

    Elements found in only one set or in all sets need no column, so near-duplicates need few columns.
    """
    n = len(sets)
    set_idx = np.repeat(np.arange(n), [len(elements) for elements in sets])
    _, element_idx, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    overlaps = np.full((n, n), np.count_nonzero(frequencies == n))

    has_column = (frequencies > 1) & (frequencies < n)
    in_matrix = has_column[element_idx]
    row = set_idx[in_matrix]
    column = (np.cumsum(has_column) - 1)[element_idx[in_matrix]]
    n_columns = np.count_nonzero(has_column)
    step = _MAX_MATRIX_CELLS // n + 1
    for start in range(0, n_columns, step):
        in_slice = (column >= start) & (column < start + step)
        membership = np.zeros((n, min(step, n_columns - start)), np.float32)
        membership[row[in_slice], column[in_slice] - start] = 1
        overlaps += (membership @ membership.T).astype(np.int64)
    return overlaps
