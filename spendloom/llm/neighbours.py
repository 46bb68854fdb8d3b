"""Approximate nearest neighbour search with learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions, and a small classifier learns to predict which
partitions contain a vector's neighbours (see ``routing``). Each row is indexed under its most probable partition.
A query probes its most probable partitions and ranks their rows by exact cosine similarity.

Inputs have ``vec_id`` and ``embedding``. Rows are excluded if the id is null, or if the vector is null,
empty, zero, or contains a null or non-finite component. Shorter vectors are zero-padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import literal_array
from spendloom.llm.routing import Router, fit_router
from spendloom.llm.tasks import Batches, map_columns
from spendloom.llm.vectors import (
    MATCH_SCHEMA,
    Vectors,
    top_k_matches,
    sample_vectors,
    nearest_in_block,
    filter_valid_vectors,
    vector_schema,
)
from spendloom.runtime import checkpoint


@dataclass(frozen=True)
class VectorIndex:
    """All valid ``rows`` with their index partition (``part``), and the number of partitions to probe per query.

    ``recall`` is the fraction of true neighbours found within ``n_probes`` partitions, measured on a sample.
    """

    rows: DataFrame
    router: Router
    part_sizes: np.ndarray
    n_probes: int = 1
    recall: float = 1.0


def build_index(
    vectors: DataFrame,
    k: int = 5,
    target_recall: float = 0.97,
    sample_rows: int = 8192,
    max_router_weights: int = 1 << 24,
    calibration_rows: int = 400,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over all valid vectors.

    The partition count grows with the square root of the row count, until the router has about
    ``max_router_weights`` weights. Each of its classifiers is fitted on a hash-based sample of at most
    ``sample_rows`` vectors. The ``k`` true neighbours of at most ``calibration_rows`` rows are then found by
    brute force over all rows, and the probe count is set to the minimum that achieves ``target_recall``.
    """
    valid_vectors = filter_valid_vectors(vectors)
    router = fit_router(valid_vectors, sample_rows, max_router_weights, seed)
    indexed_rows = checkpoint(router.assign(valid_vectors))
    part_sizes = np.zeros(router.n_parts, np.int64)
    for part, size in indexed_rows.groupBy("part").count().collect():
        part_sizes[part] = size
    index = VectorIndex(indexed_rows, router, part_sizes)
    return (
        _calibrate_probes(index, k, target_recall, calibration_rows, seed + 1)
        if len(part_sizes) > 1
        else index
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int = 5, block_values: int = 1 << 21
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and cosine ``score``.

    Rows with the query's own id are excluded, and ties go to the smaller ``vec_id``. Extra partitions are
    probed until they cover more than ``k`` rows, so a query returns fewer results only if the index has no
    more rows. Duplicate rows and queries count once. Empty inputs return an empty result.

    A partition's rows and queries are compared in blocks of about ``block_values`` vector components, which
    bounds task memory even for hot partitions.
    """
    dimension = index.router.dimension
    probes = _route_queries(filter_valid_vectors(queries), index, k + 1)
    block_rows = max(1, block_values // dimension)
    n_row_blocks = F.get(
        literal_array((-(-index.part_sizes // block_rows)).tolist(), "long"),
        F.col("part"),
    )
    # One row per index partition, so the router size bounds the broadcast.
    block_counts = probes.groupBy("part").agg(
        n_row_blocks.alias("n_row"), F.ceil(F.count("*") / block_rows).alias("n_query")
    )
    block_counts = F.broadcast(checkpoint(block_counts.filter("n_row > 0")))

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        block = F.pmod(F.xxhash64("vec_id"), F.col(f"n_{side}")).alias(f"{side}_block")
        other_blocks = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"n_{other_side}") - 1)
        ).alias(f"{other_side}_block")
        replicated = df.join(block_counts, "part").select(
            "part", block, other_blocks, "vec_id", "embedding"
        )
        return replicated.groupBy("part", "row_block", "query_block")

    def rerank(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if query_block.num_rows and row_block.num_rows:
            matches += nearest_in_block(
                Vectors.of(query_block, dimension), Vectors.of(row_block, dimension), k
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)],
            names=["query_id", "vec_id", "score"],
        )

    tiles = group_by_tile(probes, "query", "row").cogroup(
        group_by_tile(index.rows, "row", "query")
    )
    return top_k_matches(tiles.applyInArrow(rerank, MATCH_SCHEMA), k)


def _route_queries(queries: DataFrame, index: VectorIndex, min_rows: int) -> DataFrame:
    """Return one row per query and probed ``part``: the top ``n_probes``, plus more until they cover ``min_rows``.

    Routes are checkpointed before the explode, so each vector is stored once regardless of its probe count.
    """
    router = index.router
    part_sizes = index.part_sizes
    n_probes = index.n_probes

    def route(batches: Batches) -> Iterator[tuple]:
        for batch, logits in router.scored(batches):
            ranking = np.argsort(-logits, axis=1, kind="stable")
            sizes = part_sizes[ranking]
            is_probed = (np.arange(len(part_sizes)) < n_probes) | (
                np.cumsum(sizes, axis=1) - sizes < min_rows
            )
            offsets = pa.array([0, *np.cumsum(is_probed.sum(axis=1))], pa.int32())
            yield batch["vec_id"], batch["embedding"], pa.ListArray.from_arrays(
                offsets, ranking[is_probed]
            )

    routes = checkpoint(
        map_columns(queries, route, f"{vector_schema(queries)}, parts array<int>")
    )
    return routes.select("vec_id", "embedding", F.explode("parts").alias("part"))


def _calibrate_probes(
    index: VectorIndex, k: int, target_recall: float, n_rows: int, seed: int
) -> VectorIndex:
    sample = sample_vectors(index.rows, n_rows, seed)
    dimension = index.router.dimension
    queries = Vectors.of(sample, dimension)

    def brute_force_search(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield from nearest_in_block(queries, Vectors.of(batch, dimension), k)

    true_neighbours = top_k_matches(
        map_columns(index.rows, brute_force_search, MATCH_SCHEMA), k
    )
    matches = index.rows.join(F.broadcast(true_neighbours), "vec_id").select(
        "query_id", "vec_id", "part"
    )
    matches = matches.distinct().toArrow()
    if not matches.num_rows:
        return replace(index, n_probes=index.router.n_parts)
    probe_ranks = (
        np.argsort(
            np.argsort(-index.router.logits(sample), axis=1, kind="stable"), axis=1
        )
        + 1
    )
    required_probes = probe_ranks[
        np.searchsorted(queries.ids, matches["query_id"].to_numpy()),
        matches["part"].to_numpy(),
    ]
    n_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return replace(
        index, n_probes=n_probes, recall=float(np.mean(required_probes <= n_probes))
    )
