"""Exact cosine similarity ranking between two blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.words import positions_within_groups

MATCH_SCHEMA = "query_id long, vec_id long, score double"

_SCORES_PER_BLOCK = 1 << 21
_ROUNDING_MARGIN = 1e-12


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector without nulls."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return df.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.isnotnull("vec_id") & is_finite & is_nonzero
    )


def vector_schema(vectors: DataFrame) -> str:
    """Return the DDL schema fragment for the two columns produced by :func:`filter_valid_vectors`."""
    return (
        f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    )


def sample_vectors(vectors: DataFrame, n: int, seed: int) -> pa.Table:
    """Sample at most ``n`` rows, selecting ids first so that only the sampled vectors are shuffled."""
    ids = (
        vectors.select("vec_id")
        .orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id")
        .limit(n)
    )
    sampled = vectors.join(F.broadcast(ids), "vec_id", "left_semi")
    return (
        sampled.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .toArrow()
        .sort_by("vec_id")
    )


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query with their ``rank``. Each task prunes the rest before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", F.dense_rank().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k).distinct()


@dataclass(frozen=True)
class Vectors:
    """Ids and double-precision vectors, each scaled by a power of two to avoid overflow when squaring."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, dimension: int = 1) -> Vectors:
        """Read ``vec_id`` and ``embedding``, zero-padding the vectors to a common length of at least ``dimension``."""
        lengths = pc.list_value_length(rows["embedding"]).to_numpy()
        values = np.zeros((len(lengths), lengths.max(initial=dimension)))
        values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
            rows["embedding"]
        ).to_numpy()
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        return cls(rows["vec_id"].to_numpy(), np.ldexp(values, -exponents))

    @property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.sqrt(np.square(self.values).sum(axis=1))

    def directions(self, dimension: int) -> np.ndarray:
        """Return the first ``dimension`` components of each L2-normalised vector."""
        return self.values[:, :dimension] / self.norms[:, None]


def nearest_in_block(
    queries: Vectors, rows: Vectors, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query id, row id and cosine similarity columns for each query's ``k`` nearest neighbours.

    Self-matches are excluded and ties are broken by the smaller id. Matrix multiplication may round identical
    vectors differently, so it is only used to select candidates, which are then rescored pairwise.
    """
    rows = _limit_duplicate_vectors(rows, k + 1)
    dimension = rows.values.shape[1]
    n_candidates = min(k + 1, len(rows.ids))
    query_norms, row_norms = queries.norms, rows.norms
    unit_queries = queries.directions(dimension)
    unit_rows = rows.directions(dimension)
    step = _SCORES_PER_BLOCK // len(rows.ids) + 1
    for start in range(0, len(queries.ids), step):
        approx = unit_queries[start : start + step] @ unit_rows.T
        threshold = (
            np.partition(approx, -n_candidates)[:, -n_candidates, None]
            - _ROUNDING_MARGIN
        )
        q_idx, row_idx = np.nonzero(
            (approx >= threshold)
            & (queries.ids[start : start + step, None] != rows.ids)
        )
        q_idx += start
        products = _dot_products(
            queries.values[:, :dimension], q_idx, rows.values, row_idx
        )
        scores = products / (query_norms[q_idx] * row_norms[row_idx])
        top_k = np.lexsort((rows.ids[row_idx], -scores, q_idx))[
            positions_within_groups(np.bincount(q_idx - start)) < k
        ]
        yield queries.ids[q_idx[top_k]], rows.ids[row_idx[top_k]], scores[top_k]


def _dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute dot products for the given index pairs in chunks, since ties can make a whole block candidates."""
    step = _SCORES_PER_BLOCK // right.shape[1] + 1
    chunks = (slice(start, start + step) for start in range(0, len(left_idx) + 1, step))
    return np.concatenate(
        [
            (left[left_idx[chunk]] * right[right_idx[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )


def _limit_duplicate_vectors(rows: Vectors, n: int) -> Vectors:
    """Keep the ``n`` smallest distinct ids per group of identical vectors, since the rest always lose the tie-break."""
    values = np.ascontiguousarray(rows.values)
    _, group_ids = np.unique(
        values.view(f"V{values.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((rows.ids, group_ids))
    order = order[
        np.concatenate(
            [[True], (np.diff(group_ids[order]) != 0) | (np.diff(rows.ids[order]) != 0)]
        )
    ]
    keep_idx = order[positions_within_groups(np.bincount(group_ids[order])) < n]
    return Vectors(rows.ids[keep_idx], values[keep_idx])
