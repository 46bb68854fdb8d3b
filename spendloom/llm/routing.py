"""Two-level classifier that routes vectors to index partitions.

The coarse level is fitted on a single bounded sample. If the table needs more partitions than that sample
supports, each coarse partition is subdivided by the same method in its own task. The probability of a fine
partition is the probability of its parent times its conditional probability within that parent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.graph_partition import (
    partition_graph,
    fit_classifier,
    build_knn_graph,
)
from spendloom.llm.tasks import Batches, map_columns
from spendloom.llm.vectors import Vectors, sample_vectors, vector_schema

_GRAPH_DEGREE = 10
_SAMPLE_ROWS_PER_PART = 32
_LOGITS_PER_BLOCK = 1 << 21


@dataclass(frozen=True)
class Router:
    """Two linear classifiers, each stored as a matrix with one column per class and the bias in the last row.

    ``coarse`` predicts the coarse partition, and ``fine`` predicts among each partition's ``n_children`` children.
    """

    coarse: np.ndarray
    fine: np.ndarray
    n_children: np.ndarray

    @classmethod
    def of(
        cls, coarse: np.ndarray, fine_models: Sequence[tuple[int, np.ndarray]] = ()
    ) -> Router:
        """Build a router from the coarse classifier and an (id, weights) pair for each subdivided partition."""
        fine_weights = [_single_class_weights(len(coarse) - 1)] * coarse.shape[1]
        for part, weights in fine_models:
            fine_weights[part] = weights
        return cls(
            coarse,
            np.hstack(fine_weights),
            np.array([weights.shape[1] for weights in fine_weights]),
        )

    @property
    def dimension(self) -> int:
        """The maximum dimension of the indexed vectors."""
        return len(self.coarse) - 1

    @property
    def n_parts(self) -> int:
        """The number of fine partitions."""
        return self.fine.shape[1]

    def logits(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Compute partition logits for each row. A higher logit means more expected neighbours in that partition."""
        unit_vectors = (
            Vectors.of(rows, self.dimension)
            .directions(self.dimension)
            .astype(np.float32)
        )
        coarse, fine = (
            unit_vectors @ weights[:-1] + weights[-1]
            for weights in (self.coarse, self.fine)
        )
        sibling_logsumexp = np.logaddexp.reduceat(
            fine, np.cumsum(self.n_children) - self.n_children, axis=1
        )
        return fine + np.repeat(coarse - sibling_logsumexp, self.n_children, axis=1)

    def scored(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batch slices with their :meth:`logits`, sized to bound memory regardless of the partition count."""
        step = _LOGITS_PER_BLOCK // self.n_parts + 1
        for rows in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, batch.num_rows, step)
        ):
            yield rows, self.logits(rows)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Assign each vector to its most probable partition, returning ``vec_id``, ``embedding`` and ``part``."""

        def route_batches(batches: Batches) -> Iterator[tuple]:
            for rows, logits in self.scored(batches):
                yield rows["vec_id"], rows["embedding"], logits.argmax(axis=1)

        return map_columns(
            vectors, route_batches, f"{vector_schema(vectors)}, part int"
        )


def fit_router(
    vectors: DataFrame, sample_size: int, max_weights: int, seed: int
) -> Router:
    """Fit a router with about ``sqrt(n_rows) / 2`` partitions, capped at roughly ``max_weights`` weights.

    Each classifier is fitted on at most ``sample_size`` rows, with at least 32 distinct rows per partition.
    """
    n_rows, dimension = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    n_parts = min(math.isqrt(n_rows) // 2, max_weights // dimension)
    coarse = _fit_partition_classifier(
        sample_vectors(vectors, sample_size, seed), dimension, n_parts, seed
    )
    if n_parts * _SAMPLE_ROWS_PER_PART <= sample_size:
        return Router.of(coarse)

    def fit_fine_classifier(rows: pa.Table) -> pa.Table:
        weights = _fit_partition_classifier(rows, dimension, n_parts, seed)
        return pa.table({"part": rows["part"][:1], "weights": [weights.tobytes()]})

    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id", "embedding"), 11)
        / 2.0**53
    )
    sample = Router.of(coarse).assign(
        vectors.filter(sample_key < n_parts * _SAMPLE_ROWS_PER_PART / n_rows)
    )
    ranked = sample.withColumn(
        "place", F.row_number().over(Window.partitionBy("part").orderBy(sample_key))
    )
    groups = ranked.filter(F.col("place") <= sample_size).groupBy("part")
    fitted = groups.applyInArrow(
        fit_fine_classifier, "part int, weights binary"
    ).collect()
    fine_models = [
        (part, np.frombuffer(data, np.float32).reshape(dimension + 1, -1))
        for part, data in fitted
    ]
    return Router.of(coarse, fine_models)


def _fit_partition_classifier(
    rows: pa.Table, dimension: int, max_parts: int, seed: int
) -> np.ndarray:
    """Split the sample's k-NN graph into balanced partitions and fit a classifier to predict them."""
    sample = np.unique(
        Vectors.of(rows, dimension).directions(dimension).astype(np.float32), axis=0
    )
    n_parts = min(max_parts, len(sample) // _SAMPLE_ROWS_PER_PART)
    if n_parts < 2:
        return _single_class_weights(dimension)
    rng = np.random.default_rng(seed)
    graph = build_knn_graph(sample, _GRAPH_DEGREE)
    weights = fit_classifier(
        sample, partition_graph(graph, n_parts, rng)[graph], n_parts, rng
    )
    return np.vstack([weights["slope"], weights["bias"]])


def _single_class_weights(dimension: int) -> np.ndarray:
    return np.zeros((dimension + 1, 1), np.float32)
