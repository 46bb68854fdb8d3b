"""Balanced partitioning of a k-NN graph over sampled unit vectors, and a classifier that predicts the partitions."""

from __future__ import annotations

import numpy as np

from spendloom.llm.learning import Weights, minimise_adam, softmax

_ROWS_PER_BLOCK = 512
_SMOOTHING_STEPS, _SWAP_ROUNDS = 30, 20
_BATCH_ROWS = 1024
_STEPS = 300
_LEARNING_RATE = 0.3


def build_knn_graph(vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
    """Return the indices of each vector's ``n_neighbours`` nearest neighbours, plus its own index."""
    top_k = min(n_neighbours + 1, len(vectors))
    blocks = (
        vectors[start : start + _ROWS_PER_BLOCK]
        for start in range(0, len(vectors), _ROWS_PER_BLOCK)
    )
    return np.concatenate(
        [
            np.argpartition(block @ vectors.T, -top_k)[:, -top_k:].copy()
            for block in blocks
        ]
    )


def partition_graph(
    neighbours: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to a partition, keeping partition sizes balanced and the edge cut small.

    Uses recursive bisection. Each cut starts from a spectral approximation and is refined by swapping nodes.
    """
    partition_ids = np.zeros(len(neighbours), np.int64)

    def partition_subgraph(
        nodes: np.ndarray, edges: np.ndarray, first_partition: int, n: int
    ) -> None:
        if n == 1:
            partition_ids[nodes] = first_partition
            return
        is_left = _bisect(edges, len(nodes), len(nodes) * (n // 2) // n, rng)
        for mask, start, count in (
            (is_left, first_partition, n // 2),
            (~is_left, first_partition + n // 2, n - n // 2),
        ):
            local_indices = np.cumsum(mask) - 1
            partition_subgraph(
                nodes[mask],
                local_indices[edges[:, mask[edges].all(axis=0)]],
                start,
                count,
            )

    directed_edges = np.stack(
        [np.repeat(np.arange(len(neighbours)), neighbours.shape[1]), neighbours.ravel()]
    )
    directed_edges = directed_edges[:, directed_edges[0] != directed_edges[1]]
    partition_subgraph(
        np.arange(len(neighbours)),
        np.hstack([directed_edges, directed_edges[::-1]]),
        0,
        n_partitions,
    )
    return partition_ids


def fit_classifier(
    vectors: np.ndarray,
    neighbour_partitions: np.ndarray,
    n_partitions: int,
    rng: np.random.Generator,
) -> Weights:
    """Fit a softmax regression that predicts the distribution of each vector's ``neighbour_partitions``."""
    soft_labels = np.zeros((len(vectors), n_partitions), np.float32)
    np.add.at(
        soft_labels,
        (np.arange(len(vectors))[:, None], neighbour_partitions),
        1 / neighbour_partitions.shape[1],
    )

    def compute_gradient(weights: Weights) -> Weights:
        batch = rng.integers(len(vectors), size=_BATCH_ROWS)
        error = (
            softmax(vectors[batch] @ weights["slope"] + weights["bias"])
            - soft_labels[batch]
        ) / _BATCH_ROWS
        return {"slope": vectors[batch].T @ error, "bias": error.sum(axis=0)}

    initial_weights = {
        "slope": np.zeros((vectors.shape[1], n_partitions), np.float32),
        "bias": np.zeros(n_partitions, np.float32),
    }
    return minimise_adam(initial_weights, compute_gradient, _STEPS, _LEARNING_RATE)


def _bisect(
    edges: np.ndarray, n_nodes: int, n_left: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a boolean mask selecting ``n_left`` nodes with few edges to the rest of the graph."""
    src, dst = edges

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(src, values[dst], n_nodes)

    # Repeated neighbour averaging is a low-pass filter: it leaves the smoothest component of a random signal.
    signal = rng.normal(size=n_nodes)
    degree = np.bincount(src, minlength=n_nodes)
    for _ in range(_SMOOTHING_STEPS):
        signal = (signal + sum_neighbours(signal)) / (1 + degree)
        signal -= signal.mean()
    side = np.ones(n_nodes)
    side[np.argsort(signal)[:n_left]] = -1

    # Consider only a random half of the nodes per round, so neighbours don't keep swapping back and forth.
    for _ in range(_SWAP_ROUNDS):
        gain = -side * sum_neighbours(side)
        candidates = np.flatnonzero(rng.random(n_nodes) < 0.5)
        candidates = candidates[np.argsort(-gain[candidates], kind="stable")]
        left = candidates[side[candidates] < 0]
        right = candidates[side[candidates] > 0]
        pairs = np.stack([left[: len(right)], right[: len(left)]])
        side[pairs[:, gain[pairs].sum(axis=0) > 0]] *= -1
    return side < 0
