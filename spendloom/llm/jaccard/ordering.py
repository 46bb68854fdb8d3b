"""Global shingle ordering by ascending frequency, and the size boundary between small and large sets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendloom.llm.jaccard.settings import SUBSET_SIZE, Similarity, Tuning
from spendloom.llm.tasks import Batches, map_rows, iter_rows, split_batches
from spendloom.llm.words import shingle_sets

_STRIPES = 256
# The histogram has one bin per set size below this limit. Above it, enumerating subsets is never cheaper.
_SIZE_HISTOGRAM_BINS = 1024
_COUNTERS_PER_DOCUMENT = 16


@dataclass(frozen=True)
class ShingleOrder:
    """A document frequency sketch in which shingles with the same leading hash bits share a counter."""

    counters: np.ndarray
    boundary: int

    def frequencies(self, shingles: np.ndarray) -> np.ndarray:
        """Return an upper bound on each shingle's document frequency."""
        return self.counters[_slots(shingles, len(self.counters))]


def count_shingles(
    texts: DataFrame, similarity: Similarity, tuning: Tuning
) -> ShingleOrder:
    """Compute the corpus's shingle frequency sketch and set size histogram in one array of bounded length.

    Each task counts its own partition, and the partial counts are then summed by stripe.
    """
    target_width = max(texts.count() * _COUNTERS_PER_DOCUMENT, 1 << 19)
    width = 1 << max(8, min(target_width.bit_length(), tuning.sketch_bits))
    stripe_length = (width + _SIZE_HISTOGRAM_BINS) // _STRIPES

    def count_partition(batches: Batches) -> Iterator[tuple]:
        counts = np.zeros(width + _SIZE_HISTOGRAM_BINS, np.uint32)
        for batch in split_batches(batches, "text"):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            size_slots = width + np.minimum(
                [len(shingles) for shingles in sets], _SIZE_HISTOGRAM_BINS - 1
            )
            np.add.at(
                counts,
                np.concatenate([_slots(np.concatenate(sets), width), size_slots]),
                np.uint32(1),
            )
        return (
            (stripe, _compress_counts(part))
            for stripe, part in enumerate(np.split(counts, _STRIPES))
            if part.any()
        )

    def merge_counts(batches: Batches) -> Iterator[tuple]:
        totals = defaultdict(lambda: np.zeros(stripe_length, np.uint64))
        for stripe, compressed in iter_rows(batches):
            totals[stripe] += _decompress_counts(compressed, stripe_length)
        return (
            (stripe, _compress_counts(np.minimum(total, 2**32 - 1)))
            for stripe, total in totals.items()
        )

    schema = "stripe int, counts binary"
    partial_counts = map_rows(
        texts.select("text"), count_partition, schema
    ).repartition("stripe")
    stripes = np.zeros((_STRIPES, stripe_length), np.uint32)
    for stripe, compressed in map_rows(partial_counts, merge_counts, schema).collect():
        stripes[stripe] = _decompress_counts(compressed, stripe_length)
    counters, size_histogram = np.split(stripes.ravel(), [width])
    boundary = (
        choose_size_boundary(counters, size_histogram[:-1], similarity)
        if tuning.boundary is None
        else tuning.boundary
    )
    return ShingleOrder(counters, boundary)


def choose_size_boundary(
    counters: np.ndarray, size_histogram: np.ndarray, similarity: Similarity
) -> int:
    """Return the lowest-cost size boundary: sets up to it enumerate subsets, and larger ones scan posting lists.

    A small set costs one posting per pair of prefix shingles. A large set costs one posting per prefix
    shingle plus the entries it scans. The prefix is the rarest fraction of a set, so its posting list length
    is estimated as the frequency at the corresponding quantile of all shingle occurrences.
    """
    frequencies, n_counters = np.unique(counters[counters > 0], return_counts=True)
    if not len(frequencies):
        return 0
    cumulative_counts = np.cumsum(frequencies * n_counters.astype(float))
    sizes = np.arange(len(size_histogram))
    prefix_length = np.minimum(sizes, similarity.prefix_length(sizes, SUBSET_SIZE))
    prefix_frequency = frequencies[
        np.searchsorted(
            cumulative_counts,
            cumulative_counts[-1] * (prefix_length / np.maximum(sizes, 1)),
        )
    ]
    # Subtract the noise floor: the baseline in even the lowest counters comes from hash collisions.
    list_length = np.maximum(1, prefix_frequency - np.quantile(counters, 0.1))
    subset_cost = prefix_length * (prefix_length - 1) / 2
    scan_cost = prefix_length * (1 + list_length)
    return int(np.argmin(np.cumsum(size_histogram * (subset_cost - scan_cost))))


def _slots(shingles: np.ndarray, width: int) -> np.ndarray:
    return (shingles >> (65 - width.bit_length())).view(np.int64)


def _compress_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype("<u4").tobytes(), "zstd", asbytes=True)


def _decompress_counts(compressed: bytes, length: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, 4 * length, "zstd"), "<u4")
