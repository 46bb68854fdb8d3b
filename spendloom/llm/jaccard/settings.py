"""Jaccard similarity threshold, the filter bounds derived from it, and performance tuning settings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSET_SIZE = 2


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are tokenised on ASCII whitespace, and only A to Z are lowercased. The methods accept set sizes as
    scalars or arrays and use integer arithmetic only.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and percent lies between 1 and 100."
            )

    def links(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Return whether two sets with this overlap and combined size meet the similarity threshold."""
        return (overlap > 0) & (
            overlap * (100 + self.percent) >= summed_sizes * self.percent
        )

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of this size shares with any similar set."""
        return (size * self.percent + 99) // 100

    def prefix_length(self, size: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Return the prefix length, under a global ordering, that contains ``hits`` shingles of any similar set."""
        return size - self.least_overlap(size) + hits

    def largest_partner(
        self, size: np.ndarray, position: np.ndarray, hits: np.ndarray
    ) -> np.ndarray:
        """Return the maximum size of a match whose first ``hits`` shared shingles include the one at ``position``."""
        max_overlap = np.minimum(size, size - position + hits - 1)
        return max_overlap * (100 + self.percent) // self.percent - size

    def band_starts(self) -> np.ndarray:
        """Return each size band's lower bound, chosen so that similar sets fall in the same or adjacent bands."""
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(starts[-1] * 100 // min(self.percent, 99) + 1)
        return np.array(starts)


@dataclass(frozen=True)
class Tuning:
    """Performance settings that control task sizes. None of them affects the result.

    ``boundary`` is the maximum size of a small set; by default a cost model chooses it. The frequency sketch
    has at most ``2 ** sketch_bits`` counters. A posting list is scanned pairwise if it has up to
    ``short_list`` sets, and is sharded across tasks at about ``list_piece`` sets. A verification block
    holds about ``block_docs`` documents or ``block_shingles`` shingles.
    """

    boundary: int | None = None
    sketch_bits: int = 24
    short_list: int = 16
    list_piece: int = 1000
    block_docs: int = 512
    block_shingles: int = 500_000
