"""Represent texts as bags of passages, each with a fixed-length feature vector."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendloom.llm.words import (
    Words,
    combine_hashes,
    positions_within_groups,
    ngram_hashes,
    utf8_values,
)

PASSAGE_WORDS = 64

_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t",
    "\n\r",
    *string.punctuation,
]
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        len(_BYTE_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_N_WORD_BUCKETS = 64
_N_WORD_LENGTHS = 16
_REPEAT_NGRAM_SIZES = (1, 4)

N_FEATURES = (
    _N_BYTE_CLASSES + _N_WORD_BUCKETS + _N_WORD_LENGTHS + len(_REPEAT_NGRAM_SIZES) + 2
)


@dataclass(frozen=True)
class PassageBags:
    """Passages grouped by text: one ``features`` row per passage, and each text's passage count (at least 1) in ``counts``."""

    features: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The row index of each text's first passage."""
        return np.cumsum(self.counts) - self.counts

    def take(self, indices: np.ndarray) -> PassageBags:
        """Return the bags at the given indices."""
        counts = self.counts[indices]
        return PassageBags(
            self.features[
                np.repeat(self.starts[indices], counts)
                + positions_within_groups(counts)
            ],
            counts,
        )

    def total(self, passage_values: np.ndarray) -> np.ndarray:
        """Sum values over the passages of each text."""
        return np.add.reduceat(passage_values, self.starts)

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for each of its passages."""
        return np.repeat(text_values, self.counts, axis=0)


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text into evenly sized passages of at most 64 words and compute their features.

    Features cover the distributions of byte classes, word hash buckets and word lengths, the fractions of
    words and 4-grams repeated within the same text, and the passage and text lengths. A text without words
    produces one empty passage.
    """
    values = utf8_values(texts)
    words = Words.of(values)
    counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    n = int(counts.sum())
    text_ids = np.repeat(np.arange(len(counts)), words.counts)
    passage_ids = (np.cumsum(counts) - counts)[text_ids] + positions_within_groups(
        words.counts
    ) * counts[text_ids] // words.counts[text_ids]

    def sqrt_frequencies(
        row_ids: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = (
            np.bincount(row_ids * n_bins + bins, minlength=n * n_bins)
            .reshape(n, n_bins)
            .astype(np.float32)
        )
        return np.sqrt(histogram / np.maximum(1, histogram.sum(axis=1, keepdims=True)))

    # A word's span includes its trailing whitespace, except for the last word of a text.
    spans = np.where(
        np.diff(text_ids, append=-1) == 0,
        np.diff(words.starts, append=0),
        words.lengths,
    )
    byte_classes = np.frombuffer(
        b"".join(map(bytes.strip, values)).translate(_BYTE_CLASS_TABLE), np.uint8
    )
    hashes = words.hashes()
    columns = [
        sqrt_frequencies(np.repeat(passage_ids, spans), byte_classes, _N_BYTE_CLASSES),
        sqrt_frequencies(
            passage_ids, (hashes % _N_WORD_BUCKETS).view(np.int64), _N_WORD_BUCKETS
        ),
        sqrt_frequencies(
            passage_ids, np.minimum(words.lengths, _N_WORD_LENGTHS) - 1, _N_WORD_LENGTHS
        ),
        *(
            sqrt_frequencies(
                passage_ids, _is_repeated_ngram(hashes, text_ids, size), 2
            )[:, 1]
            for size in _REPEAT_NGRAM_SIZES
        ),
        np.log1p(np.bincount(passage_ids, minlength=n)) / 4,
        np.log1p(np.repeat(words.counts, counts)) / 8,
    ]
    return PassageBags(np.column_stack(columns).astype(np.float32), counts)


def _is_repeated_ngram(hashes: np.ndarray, text_ids: np.ndarray, n: int) -> np.ndarray:
    """Return whether the n-gram starting at each word also occurs elsewhere in the same text."""
    ngram_keys = combine_hashes(text_ids.view(np.uint64), ngram_hashes(hashes, n))
    valid_starts = np.flatnonzero(
        text_ids == np.append(text_ids, [-1] * (n - 1))[n - 1 :]
    )
    order = valid_starts[np.argsort(ngram_keys[valid_starts])]
    duplicates = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    is_repeated = np.zeros(len(ngram_keys), np.bool_)
    is_repeated[order[duplicates]] = is_repeated[order[duplicates + 1]] = True
    return is_repeated
