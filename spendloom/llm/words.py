"""Vectorized tokenization and word shingling using NumPy arrays of 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendloom.llm.documents import WHITESPACE

_WORD_BYTE_TABLE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN + second)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def utf8_values(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text without decoding."""
    return texts.cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace.

    ``starts`` and ``lengths`` give each word's byte range in ``joined``; ``counts`` is the word count per text.
    """

    joined: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        """Tokenize UTF-8 encoded texts into words."""
        # Pad with spaces so an 8-byte read from anywhere in the last word stays in bounds.
        joined = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(joined.translate(_WORD_BYTE_TABLE), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        return cls(
            joined,
            starts,
            ends - starts,
            np.diff(np.searchsorted(starts, text_ends), prepend=0),
        )

    def spell(self, indexes: np.ndarray) -> list[str]:
        """Decode the words at the given indexes."""
        spans = zip(self.starts[indexes].tolist(), self.lengths[indexes].tolist())
        return [self.joined[start : start + length].decode() for start, length in spans]

    def hashes(self, *, keep_case: bool = False) -> np.ndarray:
        """Hash each word without truncation, lowercasing ASCII letters unless ``keep_case`` is set."""
        text = self.joined if keep_case else self.joined.lower()
        uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        n_blocks = (self.lengths + 7) >> 3
        block_offsets = positions_within_groups(n_blocks) << 3
        blocks = uint64_view[np.repeat(self.starts, n_blocks) + block_offsets]
        remaining = np.repeat(self.lengths, n_blocks) - block_offsets
        block_hashes = combine_hashes(
            remaining.astype(np.uint64),
            mix64(blocks & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
        )
        return np.diff(
            np.cumsum(block_hashes)[np.cumsum(n_blocks) - 1], prepend=np.uint64(0)
        )


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the array."""
    padded = np.concatenate([word_hashes, np.zeros(ngram_size, np.uint64)])
    combined = word_hashes
    for shift in range(1, ngram_size):
        combined = combined * _GOLDEN + padded[shift : shift + len(word_hashes)]
    return mix64(combined)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes for each text.

    A text with fewer than ``shingle_size`` words yields a single shingle; a text with no words yields none.
    """
    words = Words.of(utf8_values(texts))
    word_hashes = words.hashes()
    shingle_hashes = ngram_hashes(word_hashes, shingle_size)
    shingles_per_text = []
    for end, count in zip(np.cumsum(words.counts).tolist(), words.counts.tolist()):
        if count < shingle_size:
            shingles_per_text.append(
                ngram_hashes(word_hashes[end - count : end], shingle_size)[:1]
            )
        else:
            sorted_hashes = np.sort(
                shingle_hashes[end - count : end - shingle_size + 1]
            )
            shingles_per_text.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
    return shingles_per_text
