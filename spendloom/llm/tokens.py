"""Tokenize documents into chunks of token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spendloom.llm.documents import select_texts
from spendloom.llm.tasks import Batches, batched, map_columns, split_batches
from spendloom.llm.words import Words, positions_within_groups, utf8_values
from spendloom.sources.files import HadoopFiles

_PROBE_TEXT = " It's one  word\tor\ntwo,\r\n3 45 ?! é "
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 200

# Concatenated token ids for a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Caching wrapper that returns the same ids as the underlying tokenizer, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently, so words are cached by 64-bit hash
    and only cache misses are tokenized, which is several times faster. The cache has a fixed size, under
    100 MB by default. Other tokenizers bypass the cache and encode the full texts.
    """

    def __init__(
        self, tokenizer_json: str, slot_bits: int = 22, remembered_ids: int = 1 << 23
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        separator_ids = self._ids_of(_SEPARATOR)
        splits_on_whitespace = self._ids_of(_PROBE_TEXT) == [
            *chain(*map(self._ids_of, _PROBE_TEXT.split()))
        ]
        self._separator_id = (
            separator_ids[0]
            if splits_on_whitespace and len(separator_ids) == 1
            else None
        )
        self._slot_shift = 64 - slot_bits
        self._slots = np.zeros(
            1 << slot_bits,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._ids = np.zeros(remembered_ids, id_dtype)
        self._n_ids = 0

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids and the token count of each text."""
        if self._separator_id is None:
            return self._one_by_one(texts.to_pylist())
        words = Words.of(utf8_values(texts))
        entries = self._look_up(words)
        ids = self._ids[
            np.repeat(entries["start"], entries["count"])
            + positions_within_groups(entries["count"])
        ]
        text_ends = np.append(0, np.cumsum(entries["count"]))[np.cumsum(words.counts)]
        return ids.astype(np.uint32), np.diff(text_ends, prepend=0)

    def _look_up(self, words: Words) -> np.ndarray:
        """Return each word's cache entry, tokenizing any misses. A slot collision evicts the existing entry."""
        if self._n_ids + len(words.joined) > len(self._ids):
            self._slots[:], self._n_ids = 0, 0
        hashes = words.hashes(keep_case=True)
        entries = self._slots.take((hashes >> self._slot_shift).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        if len(misses):
            new_words = words.spell(misses[first_idx])
            ids, counts = map(
                np.concatenate,
                zip(*map(self._together, batched(new_words, _WORDS_PER_CALL))),
            )
            starts = self._remember(ids) + np.cumsum(counts) - counts
            new_entries = np.rec.fromarrays([new_hashes, starts, counts], entries.dtype)
            self._slots[new_hashes >> self._slot_shift], entries[misses] = (
                new_entries,
                new_entries[inverse_idx],
            )
        return entries

    def _remember(self, ids: np.ndarray) -> int:
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids)
        self._ids[start : self._n_ids] = ids
        return start

    def _together(self, words: Sequence[str]) -> Encoded:
        """Encode the words as one delimited string, or individually if any word produces the separator id."""
        ids = np.array(self._ids_of(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
        ends = np.flatnonzero(ids == self._separator_id)
        if len(ends) != len(words):
            return self._one_by_one(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _one_by_one(self, texts: Sequence[str]) -> Encoded:
        ids_per_text = [*map(self._ids_of, texts)]
        return np.fromiter(chain(*ids_per_text), np.uint32), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@dataclass(frozen=True)
class _BroadcastTokenizer:
    """Broadcast tokenizer definition. Each Python worker caches its encoder only for the lifetime of the broadcast."""

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder, with tokenizer parallelism disabled by default because each task has a single core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self.definition)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), append ``end_id``, and split into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian uint32). Null or empty text produces a single chunk containing only
    ``end_id``. Duplicate rows each produce their own chunks, and an empty input returns an empty result.
    """
    spark = docs.sparkSession
    broadcast = spark.sparkContext.broadcast(
        _BroadcastTokenizer(HadoopFiles(spark).read_text(tokenizer_file))
    )

    def tokenize(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text", 1 << 18):
            ids, counts = broadcast.value.encoder.encode(batch["text"])
            ids, n_tokens = (
                np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False),
                counts + 1,
            )
            n_chunks = -(-n_tokens // max_tokens)
            doc_idx = np.repeat(np.arange(len(n_tokens)), n_chunks)
            chunk_idx = positions_within_groups(n_chunks)
            lengths = np.minimum(max_tokens, n_tokens[doc_idx] - chunk_idx * max_tokens)
            chunk_bytes = [
                chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths)[:-1])
            ]
            yield batch["doc_id"].take(
                doc_idx
            ), chunk_idx, chunk_idx * max_tokens, lengths, chunk_bytes

    return map_columns(
        select_texts(docs),
        tokenize,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )
