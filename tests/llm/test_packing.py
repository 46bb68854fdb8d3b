import os
import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendloom.llm import tokens
from spendloom.llm.packing import (
    MergeTreeConfig,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from tests.llm.support import documents, random_text, with_colliding_columns
from tests.support.tables import assert_rows, frame, collect_rows

FRAGMENTS = [
    *" \n\t\x0b\xa0\x01\x1ć.!'1",
    " ",
    "It's",
    "kalomi",
    "ΟΔΟΣ",
    "İ",
    "😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def make_pieces_df(spark, rows):
    return with_colliding_columns(
        frame(spark, "doc_id long, piece int, length long", rows)
    )


def count_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, *span in sorted(
        collect_rows(packed_df.fillna(0).select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append(span)
    for offsets, lengths in (zip(*spans) for spans in sequences.values()):
        assert [*offsets] == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered_ids", [10, 6000])
def test_encoder_matches_reference_tokenizer(name, remembered_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_WORDS_PER_CALL", 3)
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokens.Encoder(
        tokenizer.to_str(), slot_bits=6, remembered_ids=remembered_ids
    )
    for _ in range(10):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(100)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    lengths, loads = random.Random(2).choices(range(51), k=500), []
    for length, (bin_index, offset) in zip(lengths, best_fit(lengths, 50)):
        candidate_loads = [load for load in loads if load + length <= 50]
        loads += [] if candidate_loads else [0]
        assert offset == loads[bin_index] == max(candidate_loads, default=0)
        loads[bin_index] += length
    with pytest.raises(ValueError, match="length 51"):
        list(best_fit([51], 50))


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, random_text(random.Random(3), 20_000)),
        (None, "no id"),
    ]
    rows += rows[2:4]
    packed_df = pack_pieces(
        tokens.tokenize_and_split(
            documents(spark, rows), tokenizer_file(), 64, end_id=0
        ),
        64,
    )
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in collect_rows(assemble_sequences(packed_df))
    }

    actual = [
        (doc_id, piece, start, sequences[sequence_id][offset : offset + length])
        for doc_id, piece, start, length, _, sequence_id, offset in collect_rows(
            packed_df
        )
    ]
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, n // 64, n, ids[n : n + 64])
        for doc_id, ids in encoded
        for n in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert max(map(len, sequences.values())) == 64


def test_merging_underfilled_bins_across_groups_reduces_sequence_count(spark):
    rows = [
        (n, 0, length)
        for n, length in enumerate(random.Random(4).choices(range(1, 12), k=300))
    ]
    rows += [rows[0], (None, None, None)]
    merged_df = pack_pieces(
        make_pieces_df(spark, rows), 100, tree=MergeTreeConfig(group_items=20, fan_in=4)
    )
    unmerged_df = pack_pieces(
        make_pieces_df(spark, rows),
        100,
        tree=MergeTreeConfig(group_items=20, fan_in=20, nearly_full=0),
    )

    assert_rows(merged_df.select("doc_id", "piece", "length"), rows)
    lower_bound = sum(length or 0 for *_, length in rows) / 100
    assert (
        count_sequences(merged_df, 100)
        <= lower_bound * 1.2
        < count_sequences(unmerged_df, 100)
    )


def test_empty_input_returns_no_pieces(spark):
    assert_rows(
        pack_pieces(
            tokens.tokenize_and_split(documents(spark, []), tokenizer_file(), 64, 0), 64
        ),
        [],
    )
