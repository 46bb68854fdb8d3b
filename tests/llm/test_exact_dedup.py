import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spendloom.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import documents, random_text
from tests.support.tables import assert_rows, collect_rows


def brute_force_dedup(rows):
    def normalize(text):
        return b"".join((text or "").encode().split())

    for doc_id, text in rows:
        group = [
            (-len(other or ""), n is None, n)
            for n, other in rows
            if normalize(other) == normalize(text)
        ]
        keep_id = min(group)[-1]
        yield doc_id, keep_id, len(group), keep_id == doc_id, hashlib.sha256(
            normalize(text)
        ).hexdigest()


def test_edge_cases_match_brute_force(spark, either_scale):
    long_text = random_text(random.Random(1), 150_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "ab",
        "a b",
        "a\nb",
        "A b",
        "a\xa0b",
        "😀😀",
        "😀 😀",
    ]
    texts += [long_text, f" {long_text}", long_text + "x"]
    rows = [*enumerate(texts), (3, "ab"), (4, "a b"), (None, "ab ")]
    assert_rows(find_exact_duplicates(documents(spark, rows)), brute_force_dedup(rows))


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rng = random.Random(2)
    rows = [(n, "".join(rng.choices("ab é", k=rng.randint(0, 7)))) for n in range(200)]
    config = ChunkingConfig(
        min_bytes=1, max_bytes=3, anchor_bytes=1, fingerprint_bits=1
    )
    assert_rows(
        find_exact_duplicates(documents(spark, rows + rows[:9]), chunking=config),
        brute_force_dedup(rows + rows[:9]),
    )


@pytest.mark.parametrize(
    "syllables", ["ka lo mi ren tu sa vo den pis qu", "да ни ко ст ве 山 川 日 月 木"]
)
def test_chunks_cover_text_and_are_stable_after_insertion(spark, syllables):
    text = random_text(random.Random(3), 10_000, syllables)
    chunked = documents(spark, [(1, text), (2, "shifted " + text)]).select(
        ChunkingConfig().chunks(F.col("text"))
    )
    (chunks,), (shifted_chunks,) = collect_rows(chunked)

    assert "".join(chunks).encode("latin-1") == text.encode()
    assert all(512 <= len(chunk) <= 4096 for chunk in chunks[:-1])
    assert len(set(chunks) & set(shifted_chunks)) > 0.7 * len(chunks)


def test_dedup_preserves_columns_and_keeps_one_row_per_group(spark):
    deduplicated = drop_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "a b"), (2, "a b"), (3, "c")])
    )
    assert_rows(deduplicated, collect_rows(documents(spark, [(2, "a b"), (3, "c")])))


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark, either_scale):
    expected = [
        (0, "z copy"),
        (1, "unique"),
        (2, "good"),
        (2, None),
        (3, "a  b"),
        (None, "first"),
        (None, "second"),
    ]
    duplicates = [(1, "z copy"), (3, "ab"), (4, "a b"), (None, "good"), (None, "first")]
    assert_rows(
        drop_exact_duplicates(documents(spark, duplicates + expected)),
        collect_rows(documents(spark, expected)),
    )


def test_empty_input_returns_no_duplicates(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])
