"""Tests for ID and fingerprint lists that exceed the broadcast threshold while their Bloom filters fit within it."""

import random

import pytest

from spendloom.llm.documents import without
from spendloom.llm.exact_dedup import ChunkingConfig, drop_exact_duplicates
from spendloom.llm.jaccard import similar_groups
from spendloom.runtime import BROADCAST_BYTES, session_setting
from tests.llm.support import documents, random_text
from tests.support.tables import assert_rows, physical_plan, collect_rows

ROWS = [(n, random_text(random.Random(n % 150), 60)) for n in range(200)]


@pytest.fixture(autouse=True)
def low_limit(spark):
    with session_setting(spark, BROADCAST_BYTES, 1000):
        yield


def test_removes_exactly_the_listed_documents(spark):
    docs = documents(spark, [*ROWS, ROWS[0], ROWS[1], (None, "no id")])
    result = without(docs, docs.filter("doc_id % 2 = 0 OR doc_id IS NULL"))
    assert "_words" in physical_plan(result)
    assert result.columns == docs.columns
    assert_rows(result, collect_rows(docs.filter("doc_id % 2 = 1 OR doc_id IS NULL")))


def test_fingerprint_collisions_do_not_merge_distinct_chunks(spark):
    deduplicated = drop_exact_duplicates(
        documents(spark, ROWS), chunking=ChunkingConfig(fingerprint_bits=8)
    )
    assert_rows(deduplicated.select("doc_id", "text"), ROWS[:150])


def test_finds_all_near_duplicates(spark):
    groups = similar_groups(
        documents(spark, [(n, f"{text} end{n}") for n, text in ROWS])
    )
    assert_rows(
        groups.select("doc_id", "component_id"), [(n, n % 150) for n, _ in ROWS]
    )
