import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm.jaccard import (
    Similarity,
    Tuning,
    count_links,
    drop_similar,
    similar_groups,
    verification,
)
from spendloom.llm.jaccard.ordering import choose_size_boundary
from spendloom.llm.words import shingle_sets
from tests.llm.support import documents, random_text
from tests.support.tables import assert_rows, collect_rows

SMALL_LIMITS = {"sketch_bits": 12, "short_list": 3, "list_piece": 10, "block_docs": 6}


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def similar_pairs(rows, similarity):
    sets = {doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(
            sets[a] | sets[b]
        ):
            yield a, b


def brute_force_dedup(rows, similarity):
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in similar_pairs(rows, similarity):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = {
            doc_id: low if root == high else root
            for doc_id, root in component_ids.items()
        }
    return [
        (doc_id, len(shingles(text, similarity.shingle_words)), component_ids[doc_id])
        for doc_id, text in rows
    ]


def generate_near_duplicates(seed):
    """Generate clusters of texts of varied lengths using small edits, so that many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    shared_passage = random_text(rng, 25).split()
    for length in (1, 2, 4, 7, 12, 20, 35, 60, 110, 450):
        cluster = [
            random_text(rng, length).split()
            + shared_passage * (length % 3 == 1 and length > 1)
        ]
        for _ in range(rng.choice([4, 30])):
            words = [*rng.choice(cluster)]
            for _ in range(rng.randint(0, 1 + length // 30)):
                position = rng.randint(0, len(words))
                words[position : position + rng.randint(0, 1)] = random_text(
                    rng, rng.randint(0, 2)
                ).split()
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    return list(zip(rng.sample(range(-100, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "tuning"),
    [
        (Similarity(3, 90), Tuning()),
        (Similarity(5, 80), Tuning(boundary=30, **SMALL_LIMITS)),
        (Similarity(1, 50), Tuning(boundary=6, **SMALL_LIMITS)),
        (Similarity(2, 75), Tuning(boundary=0, short_list=1000)),
    ],
)
def test_groups_match_brute_force(spark, similarity, tuning):
    rows = generate_near_duplicates(similarity.percent)
    assert_rows(
        similar_groups(documents(spark, rows), similarity, tuning),
        brute_force_dedup(rows, similarity),
    )


def test_every_link_is_counted_once(spark):
    similarity, rows = Similarity(2, 80), [
        *generate_near_duplicates(7),
        (2000, None),
        (2001, " "),
        (2002, " "),
        (None, "no id"),
    ]
    expected_counts = Counter(chain(*similar_pairs(rows, similarity)))
    rows += rows[:40]
    result = count_links(documents(spark, rows), similarity, Tuning(**SMALL_LIMITS))
    assert_rows(result, [(doc_id, expected_counts[doc_id]) for doc_id, _ in rows])


def test_handles_edge_cases_and_exact_threshold(spark, either_scale):
    long_text = random_text(random.Random(1), 60_000)
    twelve_words = "a b c d e f g h i j k l"
    texts = [
        None,
        None,
        "",
        " \t",
        "One",
        "oNE\n",
        "É",
        "é",
        "one one",
        "a\xa0b",
        "a b",
        long_text,
        long_text + " end",
    ]
    rows = list(enumerate([*texts, twelve_words, twelve_words[:-2], twelve_words[:-4]]))
    rows += rows[3:6]
    expected = [*brute_force_dedup(rows, Similarity(3, 90)), (None, 1, 4)]
    assert_rows(
        similar_groups(documents(spark, [*rows, (None, "one")]), Similarity(3, 90)),
        expected,
    )


def test_large_cluster_is_verified_in_bounded_tiles_without_all_pairs_comparison(
    spark, monkeypatch
):
    words = random_text(random.Random(2), 150).split()
    rows = [
        (n, " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]]))
        for n in range(1500)
    ]
    original_compare_tiles = verification._compare_tiles
    tile_sizes = []

    def spy_compare_tiles(texts, tile_assignments, similarity):
        tile_sizes.extend(
            row["count"]
            for row in tile_assignments.groupBy("hood", "tile").count().collect()
        )
        return original_compare_tiles(texts, tile_assignments, similarity)

    monkeypatch.setattr(verification, "_compare_tiles", spy_compare_tiles)
    groups = similar_groups(
        documents(spark, rows), Similarity(3, 90), Tuning(block_docs=50, list_piece=200)
    )

    assert_rows(groups.groupBy("component_id").count(), [(0, 1500)])
    assert max(tile_sizes) < 100
    assert sum(size * size for size in tile_sizes) < len(rows) ** 2 / 5


def test_texts_with_duplicate_or_null_ids_are_separate_documents(spark):
    a, b, c, d = (random_text(random.Random(seed), 100) for seed in range(4))
    originals = [(1, a), (5, b), (5, c), (None, d)]
    near_duplicates = [(5, f"{a} end"), (9, f"{b} end"), (None, f"{c} end")]
    docs = documents(spark, originals + near_duplicates)

    expected_groups = [
        (1, 96, 1),
        (5, 96, 5),
        (5, 96, 5),
        (None, 96, None),
        (5, 97, 1),
        (9, 97, 5),
        (None, 97, 5),
    ]
    assert_rows(similar_groups(docs), expected_groups)
    assert_rows(drop_similar(docs), collect_rows(documents(spark, originals)))


def test_duplicate_rows_exceeding_tile_size_are_compared_once(spark):
    text = random_text(random.Random(5), 30)
    duplicates = spark.range(200_000).selectExpr("7L AS doc_id", f"'{text}' AS text")
    groups = similar_groups(
        duplicates.union(
            documents(spark, [(3, f"{text} end")]).select("doc_id", "text")
        )
    )
    assert_rows(
        groups.groupBy("doc_id", "component_id").count(), [(3, 3, 1), (7, 3, 200_000)]
    )


def test_hashing_preserves_distinct_shingle_counts():
    rng = random.Random(4)
    fragments = [
        "a",
        "A",
        "\0",
        "é",
        "abcdefgh",
        "abcdefg",
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)]
    hashed = shingle_sets(pa.array(texts), 3)
    unhashed = [shingles(text, 3) for text in texts]

    assert [*map(len, hashed)] == [*map(len, unhashed)]
    assert len(np.unique(np.concatenate(hashed))) == len(set().union(*unhashed))


def test_longer_posting_lists_increase_size_boundary():
    def compute_boundary(frequency):
        return choose_size_boundary(
            np.array([0, frequency] * 50), np.ones(1000), Similarity(3, 90)
        )

    assert 0 < compute_boundary(1) < compute_boundary(10) < 999


def test_empty_input_returns_no_groups_or_links(spark):
    assert_rows(similar_groups(documents(spark, [])), [])
    assert_rows(count_links(documents(spark, [])), [])
