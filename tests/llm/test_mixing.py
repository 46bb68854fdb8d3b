import random
from collections import Counter
from itertools import accumulate

import pytest

from spendloom.llm.documents import has_words
from spendloom.llm.mixing import mix_sources
from spendloom.llm.queries import build_weighted_mix
from spendloom.runtime import BROADCAST_BYTES, ROWS_PER_TASK, session_setting
from tests.llm.support import with_colliding_columns
from tests.support.tables import assert_rows, frame, physical_plan, collect_rows

SOURCES = {"hot": 150, "b": 30, "Z": 40, "é": 2, "": 25, None: 1}


def make_docs_df(spark, rows):
    return with_colliding_columns(
        frame(spark, "doc_id long, source string, text string", rows)
    )


def redistribute_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: i % 3 + 1 for i, name in enumerate(names)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = [name for name in shares if shares[name] > 3 * sizes[name]]
        if not capped:
            return targets | shares
        targets |= {name: 3 * sizes[name] for name in capped}
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = [source for source, n in SOURCES.items() for _ in range(n)]
    rows = [(n, source, "w\t" * rng.randint(1, 20)) for n, source in enumerate(sources)]
    return [
        *rows,
        rows[0],
        (None, "b", "no id"),
        (900, "b", None),
        (901, "wordless", " "),
        (902, "b", "x" * 1_000_000),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_weighted_mix(make_docs_df(spark, rows))


def test_each_source_is_within_one_document_of_redistributed_target(rows, mix):
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    targets = redistribute_targets(sizes)
    result = collect_rows(mix.documents)

    assert Counter(row[0] for row in result) == Counter(row[0] for row in rows)
    for _, size, source_size, target, words, source, copies in result:
        assert (source_size, target, words) == (
            sizes[source],
            pytest.approx(targets[source]),
            size * copies,
        )
        assert copies <= 3
        sampled_words[source] += words
    assert all(
        abs(sampled_words[source] - target) <= 20 for source, target in targets.items()
    )
    assert 0 <= sampled_words.total() - sizes.total() < 20
    assert sampled_words["é"] == 3 * sizes["é"]


def test_schedule_is_contiguous_and_first_half_preserves_source_proportions(mix):
    schedule = mix.schedule.orderBy("start").toPandas()
    assert schedule["finish_time"].is_monotonic_increasing
    assert schedule["start"].tolist() == [0, *accumulate(schedule["size"][:-1])]

    first_half = schedule[schedule["start"] < schedule["size"].sum() / 2]
    first_half_sizes, total_sizes = (
        part.groupby("source")["size"].sum() for part in (first_half, schedule)
    )
    assert (abs(first_half_sizes - total_sizes / 2) <= 30).all()


def test_copy_counts_match_schedule_occurrences(mix):
    copies = collect_rows(mix.documents.select("doc_id", "copies"))
    assert_rows(
        mix.schedule.select("doc_id"),
        [(doc_id,) for doc_id, n in copies for _ in range(n)],
    )


def test_cutoff_can_fall_between_duplicate_rows(spark):
    sizes_df = frame(
        spark, "doc_id long, source string, size long", [(None, None, 1)] * 4
    )
    mixed = mix_sources(
        sizes_df, frame(spark, "source string, weight double", [(None, 1.0)]), share=1.5
    )
    assert_rows(mixed.documents.select("copies"), [(2,), (2,), (1,), (1,)])


def test_take_avoids_shuffle_when_ids_exceed_broadcast_limit(spark, rows, mix):
    docs_df = make_docs_df(spark, rows)
    with session_setting(spark, BROADCAST_BYTES, 1000):
        sampled_df = mix.take(docs_df.where(has_words()))
    max_copies = dict(collect_rows(mix.documents.groupBy("doc_id").max("copies")))

    assert "Exchange hashpartitioning" not in physical_plan(sampled_df)
    assert_rows(
        sampled_df,
        [row for row in collect_rows(docs_df) for _ in range(max_copies[row[0]])],
    )


def test_schedule_is_independent_of_partitioning(spark, rows, mix):
    with session_setting(spark, ROWS_PER_TASK, 40):
        repartitioned_mix = build_weighted_mix(
            make_docs_df(spark, rows[::-1]).repartition(3)
        )
    assert_rows(repartitioned_mix.schedule, collect_rows(mix.schedule))


def test_unweighted_sources_and_null_sizes_are_not_sampled(spark):
    sizes_df = frame(
        spark,
        "doc_id long, source string, size long",
        [(1, "a", 5), (2, "b", 5), (3, "a", None)],
    )
    weights_df = frame(
        spark, "source string, weight double", [("a", 0.25), ("absent", 9.0)]
    )
    assert_rows(
        mix_sources(sizes_df, weights_df).documents.select("doc_id", "taken"),
        [(1, 10), (2, 0), (3, 0)],
    )


def test_empty_input_returns_empty_mix(spark):
    assert_rows(build_weighted_mix(make_docs_df(spark, [])).documents, [])
