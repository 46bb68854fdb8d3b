import pytest

from spendloom.errors import ConstraintError
from spendloom.operators import constraints, duplicates
from spendloom.operators.constraints import ForeignKey
from tests.support.tables import assert_rows, frame, collect_rows

ROWS = [
    ("a", "1"),
    ("a", "1"),
    ("a", None),
    ("A", "2"),
    ("b", "9"),
    ("b", "10"),
    (None, "5"),
    (None, "6"),
]


@pytest.fixture
def table(spark):
    return frame(spark, "key string, value string", ROWS)


def test_duplicate_key_ranking_includes_null_and_sorts_it_last_on_ties(table):
    assert collect_rows(duplicates.rank_duplicate_keys(table, ["key"])) == [
        ("a", 3, 1),
        ("b", 2, 2),
        (None, 2, 2),
    ]
    assert collect_rows(duplicates.top_duplicate_keys(table, ["key"], 2)) == [
        ("a", 3),
        ("b", 2),
    ]


def test_rows_with_duplicate_key_excludes_null_keys(table, either_scale):
    assert_rows(
        duplicates.rows_with_duplicate_key(table, ["key"]),
        [row for row in ROWS if row[0] in ("a", "b")],
    )


@pytest.mark.parametrize(("n", "keys"), [(4, "aaab"), (10, "aaabb")])
def test_preview_duplicates_groups_rows_by_key(table, n, keys):
    assert [
        key for key, _ in collect_rows(duplicates.preview_duplicates(table, ["key"], n))
    ] == [*keys]


def test_key_count_is_added_to_every_row(table):
    expected = [
        (key, value, sum(other_key == key for other_key, _ in ROWS))
        for key, value in ROWS
    ]
    assert_rows(duplicates.with_key_count(table, ["key"]), expected)


def test_grain_violations_sort_amounts_as_strings_with_nulls_first(table):
    violations_df = duplicates.find_grain_violations(
        table, "key", ["value"], ["-value"], k=3
    )
    assert collect_rows(violations_df) == [
        ("a", None, 3, 1),
        *[("a", "1", 3, 2)] * 2,
        ("b", "9", 2, 4),
        ("b", "10", 2, 5),
    ]


def test_most_common_per_key_does_not_mix_values_across_rows(spark):
    rows = [("k", "1", "9"), ("k", "2", "2"), ("k", "2", "2"), ("k", "9", "1")]
    df = frame(spark, "key string, a string, b string", rows)
    assert_rows(
        duplicates.most_common_per_key(df, ["key"], ["a", "b"]), [("k", "2", "2")]
    )


def test_insert_ignore_skips_existing_keys_and_duplicates(spark, either_scale):
    incoming_df = frame(
        spark, "key string, arrival int", [("a", 1), ("b", 3), ("b", 2), ("c", 4)]
    )
    existing_df = frame(spark, "key string", [("a",), ("z",)])
    assert_rows(
        duplicates.insert_ignore(incoming_df, existing_df, ["key"], ["arrival"]),
        [("b", 2), ("c", 4)],
    )


def test_primary_key_must_be_unique_and_non_null(table):
    violations_df = constraints.primary_key_violations(table, ["key"])
    assert_rows(
        violations_df,
        [("a", 3, "repeated_key"), ("b", 2, "repeated_key"), (None, 2, "null_key")],
    )
    with pytest.raises(ConstraintError):
        constraints.verify_primary_key(table.filter("value = '5'"), ["key"])
    with pytest.raises(ConstraintError):
        constraints.verify_primary_key(table.filter("key = 'b'"), ["key"])
    constraints.verify_primary_key(table.filter("key = 'b'"), ["key", "value"])


def test_null_foreign_key_counts_as_orphan_but_not_violation(spark, table):
    foreign_keys = [
        ForeignKey(
            "parent", ["key"], frame(spark, "key string", [("a",), ("a",), (None,)])
        )
    ]

    assert_rows(
        constraints.foreign_key_violations(table, foreign_keys),
        [("parent", 2, 6, 3, 2)],
    )
    assert_rows(
        constraints.count_orphans(table, foreign_keys),
        [("parent", 8, 5), ("all", 8, 5)],
    )
    with pytest.raises(ConstraintError, match="3 in parent"):
        constraints.verify_foreign_keys(table, foreign_keys)
    constraints.verify_foreign_keys(
        table.filter("key IS NULL OR key = 'a'"), foreign_keys
    )
