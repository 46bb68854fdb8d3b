"""Tests for which data is shuffled during a star schema load and refresh."""

import re
from hashlib import md5

from pyspark.sql import functions as F

from spendloom.layout import BRONZE_COLUMNS
from spendloom.operators import constraints
from spendloom.plans import star_refresh
from spendloom.plans.revisions import merge_revisions
from spendloom.runtime import BROADCAST_BYTES, session_setting
from tests.support.tables import (
    assert_rows,
    make_extract_df,
    frame,
    physical_plan,
    make_revisions_df,
)


def get_shuffle_keys(df):
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?)\)", physical_plan(df))
    return [re.findall(r"(\w+)#", columns) for columns in exchanges]


def test_diff_facts_shuffles_once_by_source_key(spark):
    def make_fact_row(key, *values):
        return (md5(f"{key}2024PIA".encode()).hexdigest(), key, 2024, "PIA", *values)

    schema = "fact_key string, key_value string, anio int, tipo_monto string, id_programa int, monto int"
    old_df = frame(
        spark,
        schema,
        [
            make_fact_row("same", 1, 5),
            make_fact_row("cut", 1, 5),
            make_fact_row("moved", 1, 5),
            make_fact_row("gone", 3, 5),
        ],
    )
    new_df = frame(
        spark,
        schema,
        [
            make_fact_row("same", 1, 5),
            make_fact_row("cut", 1, 4),
            make_fact_row("moved", 2, 5),
            make_fact_row("added", 4, 6),
        ],
    )
    changes_df = star_refresh.diff_facts(old_df, new_df)

    assert get_shuffle_keys(changes_df) == [["key_value"]]
    assert_rows(
        changes_df,
        [
            make_fact_row("same", 1, 5, 5, "kept"),
            make_fact_row("cut", 1, 4, 5, "updated"),
            make_fact_row("moved", 2, 5, 5, "updated"),
            make_fact_row("gone", 3, None, 5, "deleted"),
            make_fact_row("added", 4, 6, None, "inserted"),
        ],
    )


def test_primary_key_check_groups_by_key_only_on_duplicate_hashes(spark, monkeypatch):
    keys_df = frame(spark, "key string", [("a",), ("b",)])
    grouped_key_types = []
    find_violations = constraints.primary_key_violations

    def find_violations_spy(df, key):
        grouped_key_types.extend(dict(df.dtypes)[name] for name in key)
        return find_violations(df, key)

    monkeypatch.setattr(constraints, "primary_key_violations", find_violations_spy)
    constraints.verify_primary_key(keys_df, ["key"])
    assert grouped_key_types == ["bigint"]

    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("bigint"))
    constraints.verify_primary_key(keys_df, ["key"])
    assert grouped_key_types == ["bigint", "bigint", "string"]


def test_merge_above_broadcast_threshold_avoids_shuffling_unaffected_rows(spark):
    rows = [{"key_value": str(n), "meta": None if n % 2 else ""} for n in range(100)]
    revisions_df = make_revisions_df(
        spark, *({**row, "arrival_id": n} for n, row in enumerate(rows[50:]))
    )
    with session_setting(spark, BROADCAST_BYTES, 1_000):
        merged_df = merge_revisions(
            make_extract_df(spark, BRONZE_COLUMNS, *rows[:80]), revisions_df
        )

    assert re.search(r"BroadcastHashJoin .*_block.*LeftAnti", physical_plan(merged_df))
    change_kinds = ["kept"] * 50 + ["updated"] * 30 + ["inserted"] * 20
    assert_rows(
        merged_df.select("key_value", "change_kind"),
        [(str(n), kind) for n, kind in enumerate(change_kinds)],
    )
