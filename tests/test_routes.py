"""Tests for the gold, silver and star pipelines, using rows that expose their differences."""

from hashlib import md5

import pytest
from pyspark.sql import functions as F

from spendloom.errors import RejectedRowsError
from spendloom.layout import BRONZE_COLUMNS, MEASURES, RAW_COLUMNS
from spendloom.plans import dimensions, gold, gold_audits, star_audits
from spendloom.plans.revisions import upsert_revisions
from tests.support.tables import (
    assert_rows,
    make_extract_df,
    make_timestamp,
    make_revisions_df,
    collect_rows,
)


def make_line(key, *amounts, **codes):
    return {
        "key_value": key,
        "sec_ejec": "10",
        **codes,
        **{
            f"{measure}_2024": str(amount) for measure, amount in zip(MEASURES, amounts)
        },
    }


SOURCE_ROWS = [
    make_line("full", 100, 120, 110, 110, 90, 90, 90, fuente_financ=" a"),
    make_line("full", 50, meta="2"),
    make_line("blank", *[""] * 7),
    make_line("annual", 0, 0, 0, 70),
    make_line("certified", 0, 0, 30),
    make_line("offset", 40, -40),
    make_line("no unit", 10, sec_ejec=None),
]
MALFORMED_ROW = make_line("junk", 500, "N/D")


def test_staged_and_unified_gold_differ_in_filtering_and_hash_input(spark):
    raw_df = make_extract_df(spark, RAW_COLUMNS, *SOURCE_ROWS, MALFORMED_ROW)
    staged_df = gold.staged_gold(raw_df).accepted
    unified_df = gold.build_unified_gold(raw_df).accepted

    common_rows = [("full", 100), ("full", 50), ("no unit", 10)]
    assert_rows(staged_df.select("key_value", "pia"), common_rows)
    assert_rows(
        unified_df.select("key_value", "pia"),
        [*common_rows, ("annual", 0), ("certified", 0)],
    )
    assert (
        staged_df.filter("pia = 100").first().super_id
        == md5(b"full101A12024").hexdigest()
    )
    assert (
        unified_df.filter("pia = 100").first().super_id
        == md5(b"full101 a12024").hexdigest()
    )


def test_gold_load_reports_duplicates_and_strict_mode_aborts_on_rejected_rows(
    spark, warehouse
):
    raw_df = make_extract_df(
        spark, RAW_COLUMNS, *SOURCE_ROWS, SOURCE_ROWS[0], MALFORMED_ROW
    )
    with pytest.raises(RejectedRowsError):
        gold.load_staged_gold(raw_df, warehouse, strict=True)
    assert warehouse.current("gold") is None

    gold.load_staged_gold(raw_df, warehouse)
    assert warehouse.require("gold").notes == {"repeated_super_ids": 1}
    rejected_df = warehouse.read("gold", "rejected")
    assert_rows(
        rejected_df.select("pim_2024", "reject_reason"),
        [("N/D", "junk amount in pim_2024")],
    )


def test_audit_reports_every_status(spark):
    def get_audit_statuses(layers):
        return [
            row[-1] for row in sorted(collect_rows(gold_audits.audit_layers(layers)))
        ]

    review = "❌ REVIEW REQUIRED"
    immaterial = "✅ OK (Inmaterial)"
    valid_layers = gold.build_staged_layers(
        make_extract_df(spark, RAW_COLUMNS, *SOURCE_ROWS)
    )
    assert get_audit_statuses(valid_layers) == [
        *(
            "✅ OK",
            "ℹ️ Cleaned: 3 empty rows",
            immaterial,
            "✅ OK (Unique ID)",
            "✅ Clean",
        ),
        *(review, review, immaterial, review),
    ]

    assert_rows(
        gold_audits.audit_route(valid_layers.raw),
        collect_rows(gold_audits.audit_layers(valid_layers)),
    )

    corrupted_layers = valid_layers._replace(
        raw=valid_layers.raw.limit(1),
        filtered=valid_layers.filtered.withColumn(
            "pia_2022", F.lit(None).cast("decimal(18,2)")
        ),
        gold=valid_layers.gold.union(valid_layers.gold),
    )
    assert get_audit_statuses(corrupted_layers) == [
        *(review, "ℹ️ Cleaned: 3 empty rows", review, review, "⚠️ 4 rows have nulls"),
        *(review, review, review, review),
    ]


@pytest.mark.parametrize(
    ("lines", "published"), [(SOURCE_ROWS[1:], True), (SOURCE_ROWS, False)]
)
def test_candidates_are_published_only_without_key_violations(
    spark, warehouse, lines, published
):
    star_audits.check_fact_key(
        make_extract_df(spark, BRONZE_COLUMNS, *lines), warehouse
    )
    assert (
        star_audits.KEYED_CANDIDATES
        in warehouse.require(star_audits.KEY_VIOLATIONS).tables
    ) is published


@pytest.mark.parametrize(
    "deliveries", [[(1, 2, 3, 4, 5, 6)], [(1, 5), (2, 3, 4, 6), (1, 5)]]
)
def test_upsert_keeps_latest_revision_regardless_of_batching(
    spark, warehouse, deliveries
):
    existing_rows = [
        make_line("a", 1, meta=None),
        make_line("a", 2, meta=None),
        make_line("a", 3, meta=""),
        MALFORMED_ROW,
        MALFORMED_ROW,
    ]
    warehouse.write_table(
        "bronze", make_extract_df(spark, BRONZE_COLUMNS, *existing_rows)
    )
    revisions_df = make_revisions_df(
        spark,
        make_line("a", 10, meta=None, arrival_id=1, published_at=make_timestamp(9)),
        make_line("a", 20, meta=None, arrival_id=2, published_at=make_timestamp(2)),
        make_line("a", 30, meta=None, arrival_id=3),
        make_line("b", 40, arrival_id=4),
        make_line("b", 50, arrival_id=5),
        make_line("b", "x", arrival_id=6),
    )
    for arrival_ids in deliveries:
        merged_df = upsert_revisions(
            revisions_df.filter(F.col("arrival_id").isin(*arrival_ids)), warehouse
        )

    assert_rows(
        merged_df.select("pia_2024", "arrival_id", "change_kind"),
        [
            ("10", 1, "updated"),
            ("50", 5, "inserted"),
            ("3", None, "kept"),
            *[("500", None, "kept")] * 2,
        ],
    )
