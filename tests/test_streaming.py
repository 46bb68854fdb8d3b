"""Tests for stream interruptions, restarts and late-arriving data."""

import os
from datetime import date

import pytest

from spendloom.runtime import session_setting
from spendloom.streaming.backfill import backfill
from spendloom.streaming.current_totals import CURRENT_TOTALS, track_current_totals
from spendloom.streaming.daily_quality import DAILY_QUALITY, monitor_daily_quality
from tests.support.tables import assert_rows, make_timestamp, make_revisions_df


def test_current_totals_apply_newer_revisions_and_ignore_stale_ones(
    spark, warehouse, tmp_path
):
    revisions_df = make_revisions_df(
        spark,
        {"arrival_id": 1, "sec_ejec": None, "pim_2026": "100"},
        {
            "arrival_id": 2,
            "sec_ejec": None,
            "meta": "2",
            "pim_2026": "1",
            "girado_2026": "",
        },
        {
            "arrival_id": 3,
            "sec_ejec": None,
            "published_at": make_timestamp(9),
            "pim_2026": "70",
            "girado_2026": "5",
        },
        {
            "arrival_id": 4,
            "sec_ejec": None,
            "published_at": make_timestamp(20),
            "pim_2026": "N/D",
        },
        {
            "arrival_id": 5,
            "sec_ejec": None,
            "published_at": make_timestamp(2),
            "pim_2026": "900",
        },
        {"arrival_id": 6, "key_value": None, "pim_2026": "900"},
    )
    backfill(
        revisions_df,
        "arrival_id",
        str(tmp_path / "feed"),
        lambda stream_df: track_current_totals(stream_df, warehouse, 2026),
    )
    assert_rows(warehouse.read(CURRENT_TOTALS), [(None, 2, 71, 0, 5)])


def test_daily_metrics_use_utc_dates_and_detect_redeliveries_across_batches(
    spark, warehouse, tmp_path
):
    revisions_df = make_revisions_df(
        spark,
        {
            "arrival_id": 1,
            "published_at": make_timestamp(2),
            "landed_at": make_timestamp(3),
        },
        {
            "arrival_id": 2,
            "key_value": None,
            "pia_2022": "-",
            "landed_at": make_timestamp(30),
        },
        {
            "arrival_id": 3,
            "published_at": make_timestamp(2),
            "landed_at": make_timestamp(3, microsecond=1),
        },
        {
            "arrival_id": 4,
            "published_at": make_timestamp(2, 23),
            "landed_at": make_timestamp(3),
        },
    )
    with session_setting(spark, "spark.sql.session.timeZone", "America/Bogota"):
        backfill(
            revisions_df,
            "arrival_id",
            str(tmp_path / "feed"),
            lambda stream_df: monitor_daily_quality(stream_df, warehouse),
            2,
        )
    assert_rows(
        warehouse.read(DAILY_QUALITY),
        [(date(2026, 3, 2), 3, 1, 0, 0, 1), (None, 1, 0, 1, 1, 0)],
    )
