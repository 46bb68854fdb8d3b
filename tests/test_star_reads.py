"""Tests for which stored rows are rescanned during a star schema load and refresh."""

import pytest
from spendloom.layout import BRONZE_COLUMNS
from spendloom.plans import star_refresh
from spendloom.plans.dimensions import INSTITUTION, append_members
from tests.support.tables import assert_rows, make_extract_df, frame, make_revisions_df


def count_scanned_rows(df):
    """Collect ``df`` and return the number of rows output by the Parquet scan, before any filter."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_refresh_scans_only_revised_rows_for_new_dimension_members(
    spark, warehouse, monkeypatch
):
    scanned_row_counts = []

    def append_members_spy(release, dimension, rows):
        scanned_row_counts.append(count_scanned_rows(rows.select(*dimension.key)))
        return append_members(release, dimension, rows)

    monkeypatch.setattr(star_refresh, "append_members", append_members_spy)
    # The malformed amounts are synthetic test data.
    invalid_rows = [
        {"key_value": None, "sec_ejec": "2"},
        {"key_value": "junk", "sec_ejec": "3", "pia_2024": "N/D"},
    ]
    bronze_df = make_extract_df(
        spark,
        BRONZE_COLUMNS,
        *[{"key_value": "kept", "pia_2024": "5"}] * 20,
        *invalid_rows
    )
    revisions_df = make_revisions_df(
        spark,
        {"arrival_id": 1, "key_value": "new", "sec_ejec": "0", "pia_2024": "7"},
        {"arrival_id": 2, "key_value": "no unit", "sec_ejec": None, "pia_2024": "8"},
        {"arrival_id": 3, "key_value": "rejected", "sec_ejec": "9", "pia_2024": "N/D"},
    )
    star_refresh.initialize_star(bronze_df, warehouse)
    star = star_refresh.refresh_star(revisions_df, warehouse)

    assert scanned_row_counts == [2] * 4
    institutions_df = star.dimensions[INSTITUTION].select("sec_ejec", "id_institucion")
    assert_rows(institutions_df, [("1", 1), ("2", 2), ("3", 3), ("0", 4), (None, 5)])
    assert_rows(
        star.fact.select("key_value", "id_institucion", "monto"),
        [("kept", 1, 5), ("new", 4, 7)],
    )
