"""Tests for CSV scans, clustered files and JDBC tables. The edge-case strings are synthetic test data."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from spendloom import Warehouse
from spendloom.errors import MissingInputError
from spendloom.layout import BRONZE_COLUMNS
from spendloom.plans.dimensions import JOIN_CODES
from spendloom.queries import loads
from spendloom.runtime import session_setting
from spendloom.sources import csv_files
from tests.support.tables import assert_rows, frame, collect_rows, read_rows

LINE_BREAKS = ["a\nb", "a\r\nb", "\r", "a\r"]
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "a,b",
    *LINE_BREAKS,
    "\\",
    'a\\"',
    "#",
    "NaN",
    "007",
]
VALUES = st.none() | st.text(' \t\r\n",\\#aÑ\u0303\xa0\ufeff😀', max_size=5)


@given(st.lists(st.tuples(VALUES, VALUES), min_size=100, max_size=300))
@example([(first, second) for first in EDGE_CASE_VALUES for second in EDGE_CASE_VALUES])
def test_csv_round_trip_preserves_values(spark, rows):
    assert_rows(
        Warehouse(spark).write_table(
            "t", frame(spark, "a string, b string", rows), file_format="csv"
        ),
        rows,
    )


def test_write_csv_uses_standard_quoting(spark, tmp_path):
    df = frame(spark, "a string, b string, c string", [(None, "", ' x"\\')]).coalesce(1)
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert [path.read_bytes() for path in tmp_path.glob("out/*.csv")] == [
        b'a,b,c\n,""," x""\\"\n'
    ]


def test_lossy_and_text_scans_differ_in_null_handling(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_bytes(b'a,b,c,d,e\n007,,"",NA,"x""\xff"\n')
    assert_rows(
        csv_files.scan_lossy_csv(spark, str(path)),
        [("007", None, "", "NA", 'x"\ufffd')],
    )
    assert_rows(
        csv_files.scan_text_csv(spark, str(path)),
        [("007", None, None, None, 'x"\ufffd')],
    )


def test_scan_delimited_strips_byte_order_mark(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('a;b\r\n"1;\n2";3,4\r\n', encoding="utf-8-sig", newline="")
    df = csv_files.scan_delimited(spark, str(path), ";")
    assert df.columns == ["a", "b"]
    assert_rows(df, [("1;\n2", "3,4")])


def test_files_with_different_headers_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,pim_2024\nk,1\n")
    (tmp_path / "b.csv").write_text("key,pim_2025\nk,2\n")
    assert_rows(
        csv_files.scan_lossy_csv(spark, str(tmp_path)),
        [("k", "1", None), ("k", None, "2")],
    )


def test_scan_partitions_multiline_csv_and_rejects_records_with_extra_fields(
    spark, tmp_path
):
    path = tmp_path / "t.csv"
    rejected_path = str(tmp_path / "aside")
    path.write_bytes(b"a,b,c\n" + b'1,"x\ny",3\n' * 30 + b"4,5,6,7\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 64):
        df = csv_files.scan_text_csv(spark, str(path), rejected_to=rejected_path)

    assert df.rdd.getNumPartitions() >= 5
    assert_rows(df, [("1", "x\ny", "3")] * 30)
    assert_rows(
        spark.read.parquet(rejected_path).select("record_no", "raw_record"),
        [(62, b"4,5,6,7")],
    )


def test_clustered_files_are_range_partitioned_sorted_and_complete(
    spark, medium_data, warehouse
):
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        report = collect_rows(
            loads.bronze_clustered_layout(spark, medium_data, warehouse.root)
        )
    (table_dir,) = warehouse.require("bronze_clustered").paths("bronze_clustered")
    files = sorted(Path(table_dir).glob("*.parquet"))
    keys = [
        key
        for file in files
        for key in collect_rows(pq.read_table(file, columns=[*JOIN_CODES]))
    ]

    assert len(files) > 4
    assert keys == sorted(keys, key=lambda key: [(code is None, code) for code in key])
    source_counts = Counter(
        tuple(map(row.get, JOIN_CODES))
        for row in read_rows(medium_data, "spend_bronze")
    )
    assert (
        Counter(keys)
        == source_counts
        == {tuple(key): n_rows for *key, n_rows, _ in report}
    )

    unit = keys[len(keys) // 2][0]
    column_index = BRONZE_COLUMNS.index("sec_ejec")
    column_stats = (
        pq.read_metadata(file).row_group(0).column(column_index).statistics
        for file in files
    )
    assert sum(stats.min <= unit <= stats.max for stats in column_stats) <= 2


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.csv"):
        csv_files.scan_text_csv(spark, str(tmp_path / "absent.csv"))
