"""Tests for loading downloaded CSV files. The malformed records are synthetic test data."""

import re

import pytest

from spendloom.errors import HeaderError
from spendloom.layout import BRONZE_COLUMNS, RAW_COLUMNS
from spendloom.plans import dictionary
from spendloom.queries import history, loads
from tests.support import plain_csv
from tests.support.tables import assert_rows, frame, pack_rows, read_rows


def test_raw_load_matches_plain_python(spark, medium_data):
    expected = plain_csv.raw_rows(
        plain_csv.read_csv_files(medium_data, "v1/"), RAW_COLUMNS
    )
    assert_rows(
        loads.raw_csv_load(spark, medium_data), pack_rows(expected, RAW_COLUMNS)
    )


def test_bronze_load_matches_plain_python(spark, medium_data):
    expected = plain_csv.bronze_rows(plain_csv.read_csv_files(medium_data, "v2/"))
    assert_rows(
        loads.bronze_csv_load(spark, medium_data), pack_rows(expected, BRONZE_COLUMNS)
    )


INVALID_UTF8 = [b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"\xf0"]
CSV_FRAGMENTS = [
    b",",
    b",",
    b'"',
    b'""',
    b"\n",
    b"\\",
    b" ",
    b"NA",
    "ñ".encode(),
    *INVALID_UTF8,
]


def test_header_report_matches_plain_python(spark, medium_data):
    def describe_header(path, records):
        raw_names = plain_csv.parse_header(records)
        names = [plain_csv.to_snake_case(name) for name in raw_names]
        has_year = [bool(re.search(r"\d{4}", name)) for name in names]
        storage_order = sorted(
            range(len(names)),
            key=lambda index: (has_year[index], has_year[index] and names[index]),
        )
        for index, (raw_name, name) in enumerate(zip(raw_names, names)):
            position = storage_order.index(index) + 1
            yield path, index + 1, raw_name, name, plain_csv.normalize_simple_name(
                raw_name
            ), has_year[index], position, names.count(name) > 1

    expected = [
        row
        for file in plain_csv.read_csv_files(medium_data).items()
        for row in describe_header(*file)
    ]
    assert_rows(loads.header_normalization(spark, medium_data), expected)


def test_file_validation_matches_plain_python(spark, medium_data):
    def validate_file(path, records):
        n_columns = len(plain_csv.parse_header(records))
        data_records = records[1:]
        n_empty = data_records.count(b"")
        n_unclosed_quotes = sum(record.count(b'"') % 2 for record in data_records)
        field_counts = [
            len(plain_csv.fields(r.decode(errors="replace")))
            for r in data_records
            if r and r.count(b'"') % 2 == 0
        ]
        error_counts = [
            n_unclosed_quotes,
            sum(n > n_columns for n in field_counts),
            sum(n < n_columns for n in field_counts),
        ]
        error_counts.append(
            sum(not plain_csv.is_utf8(record) for record in data_records)
        )
        status_flags = {
            "not_csv": records[0].startswith(b"<"),
            "no_data": n_empty == len(data_records),
            "damaged": any(error_counts),
        }
        return (
            path,
            n_columns,
            len(data_records),
            n_empty,
            *error_counts,
            next(filter(status_flags.get, status_flags), "ok"),
        )

    expected = [
        validate_file(*file) for file in plain_csv.read_csv_files(medium_data).items()
    ]
    assert {row[-1] for row in expected} == {"not_csv", "no_data", "damaged", "ok"}
    assert_rows(loads.csv_file_validation(spark, medium_data), expected)


def dictionary_triples(data_dir):
    lines = sorted(
        read_rows(data_dir, "dictionary_lines"), key=lambda line: line["line_no"]
    )
    records = [line["line_text"].encode() for line in lines]
    rows = plain_csv.iter_loadable_rows(
        records, [name.strip() for name in plain_csv.parse_header(records, ";")], ";"
    )
    return {
        (row["VARIABLE"], row["TIPO_DATO"], row["DESCRIPCION"])
        for row in map(plain_csv.without_missing, rows)
    }


def test_dictionary_entries_match_plain_python(spark, small_data):
    assert_rows(
        history.dictionary_clean(spark, small_data), dictionary_triples(small_data)
    )


def test_dictionary_conformance_matches_plain_python(spark, rough_data):
    rows = read_rows(rough_data, "spend_history")
    entries = [
        (variable.lower(), data_type)
        for variable, data_type, _ in dictionary_triples(rough_data)
        if variable
    ]

    def check_column(name):
        status = (
            "absent"
            if name not in rows[0]
            else "documented" if name in dict(entries) else "undocumented"
        )
        is_numeric = (name, "Número") in entries
        values = [row[name] for row in rows if row.get(name) is not None]
        n_invalid = sum(
            not re.fullmatch(r"-?\d+(\.\d+)?", value, re.ASCII) for value in values
        )
        return (
            name,
            status,
            is_numeric,
            n_invalid if is_numeric and status == "documented" else None,
        )

    assert_rows(
        history.dictionary_conformance(spark, rough_data),
        map(check_column, {*rows[0], *dict(entries)}),
    )


def test_dictionary_missing_required_column_raises(spark):
    lines_df = frame(
        spark,
        "line_no bigint, line_text string",
        [(4, "VARIABLE|DESCRIPCION"), (5, "A|b")],
    )
    with pytest.raises(HeaderError, match="lacks TIPO_DATO"):
        dictionary.parse_dictionary_entries(lines_df, "|")
