from hashlib import md5

import pytest
from pyspark.sql import functions as F

from spendloom import Layout
from spendloom.errors import HeaderError
from spendloom.functions import keys, text
from spendloom.layout import BRONZE_COLUMNS, RAW_COLUMNS
from spendloom.operators.cleaning import (
    clean_codes,
    clean_labels,
    normalize_headers,
    order_year_columns,
)
from spendloom.sources.parquet import read_table
from tests.support.tables import assert_rows, frame


def md5_hex(value):
    return md5(value.encode()).hexdigest()


def test_cleaning_strips_acute_accents_from_labels_but_not_codes(spark):
    df = frame(
        spark,
        "code string, label string",
        [(value, value) for value in (" áñü ", "\t01\xa0", " ", None)],
    )
    cleaned_df = clean_labels(clean_codes(df, ["code"]), ["label"])
    assert_rows(
        cleaned_df, [("ÁÑÜ", "AÑÜ"), ("\t01\xa0", "\t01\xa0"), ("", ""), (None, None)]
    )


def test_normalized_comparison_ignores_unicode_form_and_punctuation(spark):
    labels_df = frame(
        spark,
        "label string",
        [("Cabaña,  de\xa0río\n",), ("CABAN\u0303A DE RI\u0301O",)],
    )
    assert_rows(
        labels_df.select(text.normalise_for_comparison(F.col("label"))),
        [("CABANA DE RIO",)] * 2,
    )


@pytest.mark.parametrize(
    ("style", "expected"),
    [
        ("snake", ["a_o", "funcion_nombre", "pia_2024"]),
        ("simple", ["año", "_función__nombre_", '"pia-2024"']),
        ("unquote", ["AÑO", "Función  Nombre", "PIA-2024"]),
    ],
)
def test_header_styles(spark, style, expected):
    df = spark.sql("SELECT 1, 2, 3").toDF("AÑO\t", " Función  Nombre ", '"PIA-2024"')
    assert normalize_headers(df, style).columns == expected


def test_duplicate_normalized_headers_raise_error(spark):
    with pytest.raises(HeaderError, match="pia_2024"):
        normalize_headers(spark.sql("SELECT 1, 2").toDF("PIA 2024", "pia-2024"))


def test_year_columns_are_placed_last_and_sorted_by_name(spark):
    df = spark.sql("SELECT 1, 2, 3, 4").toDF("pim_2023", "z", "corte2024a", "a")
    assert order_year_columns(df).columns == ["z", "a", "corte2024a", "pim_2023"]
    assert order_year_columns(df, r"_\d{4}$").columns == [
        "z",
        "corte2024a",
        "a",
        "pim_2023",
    ]


def test_layout_infers_column_roles_from_names():
    layout = Layout.of(
        ["meta", "meta_nombre", "monto_comprometido_anual_2013", "monto_pia_2012"],
        "monto_",
    )
    assert (layout.codes, layout.labels, layout.years) == (
        ["meta"],
        ["meta_nombre"],
        [2012, 2013],
    )
    assert layout.only(["comprometido_anual"]).amount_names == [
        "monto_comprometido_anual_2013"
    ]


def test_column_constants_match_extract_schemas(spark, small_data):
    assert tuple(read_table(spark, small_data, "spend_raw").columns) == RAW_COLUMNS
    assert (
        tuple(read_table(spark, small_data, "spend_bronze").columns) == BRONZE_COLUMNS
    )


def test_hash_keys_differ_in_null_and_case_handling(spark):
    df = frame(
        spark, "a string, b string, year int", [("x", "y", 2024), ("x", None, 2024)]
    )
    key_columns = ["a", "b", "year"]
    assert_rows(
        df.select(
            keys.super_key(key_columns),
            keys.super_key(key_columns, "|"),
            keys.case_insensitive_key(key_columns),
            keys.fact_key(key_columns),
        ),
        [
            (
                md5_hex("xy2024"),
                md5_hex("x|y|2024"),
                md5_hex("XY2024"),
                md5_hex("xy2024"),
            ),
            (md5_hex("x2024"), md5_hex("x|2024"), md5_hex("X2024"), None),
        ],
    )


def test_row_digest_distinguishes_rows_with_identical_concatenation(spark):
    values = [None, "", "1", "11", "12", "2", "\ufffd", "\ufffd1"]
    rows = [(first, second) for first in values for second in values]
    df = frame(spark, "a string, b string", rows * 2)
    assert df.select(keys.row_digest(["a", "b"])).distinct().count() == len(rows)
