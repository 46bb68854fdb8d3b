from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.operators.cleaning import (
    amounts_blank_as_null,
    amounts_blank_as_zero,
    parse_amounts_lenient,
    validate_rows,
)
from tests.support.plain_amounts import round_to_cents, parse_decimal, is_junk
from tests.support.tables import assert_rows, frame

# Synthetic edge cases for numeric parsing, both valid and invalid.
EDGE_CASES = [
    *(
        None,
        "",
        " ",
        " 12 ",
        "12\n",
        "\t-3.5\r\n",
        "1e3",
        "2.5E+4",
        "1e-3",
        "+5",
        ".5",
        "5.",
        ".",
        "-",
        "-0.0",
        "0e5",
    ),
    *(
        "1.005",
        "-2.675",
        "0.004",
        "-0.004",
        "0.005",
        "1,000",
        "1;2",
        ";",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "1_0",
    ),
    *(
        "١٢",
        "１２",
        "\x0012",
        "12\xa0",
        "9999999999999999.99",
        "9999999999999999.995",
        "9" * 20,
        "1e16",
        "1e-400",
    ),
    *("0" * 50 + "7", "0." + "0" * 60 + "1", "0." + "4" * 50, "0e50", "1e0003"),
    *(
        "1e-10000",
        "0e10000",
        "1e10000",
        "1e-99999999",
        "-1E-99999999",
        "1e99999999",
        "1e2147483647",
        "1e-" + "9" * 15,
    ),
    *(
        "0e" + "9" * 15,
        "1e" + "9" * 15,
        "25" + "0" * 10_000 + "e-10001",
        "0." + "0" * 10_000 + "7e10001",
        "5e-3",
    ),
]
CELLS = (
    st.none()
    | st.text("0123456789.+-eE ;", max_size=6)
    | st.decimals(places=3).map(str)
)


@given(st.lists(CELLS, min_size=200, max_size=400))
@example(EDGE_CASES)
def test_amount_parsing_matches_python_reference(spark, cells):
    column = "cell"
    parsed_df = frame(
        spark, "cell string, other string", ((text, "0") for text in cells)
    ).select(
        column,
        amounts.number(column),
        amounts.is_invalid_amount(column),
        amounts.has_invalid_amount(["cell", "other"]),
        amounts.unrounded_sign(column, amounts.number(column)),
        F.when(~amounts.is_invalid_amount(column), amounts.screened_number(column)),
    )

    def expected_sign(text):
        return int((parse_decimal(text) or Decimal(0)).compare(0))

    def expected_validated_amount(text):
        return None if is_junk(text) else round_to_cents(text) or 0

    assert_rows(
        parsed_df,
        [
            (
                text,
                round_to_cents(text),
                is_junk(text),
                is_junk(text),
                expected_sign(text),
                expected_validated_amount(text),
            )
            for text in cells
        ],
    )


@pytest.mark.parametrize(
    ("policy", "blank"), [(amounts_blank_as_zero, 0), (amounts_blank_as_null, None)]
)
def test_strict_policies_differ_on_blanks_and_raise_on_invalid_amounts(
    spark, policy, blank
):
    valid_df = frame(spark, "a string, b string, c string", [(None, "", "1.005")])
    assert_rows(policy(valid_df, ["a", "b", "c"]), [(blank, blank, Decimal("1.01"))])

    with pytest.raises(SparkRuntimeException, match="Not an amount in a: ' '"):
        policy(frame(spark, "a string", [(" ",)]), ["a"]).collect()


def test_lenient_policy_parses_invalid_amounts_as_zero_and_preserves_other_columns(
    spark,
):
    df = frame(spark, "a string, `note.1` string, b string", [("N/D", "007", "2")])
    assert_rows(parse_amounts_lenient(df, ["a", "b"]), [(0, "007", 2)])


def test_validation_accepts_or_rejects_every_row_and_reports_invalid_columns(spark):
    rows = [("k", "1", None), ("k", "x", "y"), (None, "1", "2"), (None, "1", " ")]
    accepted_df, rejected_df = validate_rows(
        frame(spark, "key string, a_2024 string, b_2024 string", rows), ["key"]
    )

    assert_rows(accepted_df, rows[:1])
    reasons = [
        "junk amount in a_2024, b_2024",
        "null in key",
        "null in key; junk amount in b_2024",
    ]
    assert_rows(rejected_df, [(*row, reason) for row, reason in zip(rows[1:], reasons)])
