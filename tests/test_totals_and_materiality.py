import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendloom.operators import totals
from spendloom.operators.materiality import assess_materiality
from tests.support.tables import assert_rows, frame

CENTS = st.integers(-(10**18), 10**18) | st.integers(-500, 500)
EDGE_CASES = [
    *(
        (0, 0),
        (0, 500),
        (None, 500),
        (500, None),
        (0, None),
        (-10000, 5000),
        (-1, None),
    ),
    *(
        (10_000_000, 9_999_900),
        (10_000_001, 9_999_901),
        (200_000_000, 200_000_001),
        (200_000_001, 200_000_002),
    ),
    (3 * 10**25, 10**25),
]


def compare_totals(expected, actual, places):
    if expected is None or actual is None:
        return None, 0 if expected == 0 else None, False, False
    difference = abs(expected - actual)
    relative_diff = Fraction(difference) / Fraction(expected) if expected else 0
    unscaled_value = math.floor(
        abs(relative_diff) * 10 ** (places + 2) + Fraction(1, 2)
    )
    percentage = Decimal(
        f"{'-' if relative_diff < 0 else ''}{unscaled_value}E-{places}"
    )
    return (
        difference,
        percentage,
        difference == 0,
        expected != 0 and relative_diff < Fraction(1, 100_000),
    )


@pytest.mark.parametrize("places", [6, 10])
@given(pairs=st.lists(st.tuples(CENTS, CENTS), min_size=100, max_size=200))
@example(pairs=EDGE_CASES)
def test_materiality_matches_exact_fractions(spark, places, pairs):
    rows = [
        [None if cents is None else Decimal(f"{cents}E-2") for cents in pair]
        for pair in pairs
    ]
    result_df = assess_materiality(
        frame(spark, "a decimal(28,2), b decimal(28,2)", rows), "a", "b", places=places
    )
    assert_rows(result_df, [(a, b, *compare_totals(a, b, places)) for a, b in rows])


def test_control_totals(spark):
    rows = [
        ("k", Decimal(1), None, None),
        ("k", Decimal(2), Decimal(4), None),
        (None, None, Decimal(8), None),
    ]
    df = frame(
        spark, "key string, a decimal(18,2), b decimal(18,2), c decimal(18,2)", rows
    )

    assert_rows(totals.column_totals(df, ["a", "b", "c"]), [(3, 12, None)])
    assert_rows(df.agg(totals.grand_total(["a", "b", "c"])), [(15,)])
    assert_rows(totals.measure_key_uniqueness(df, ["key"]), [(3, 1)])
    assert_rows(
        df.agg(F.count("*"), totals.count_rows_with_nulls(["a", "b"])), [(3, 2)]
    )
    assert_rows(totals.filter_impact(df, F.col("a") > 1), [(3, 1, 2)])
    assert_rows(totals.count_table_rows({"all": df, "none": df.limit(0)}), [(3, 0)])
