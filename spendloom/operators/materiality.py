"""Reconcile totals between two tables using exact decimal arithmetic."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.amounts import TOTAL_TYPE
from spendloom.operators.reshape import union_all

# A difference below one cent counts as an exact match; one below this fraction of the expected total is immaterial.
ABSOLUTE_TOLERANCE = Decimal("0.01")
RELATIVE_TOLERANCE = Decimal("0.00001")


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different column names into one row, in a single job."""
    union_df = union_all(summaries)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def unpivot_total_pairs(
    summary_df: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    output_columns: tuple[str, str, str],
) -> DataFrame:
    """Unpivot a single-row summary into one row per label, with the two totals to compare.

    ``output_columns`` names the label, first total and second total columns.
    """
    label_column, first_column, second_column = output_columns
    structs = (
        F.struct(
            F.lit(label).alias(label_column),
            F.col(a).cast(TOTAL_TYPE).alias(first_column),
            F.col(b).cast(TOTAL_TYPE).alias(second_column),
        )
        for label, (a, b) in pairs.items()
    )
    return summary_df.select(F.inline(F.array(*structs)))


def assess_materiality(
    df: DataFrame,
    expected_column: str,
    actual_column: str,
    *,
    places: int = 6,
    absolute_tolerance: Decimal = ABSOLUTE_TOLERANCE,
    relative_tolerance: Decimal = RELATIVE_TOLERANCE,
) -> DataFrame:
    """Add ``abs_diff``, ``error_percentage`` and the ``is_exact`` and ``is_immaterial`` flags.

    The error is relative to the signed expected total and is 0 when that total is 0. Any difference
    from a negative expected total counts as immaterial. Both flags are false if either total is null.
    """
    expected = F.col(expected_column)
    abs_diff = F.col("abs_diff")
    percentage = F.when(expected == 0, 0).otherwise(
        _percentage(abs_diff, expected, places)
    )
    is_within_tolerance = (expected < 0) | (
        (expected > 0) & (abs_diff < expected * F.lit(relative_tolerance))
    )
    return df.withColumn(
        "abs_diff", F.abs(expected - F.col(actual_column)).cast(TOTAL_TYPE)
    ).withColumns(
        {
            "error_percentage": percentage.cast(f"decimal({22 + places},{places})"),
            "is_exact": abs_diff.isNotNull() & (abs_diff < F.lit(absolute_tolerance)),
            "is_immaterial": abs_diff.isNotNull() & is_within_tolerance,
        }
    )


def _percentage(numerator: Column, denominator: Column, places: int) -> Column:
    """Compute ``100 * numerator / denominator`` with a single half-up rounding.

    Decimal division at this precision already rounds to about six decimal places. To avoid double
    rounding, the integer and fractional parts are computed separately with exact integer division.
    """
    divisor = F.abs(denominator)
    remainder = (numerator * 100) % divisor
    integer_part = ((numerator * 100 - remainder) / divisor).cast("decimal(22,0)")
    scaled_fraction = F.call_function(
        "div", remainder * F.lit(Decimal(2 * 10**places)) + divisor, divisor * 2
    )
    magnitude = integer_part + scaled_fraction * F.lit(Decimal(1).scaleb(-places))
    return F.when(denominator < 0, -magnitude).otherwise(magnitude)
