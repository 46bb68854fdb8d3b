"""Parsing, validation and exact aggregation of monetary amounts.

A raw amount falls into one of three categories:

* **blank**: null or the empty string;
* **valid**: an optional sign and ASCII digits, with optional decimal point, exponent and surrounding
  whitespace, that fits ``decimal(18,2)`` after rounding to cents (half away from zero);
* **invalid**: anything else, such as ``N/D``, ``1,250.00``, ``NaN`` or a single space.

The parsers take a column name and build SQL strings, because they are applied to up to 98
columns at a time and each Column call is a round trip to the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.columns import array_of, quote

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Spark's cast is more permissive than this: it also accepts non-ASCII digits and control characters.
_NUMBER_PATTERN = r"[ \t\r\n]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t\r\n]*+"
_PLAIN_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_SHORT_NUMBER_PATTERN = r"-?[0-9]{1,15}+(?:\.[0-9]++)?+"
_NONZERO_MANTISSA_PATTERN = r"[^;eE1-9]*+[1-9]"

_ZERO_SQL = f"CAST(0 AS {MONEY_TYPE})"


def _is_zero_literal_sql(expr: str) -> str:
    return f"({expr} = '0.0' OR {expr} = '0')"


def _magnitude_sql(expr: str) -> str:
    """Build SQL for the approximate magnitude of a number in scientific notation, or 1 for other numbers.

    Casting to double quickly detects values far out of range, however long the exponent. The decimal cast
    would take minutes on ``1e-99999999``, and treats ``0e50`` as an overflow.
    """
    return f"IF(contains({expr}, 'e') OR contains({expr}, 'E'), abs(try_cast({expr} AS DOUBLE)), 1D)"


def _parse_validated_amount_sql(expr: str) -> str:
    # Most values are a prefix of '0.0'.
    is_zero = f"startswith('0.0', {expr}) OR {_magnitude_sql(expr)} < 1e-3"
    return (
        f"coalesce(IF({is_zero}, NULL, try_cast({expr} AS {MONEY_TYPE})), {_ZERO_SQL})"
    )


def _parse_amount_sql(expr: str) -> str:
    magnitude = _magnitude_sql(expr)
    value = f"CASE WHEN {magnitude} < 1e-3 THEN {_ZERO_SQL} WHEN {magnitude} < 1e17 THEN try_cast({expr} AS {MONEY_TYPE}) END"
    return rf"CASE WHEN {_is_zero_literal_sql(expr)} THEN {_ZERO_SQL} WHEN {expr} RLIKE r'\A{_NUMBER_PATTERN}\z' THEN {value} END"


def _is_invalid_amount_sql(expr: str) -> str:
    return f"coalesce({expr}, '') != '' AND {_parse_amount_sql(expr)} IS NULL"


def zero_amount(money_type: str = MONEY_TYPE) -> Column:
    """Return a literal zero cast to ``money_type``."""
    return F.lit(0).cast(money_type)


def is_zero_literal(column: str) -> Column:
    """Check whether a value is ``0`` or ``0.0``, the two literals that make up most of an extract."""
    return F.expr(_is_zero_literal_sql(quote(column)))


def is_plain_number(column: str) -> Column:
    """Check whether a value is digits with an optional minus sign and fraction. Null input returns null."""
    return is_zero_literal(column) | F.col(quote(column)).rlike(
        rf"\A{_PLAIN_NUMBER_PATTERN}\z"
    )


def number(column: str) -> Column:
    """Parse an amount, returning null if it is blank or invalid."""
    return F.expr(_parse_amount_sql(quote(column)))


def number_or_zero(column: str) -> Column:
    """Parse an amount, returning 0 if it is blank or invalid."""
    return F.expr(f"coalesce({_parse_amount_sql(quote(column))}, {_ZERO_SQL})")


def strict_number(column: str) -> Column:
    """Parse an amount, returning null if it is blank and failing the job if it is invalid."""
    raw_value = F.col(quote(column))
    parse_error = F.raise_error(
        F.format_string("Not an amount in %s: '%s'", F.lit(column), raw_value)
    )
    return F.when(raw_value != "", F.coalesce(number(column), parse_error))


def screened_number(column: str) -> Column:
    """Parse an amount that has already been validated, returning 0 if it is blank."""
    return F.expr(_parse_validated_amount_sql(quote(column)))


def unrounded_sign(column: str, rounded_value: Column) -> Column:
    """Return the sign (-1, 0 or 1) of an amount before it was rounded to cents as ``rounded_value``.

    ``0.004`` is positive even though it rounds to 0.00. The sign is 0 if ``rounded_value`` is null.
    """
    raw_value = F.col(quote(column))
    rounded_to_zero = (rounded_value == 0) & raw_value.rlike(
        rf"\A{_NONZERO_MANTISSA_PATTERN}"
    )
    return (
        F.when(rounded_value > 0, 1)
        .when(rounded_value < 0, -1)
        .when(rounded_to_zero, F.when(raw_value.rlike(r"\A\s*-"), -1).otherwise(1))
        .otherwise(0)
    )


def is_invalid_amount(column: str) -> Column:
    """Check whether a value is neither blank nor a valid amount. Never returns null."""
    return F.expr(_is_invalid_amount_sql(quote(column)))


def invalid_amount_flags(columns: Sequence[str]) -> Column:
    """Return a boolean array indicating which of the given columns hold an invalid amount."""
    return F.expr(
        f"transform(array({', '.join(map(quote, columns))}), cell -> {_is_invalid_amount_sql('cell')})"
    )


def has_invalid_amount(columns: Sequence[str]) -> Column:
    """Check whether a row has an invalid amount in any of the given columns.

    The values are concatenated and validated together, so the generated code stays small for any number
    of columns and nearly every row needs only one regex match. The patterns count the separators, so a
    value that contains one cannot be mistaken for two values.
    """
    concatenated = F.array_join(F.array_append(array_of(columns), ""), ";", "")

    def all_blank_or_match(pattern: str) -> Column:
        return concatenated.rlike(rf"\A(?:(?:{pattern})?+;){{{len(columns)}}}+\z")

    # An exponent far above the string's length dominates any mantissa, so cap it before casting.
    exponent_cap = (F.octet_length(concatenated) + 20).cast("string")
    long_exponent_pattern = F.format_string(
        "([eE][+-]?+)0*+[0-9]{%d}[0-9]++", F.length(exponent_cap)
    )
    capped = F.regexp_replace(
        concatenated, long_exponent_pattern, F.concat(F.lit("$1"), exponent_cap)
    )
    nonzero_values = F.regexp_extract_all(
        capped, F.lit(f"(?<![^;]){_NONZERO_MANTISSA_PATTERN}[^;]*+"), 0
    )
    # The cast returns null on overflow, and nulls sort first.
    has_overflow = F.sort_array(
        F.array_append(nonzero_values, "0").try_cast(f"array<{MONEY_TYPE}>")
    )[0].isNull()
    return (
        F.when(all_blank_or_match(_SHORT_NUMBER_PATTERN), False)
        .when(all_blank_or_match(_NUMBER_PATTERN), has_overflow)
        .otherwise(True)
    )


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return F.coalesce(total(amount), zero_amount(TOTAL_TYPE))


def sum_columns(*columns: str) -> list[Column]:
    """Return the exact sum of each column, aliased to the original column name."""
    return [total(name).alias(name) for name in columns]


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division keeps few decimal places. Division by zero returns null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
