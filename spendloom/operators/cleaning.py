"""Row-preserving cleaning of headers, text and amounts, and the screening of unreadable rows."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.errors import HeaderError
from spendloom.functions import amounts, text
from spendloom.functions.columns import (
    any_null,
    array_of,
    literal_array,
    quote,
    sum_of,
    filter_wide,
)
from spendloom.layout import Layout

REJECT_REASON_COLUMN = "reject_reason"

HEADER_STYLES = {
    "snake": text.snake_name,
    "simple": text.simple_name,
    "unquote": text.unquoted_name,
    "lower": text.lower_name,
}


class ValidationResult(NamedTuple):
    """The rows that a load can use, and the others with a ``reject_reason``."""

    accepted: DataFrame
    rejected: DataFrame


def normalize_headers(df: DataFrame, style: str = "snake") -> DataFrame:
    """Rename the columns in one of the :data:`HEADER_STYLES`; stops if two names become one."""
    renamed = F.transform(literal_array(df.columns, "string"), HEADER_STYLES[style])
    names = df.sparkSession.range(0, 1, 1, 1).select(renamed).first()[0]
    if repeated := sorted(name for name, count in Counter(names).items() if count > 1):
        raise HeaderError(f"Several columns would be named {repeated}.")
    return df.toDF(*names)


def year_columns_last(
    names: Sequence[str], pattern: str = text.FOUR_DIGITS
) -> list[str]:
    """The names without a year in their given order, then the others sorted."""
    dated = {name for name in names if re.search(pattern, name)}
    return [name for name in names if name not in dated] + sorted(dated)


def order_year_columns(df: DataFrame, pattern: str = text.FOUR_DIGITS) -> DataFrame:
    """``df`` with its columns arranged by :func:`year_columns_last`."""
    return df.selectExpr(*map(quote, year_columns_last(df.columns, pattern)))


def clean_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and upper-case code columns."""
    return df.withColumns({name: text.clean_code(quote(name)) for name in columns})


def clean_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim, upper-case and unaccent label columns."""
    return df.withColumns({name: text.clean_label(quote(name)) for name in columns})


def parse_amounts(
    df: DataFrame, columns: Sequence[str], reader: Callable[[str], Column]
) -> DataFrame:
    """Replace text columns by what a reader of :mod:`spendloom.functions.amounts` makes of them.

    As the output of a generator, each cell is read once, and in a method of its own. In a plain
    projection, the casts and whatever uses them grow into one method too large for the JVM to compile.
    """
    if not columns:
        return df
    values = F.inline(
        F.array(F.struct(*(reader(name).alias(name) for name in columns)))
    )
    others = (quote(name) for name in df.columns if name not in columns)
    return df.select(*others, values).selectExpr(*map(quote, df.columns))


def amounts_blank_as_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Amounts as decimals; a blank is 0 and junk fails the job."""
    return parse_amounts(
        df,
        columns,
        lambda name: F.coalesce(amounts.strict_number(name), amounts.zero_amount()),
    )


def amounts_blank_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Amounts as decimals; a blank is null and junk fails the job."""
    return parse_amounts(df, columns, amounts.strict_number)


def parse_amounts_lenient(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Amounts as decimals; blanks and junk are 0."""
    return parse_amounts(df, columns, amounts.number_or_zero)


def validate_rows(df: DataFrame, required: Sequence[str] = ()) -> ValidationResult:
    """Split off the rows with junk in an amount column or a null in a ``required`` one.

    Both parts keep their text unchanged. The reason names the offending columns.
    """
    columns = Layout.of(df.columns).amount_names
    unusable = any_null(required) | amounts.has_invalid_amount(columns)

    def complaint(problem: str, names: Sequence[str], flags: Column) -> Column:
        flagged = F.zip_with(flags, literal_array(names, "string"), F.when)
        return F.concat(
            F.lit(problem), F.nullif(F.array_join(flagged, ", "), F.lit(""))
        )

    reason = F.concat_ws(
        "; ",
        complaint("null in ", required, F.transform(array_of(required), F.isnull)),
        complaint("junk amount in ", columns, amounts.invalid_amount_flags(columns)),
    )
    return ValidationResult(
        filter_wide(df, ~unusable),
        filter_wide(df, unusable).withColumn(REJECT_REASON_COLUMN, reason),
    )


def is_active(
    df: DataFrame, measures: Collection[str], years: Collection[int] | None = None
) -> Column:
    """Whether a row's decimal amounts of ``measures`` sum above 0. Negatives offset."""
    return sum_of(Layout.of(df.columns).only(measures, years).amount_names) > 0


def filter_active(
    df: DataFrame, measures: Collection[str], years: Collection[int] | None = None
) -> DataFrame:
    """The rows that pass :func:`is_active`."""
    return filter_wide(df, is_active(df, measures, years))
