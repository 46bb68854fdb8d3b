"""Reshape yearly amount columns between wide and long format. Each operator reads its input once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.columns import (
    array_of,
    with_column_once,
    literal_array,
    quote,
    sum_of,
    filter_wide,
)
from spendloom.layout import MEASURES, SHORT_MEASURE_NAMES, YEAR, AmountColumn, Layout


def first_word(column: AmountColumn) -> str:
    """Return the measure's first word as its amount type, so both commitment measures map to ``COMPROMETIDO``."""
    return column.measure.partition("_")[0].upper()


def whole_measure(column: AmountColumn) -> str:
    """Return the full measure name, uppercased, as its amount type."""
    return column.measure.upper()


def unpivot_years(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    *,
    active_on: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Unpivot to one row per input row and year, with the descriptive columns, ``anio`` and a column per measure.

    If ``active_on`` is set, keep only rows where those measures sum to more than 0. A measure with no
    source column for a year defaults to 0.
    """
    layout = Layout.of(df.columns, prefix)
    source_columns = {
        (column.measure, column.year): quote(column.name) for column in layout.amounts
    }
    output_columns = {
        measure: SHORT_MEASURE_NAMES.get(measure, measure) for measure in measures
    }
    zero_sql = f"CAST(0 AS {amounts.MONEY_TYPE})"

    def build_year_struct(year: int) -> str:
        fields = (
            f"{source_columns.get((measure, year), zero_sql)} AS {quote(output_columns[measure])}"
            for measure in measures
        )
        return f"struct({year} AS {YEAR}, {', '.join(fields)})"

    yearly_df = df.selectExpr(
        *map(quote, layout.descriptive),
        f"inline(array({', '.join(map(build_year_struct, layout.years))}))",
    )
    return (
        filter_wide(
            yearly_df, sum_of([output_columns[measure] for measure in active_on]) > 0
        )
        if active_on
        else yearly_df
    )


def melt_measures(df: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and amount column, with ``tipo_metrica``, ``anio`` and ``monto``.

    No rows are filtered out: blank and invalid amounts become 0.
    """
    layout = Layout.of(df.columns)
    cells_df = df.select(
        "*", F.posexplode(array_of(layout.amount_names)).alias("_place", "_cell")
    )
    return cells_df.select(
        "*",
        literal_array((c.measure for c in layout.amounts), "string")[
            F.col("_place")
        ].alias("tipo_metrica"),
        literal_array((c.year for c in layout.amounts), "int")[F.col("_place")].alias(
            YEAR
        ),
        amounts.number_or_zero("_cell").alias("monto"),
    ).drop("_place", "_cell", *layout.amount_names)


def melt_nonzero(
    df: DataFrame,
    id_columns: Sequence[str],
    *,
    amount_type: Callable[[AmountColumn], str] = first_word,
    prefix: str = "",
) -> DataFrame:
    """Unpivot to one row per amount that is nonzero before rounding.

    The output has ``id_columns``, ``anio``, ``tipo_monto``, ``monto``, the ``sign`` before rounding,
    and ``precedence``. Precedence is the zero-based rank by name among columns with the same year and
    amount type, which puts the monthly commitment before the annual one.
    """
    columns = sorted(
        Layout.of(df.columns, prefix).amounts, key=lambda column: column.name
    )
    year_type_pairs = [(column.year, amount_type(column)) for column in columns]
    precedence = [
        year_type_pairs[:index].count(pair)
        for index, pair in enumerate(year_type_pairs)
    ]
    position = F.col("_place")
    cells_df = df.select(
        *id_columns,
        F.posexplode(array_of([column.name for column in columns])).alias(
            "_place", "_cell"
        ),
    )
    parsed_df = with_column_once(
        cells_df.filter(~amounts.is_zero_literal("_cell")),
        "monto",
        amounts.number("_cell"),
    )
    return parsed_df.select(
        *id_columns,
        literal_array((year for year, _ in year_type_pairs), "int")[position].alias(
            YEAR
        ),
        literal_array((type_name for _, type_name in year_type_pairs), "string")[
            position
        ].alias("tipo_monto"),
        "monto",
        amounts.unrounded_sign("_cell", F.col("monto")).alias("sign"),
        literal_array(precedence, "int")[position].alias("precedence"),
    ).filter("sign != 0")


def count_precedence_levels(
    df: DataFrame, amount_type: Callable[[AmountColumn], str] = first_word
) -> int:
    """Return the number of possible ``precedence`` values when ``df`` is unpivoted."""
    column_counts = Counter(
        (column.year, amount_type(column)) for column in Layout.of(df.columns).amounts
    )
    return max(column_counts.values(), default=1)


def melt_positive(
    df: DataFrame,
    id_columns: Sequence[str],
    *,
    amount_type: Callable[[AmountColumn], str] = first_word,
    prefix: str = "",
) -> DataFrame:
    """Return the rows of :func:`melt_nonzero` whose amount is positive before rounding."""
    return (
        melt_nonzero(df, id_columns, amount_type=amount_type, prefix=prefix)
        .filter("sign > 0")
        .drop("sign")
    )


def pivot_totals(
    fact_df: DataFrame,
    type_year_pairs: Iterable[tuple[str, int]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``monto`` into one ``<type>_<year>`` column per pair; the total is null if no rows match."""
    aggregates = (
        amounts.total(
            F.when(
                (F.col(YEAR) == year) & (F.col("tipo_monto") == type_name),
                F.col("monto"),
            )
        ).alias(f"{type_name.lower()}_{year}")
        for type_name, year in type_year_pairs
    )
    return fact_df.groupBy(*by).agg(*aggregates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pack_columns(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Replace ``columns`` with a single trailing array column, preserving nulls."""
    return df.select("*", array_of(columns).alias(output_column)).drop(*columns)


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in order, adding any missing ones as null string columns."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                quote(name)
                if name in existing_columns
                else f"CAST(NULL AS STRING) AS {quote(name)}"
            )
            for name in columns
        )
    )
