"""Transform the fourteen-year history extract, and combine or compare extracts with different schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.keys import row_digest
from spendloom.functions.text import trimmed_or_null
from spendloom.layout import (
    HISTORY_PREFIX,
    LINE_KEY,
    MEASURES,
    RAW_TO_BRONZE_CODES,
    SOURCE_KEY,
    UNIT,
    YEAR,
    Layout,
    with_label_columns,
)
from spendloom.operators.cleaning import (
    ValidationResult,
    parse_amounts_lenient,
    validate_rows,
)
from spendloom.operators.components import find_component_roots
from spendloom.operators.joins import lookup_join, prefilter_by_keys
from spendloom.operators.reshape import (
    melt_positive,
    union_all,
    unpivot_years,
    whole_measure,
)
from spendloom.plans.budget_reports import INVESTMENT_PROJECT
from spendloom.plans.gold import with_decimal_amounts
from spendloom.runtime import checkpoint, measure

BUDGET_AND_ACCRUALS = ("pim", "devengado")


def melt_history(history: DataFrame) -> ValidationResult:
    """Unpivot to one row per positive amount with its budget line key, keeping all seven measures distinct."""
    accepted, rejected = validate_rows(history)
    unpivoted = melt_positive(
        accepted, LINE_KEY, amount_type=whole_measure, prefix=HISTORY_PREFIX
    )
    return ValidationResult(unpivoted.drop("precedence"), rejected)


def with_bronze_names(extract: DataFrame) -> DataFrame:
    """Rename the columns of an extract in any layout to their bronze names."""
    descriptive_renames = zip(
        with_label_columns(*RAW_TO_BRONZE_CODES),
        with_label_columns(*RAW_TO_BRONZE_CODES.values()),
    )
    amount_renames = (
        (c.name, f"{c.measure}_{c.year}")
        for c in Layout.of(extract.columns, HISTORY_PREFIX).amounts
    )
    renames = dict([*descriptive_renames, *amount_renames])
    return extract.toDF(*(renames.get(name, name) for name in extract.columns))


def union_extracts(extracts: Mapping[str, DataFrame]) -> ValidationResult:
    """Union the active years of several extracts into one long table, tagged with ``source_table``.

    Columns follow the first extract's order. Rows are not merged or deduplicated.
    """
    results = [
        with_decimal_amounts(
            with_bronze_names(extract).select(F.lit(name).alias("source_table"), "*")
        )
        for name, extract in extracts.items()
    ]
    descriptive_columns = dict.fromkeys(
        name
        for result in results
        for name in Layout.of(result.accepted.columns).descriptive
    )
    unpivoted = union_all(
        unpivot_years(result.accepted, active_on=MEASURES) for result in results
    )
    ordered = unpivoted.select(
        *descriptive_columns,
        *(name for name in unpivoted.columns if name not in descriptive_columns),
    )
    return ValidationResult(ordered, union_all(result.rejected for result in results))


def find_restatements(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Find the source keys and years whose budget or accruals differ between the two extracts."""
    common_years = set(Layout.of(raw.columns).years) & set(
        Layout.of(history.columns).years
    )

    def sum_by_source_key(extract: DataFrame, source_name: str) -> DataFrame:
        amount_columns = (
            Layout.of(extract.columns).only(BUDGET_AND_ACCRUALS, common_years).amounts
        )
        amount_names = [column.name for column in amount_columns]
        hashed = extract.dropna(subset=SOURCE_KEY).select(
            row_digest(extract.columns).alias("_row"), SOURCE_KEY, *amount_names
        )
        sum_exprs = (
            amounts.total(c.name).alias(f"{c.measure}_{source_name}_{c.year}")
            for c in amount_columns
        )
        return (
            parse_amounts_lenient(hashed.distinct(), amount_names)
            .groupBy(SOURCE_KEY)
            .agg(*sum_exprs)
        )

    history_totals = measure(sum_by_source_key(with_bronze_names(history), "history"))
    raw_totals = sum_by_source_key(
        prefilter_by_keys(raw, history_totals, [SOURCE_KEY]), "raw"
    )
    joined = raw_totals.join(history_totals.frame, SOURCE_KEY)
    unpivoted = unpivot_years(
        joined, ["pim_raw", "pim_history", "devengado_raw", "devengado_history"]
    )
    return unpivoted.filter(
        "pim_raw != pim_history OR devengado_raw != devengado_history"
    )


def build_project_timelines(history: DataFrame) -> DataFrame:
    """Build each investment project's timeline from its first to its last nonzero year, including gap years.

    ``cumulative`` is the running total of accruals, and ``idle_years`` counts the years since they were last positive.
    """
    project_key = "producto_proyecto"
    amount_columns = (
        Layout.of(history.columns, HISTORY_PREFIX)
        .only(BUDGET_AND_ACCRUALS)
        .amount_names
    )
    budget_lines = history.filter(F.trim("tipo_act_proy") == INVESTMENT_PROJECT)
    budget_lines = budget_lines.select(
        trimmed_or_null(project_key).alias(project_key), *amount_columns
    ).dropna(subset=project_key)
    unpivoted = unpivot_years(
        parse_amounts_lenient(budget_lines, amount_columns),
        BUDGET_AND_ACCRUALS,
        prefix=HISTORY_PREFIX,
    )
    totals = unpivoted.groupBy(project_key, YEAR).agg(
        *amounts.sum_columns(*BUDGET_AND_ACCRUALS)
    )

    year = F.col(YEAR)
    project_window = Window.partitionBy(project_key)
    nonzero_year = F.when((F.col("pim") != 0) | (F.col("devengado") != 0), year)
    with_bounds = totals.withColumns(
        {
            "first": F.min(nonzero_year).over(project_window),
            "last": F.max(nonzero_year).over(project_window),
        }
    )
    running_window = project_window.orderBy(YEAR)
    last_accrual_year = F.max(F.when(F.col("devengado") > 0, year)).over(running_window)
    return with_bounds.filter(year.between(F.col("first"), F.col("last"))).select(
        project_key,
        YEAR,
        *BUDGET_AND_ACCRUALS,
        F.sum("devengado")
        .over(running_window)
        .cast(amounts.TOTAL_TYPE)
        .alias("cumulative"),
        (year - F.coalesce(last_accrual_year, F.col("first") - 1)).alias("idle_years"),
    )


def build_unit_lineages(*extracts: DataFrame) -> DataFrame:
    """Group unit codes into connected components linked by shared source keys.

    ``lineage_id`` is the lowest code in a component and ``n_codes`` is its size. Each code gets an
    edge only to its source key's lowest code, which avoids generating all pairs.
    """
    all_pairs = union_all(
        extract.select(
            trimmed_or_null(SOURCE_KEY).alias(SOURCE_KEY),
            trimmed_or_null(UNIT).alias(UNIT),
        )
        for extract in extracts
    )
    distinct_pairs = checkpoint(all_pairs.dropna(subset=UNIT).distinct())
    key_stats = distinct_pairs.groupBy(SOURCE_KEY).agg(
        F.min(UNIT).alias("lowest"), F.count("*").alias("n_units")
    )
    edges = lookup_join(
        distinct_pairs, key_stats.filter("n_units > 1"), [SOURCE_KEY]
    ).select(UNIT, "lowest")
    roots = find_component_roots(edges).toDF(UNIT, "root")
    units = distinct_pairs.select(UNIT).distinct().join(roots, UNIT, "left")
    component_sizes = roots.groupBy(F.col("root").alias("lineage_id")).agg(
        (F.count("*") + 1).alias("n_codes")
    )
    lineages = units.select(UNIT, F.coalesce("root", UNIT).alias("lineage_id"))
    return lookup_join(lineages, component_sizes, ["lineage_id"], "left").fillna(
        {"n_codes": 1}
    )
