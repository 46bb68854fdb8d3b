"""Reconciliation checks that detect unexpected loss of rows or amounts in the staged pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.columns import any_null, with_column_once, struct_of, sum_of
from spendloom.functions.keys import super_key
from spendloom.layout import RAW_LINE_KEY, UNIT, YEAR, Layout
from spendloom.operators.cleaning import parse_amounts_lenient, is_active, parse_amounts
from spendloom.operators.duplicates import DUPLICATE_COUNT_COLUMN
from spendloom.operators.materiality import (
    assess_materiality,
    unpivot_total_pairs,
    merge_summaries,
)
from spendloom.operators.reshape import union_all, unpivot_years
from spendloom.operators.totals import grand_total, count_rows_with_nulls
from spendloom.plans.gold import (
    IDENTITY_COLUMNS,
    ROW_ACTIVITY_MEASURES,
    SUPER_ID,
    YEAR_ACTIVITY_MEASURES,
    StagedLayers,
    clean_text,
)

# Check names as published in the audit report. Check 3 says PIM, but has always compared the PIA.
ROW_COUNT_CHECK = "1. Raw-Homogenized Integrity"
FILTER_CHECK = "2. Zero-Row Filtering (Clean)"
TOTAL_CHECK = "3. Total PIM Reconciliation ({first}-{last})"
KEY_CHECK = "4. Super ID Uniqueness (Primary Key)"
NULL_CHECK = "5. Null Values in Filtered Table"
YEAR_CHECK = "6. Annual Variance {year}"

# Status messages as published in the audit report.
EQUAL = "✅ OK"
CLEANED = "ℹ️ Cleaned: %d empty rows"
IMMATERIAL = "✅ OK (Inmaterial)"
UNIQUE = "✅ OK (Unique ID)"
NO_NULLS = "✅ Clean"
HAS_NULLS = "⚠️ %d rows have nulls"
REVIEW = "❌ REVIEW REQUIRED"


def audit_layers(layers: StagedLayers) -> DataFrame:
    """Compare row counts, opening budget, key uniqueness and nulls across the stored layers.

    Each layer is aggregated once, regardless of how many checks use it.
    """
    pia_columns = _opening_budget_columns(layers.filtered)
    summary = merge_summaries(
        layers.raw.agg(F.count("*").alias("raw_rows")),
        layers.homogenized.agg(F.count("*").alias("homogenized_rows")),
        layers.filtered.agg(
            F.count("*").alias("filtered_rows"),
            count_rows_with_nulls([*pia_columns.values()]).alias("null_rows"),
            grand_total([*pia_columns.values()]).alias("filtered_pia"),
            *amounts.sum_columns(*pia_columns.values()),
        ),
        layers.gold.agg(
            F.count("*").alias("gold_rows"),
            F.count_distinct(SUPER_ID).alias("gold_keys"),
            amounts.total("pia").alias("gold_pia"),
            *(
                amounts.total(F.when(F.col(YEAR) == year, F.col("pia"))).alias(
                    f"gold_{year}"
                )
                for year in pia_columns
            ),
        ),
    )
    return _build_audit_results(summary, pia_columns)


def audit_route(raw: DataFrame) -> DataFrame:
    """Compute the :func:`audit_layers` report in a single scan of ``raw``, without building the layers.

    Each row and year is flagged with the layers it would reach. Hash keys end with the year, so the
    per-year distinct key counts can be summed.
    """
    pia_columns = _opening_budget_columns(raw)
    amount_columns = Layout.of(raw.columns).amount_names
    cleaned = with_column_once(
        clean_text(raw.select(*RAW_LINE_KEY, *amount_columns)),
        "is_readable",
        ~amounts.has_invalid_amount(amount_columns),
    )
    typed = parse_amounts(
        cleaned,
        amount_columns,
        lambda name: F.when(F.col("is_readable"), amounts.screened_number(name)),
    )
    flagged = with_column_once(
        typed, "is_kept", F.col("is_readable") & is_active(typed, ROW_ACTIVITY_MEASURES)
    )
    unpivoted = unpivot_years(
        flagged.withColumn("has_null", any_null([*pia_columns.values()])),
        YEAR_ACTIVITY_MEASURES,
    )

    in_filtered = F.col("is_kept")
    in_gold = in_filtered & (sum_of(YEAR_ACTIVITY_MEASURES) > 0)
    by_year = unpivoted.groupBy(YEAR).agg(
        F.count("*").alias("raw_rows"),
        F.count_if("is_readable").alias("homogenized_rows"),
        F.count_if(in_filtered).alias("filtered_rows"),
        F.count_if(in_filtered & F.col("has_null")).alias("null_rows"),
        F.count_if(in_gold).alias("gold_rows"),
        F.count_distinct(F.when(in_gold, super_key(IDENTITY_COLUMNS))).alias(
            "gold_keys"
        ),
        amounts.total(F.when(in_filtered, F.col("pia"))).alias("filtered_pia"),
        amounts.total(F.when(in_gold, F.col("pia"))).alias("gold_pia"),
    )
    summary = by_year.agg(
        *(
            F.zeroifnull(F.max(n)).alias(n)
            for n in ("raw_rows", "homogenized_rows", "filtered_rows", "null_rows")
        ),
        *(F.zeroifnull(F.sum(n)).alias(n) for n in ("gold_rows", "gold_keys")),
        *amounts.sum_columns("filtered_pia", "gold_pia"),
        *(
            F.max(F.when(F.col(YEAR) == year, F.col("filtered_pia"))).alias(
                pia_columns[year]
            )
            for year in pia_columns
        ),
        *(
            F.max(F.when(F.col(YEAR) == year, F.col("gold_pia"))).alias(f"gold_{year}")
            for year in pia_columns
        ),
    )
    return _build_audit_results(summary, pia_columns)


def _opening_budget_columns(df: DataFrame) -> dict[int, str]:
    return {
        column.year: column.name
        for column in Layout.of(df.columns).only(["pia"]).amounts
    }


def _build_audit_results(summary: DataFrame, pia_columns: dict[int, str]) -> DataFrame:
    column_pairs = {
        ROW_COUNT_CHECK: ("raw_rows", "homogenized_rows"),
        FILTER_CHECK: ("homogenized_rows", "filtered_rows"),
        TOTAL_CHECK.format(first=min(pia_columns), last=max(pia_columns)): (
            "filtered_pia",
            "gold_pia",
        ),
        KEY_CHECK: ("gold_rows", "gold_keys"),
        NULL_CHECK: ("filtered_rows", "null_rows"),
        **{
            YEAR_CHECK.format(year=year): (pia_columns[year], f"gold_{year}")
            for year in sorted(pia_columns)
        },
    }
    compared = assess_materiality(
        unpivot_total_pairs(
            summary, column_pairs, ("validation", "valor_a", "valor_b")
        ),
        "valor_a",
        "valor_b",
    )
    return compared.withColumn("audit_status", _audit_status()).drop(
        "is_exact", "is_immaterial"
    )


def _audit_status() -> Column:
    check = F.col("validation")
    value_a = F.col("valor_a")
    value_b = F.col("valor_b")
    null_status = F.when(value_b == 0, NO_NULLS).otherwise(
        F.format_string(HAS_NULLS, value_b.cast("bigint"))
    )
    status = (
        F.when(check == ROW_COUNT_CHECK, F.when(F.col("is_exact"), EQUAL))
        .when(
            check == FILTER_CHECK,
            F.format_string(CLEANED, (value_a - value_b).cast("bigint")),
        )
        .when(check == KEY_CHECK, F.when(F.col("is_exact"), UNIQUE))
        .when(check == NULL_CHECK, null_status)
        .when(F.col("is_immaterial"), IMMATERIAL)
    )
    return F.coalesce(status, F.lit(REVIEW))


def repeated_super_ids(gold: DataFrame) -> DataFrame:
    """Find duplicate hash keys. ``n_identities`` above 1 means that different budget lines share a key."""
    key_counts = gold.groupBy(SUPER_ID).agg(
        F.count("*").alias(DUPLICATE_COUNT_COLUMN),
        F.count_distinct(struct_of(IDENTITY_COLUMNS)).alias("n_identities"),
    )
    return key_counts.filter(F.col(DUPLICATE_COUNT_COLUMN) > 1)


def reconcile_units(raw: DataFrame, gold: DataFrame) -> DataFrame:
    """Reconcile the opening budget between raw and gold, with a status for each unit and year."""
    pia_columns = Layout.of(raw.columns).only(["pia"]).amount_names
    raw_budgets = unpivot_years(
        parse_amounts_lenient(raw.select(UNIT, *pia_columns), pia_columns), ["pia"]
    )
    combined = union_all(
        [raw_budgets, gold.select(UNIT, YEAR, F.col("pia").alias("loaded"))]
    )
    totals = combined.groupBy(UNIT, YEAR).agg(
        amounts.sum_or_zero("pia").alias("total_raw"),
        amounts.sum_or_zero("loaded").alias("total_gold"),
    )
    status = (
        F.when(F.col("is_exact"), "exact")
        .when(F.col("is_immaterial"), "immaterial")
        .otherwise("review")
    )
    return (
        assess_materiality(totals, "total_raw", "total_gold")
        .withColumn("verdict", status)
        .drop("is_exact", "is_immaterial")
    )


def compare_routes(staged: DataFrame, unified: DataFrame) -> DataFrame:
    """Return the hash keys whose row counts or budgets differ between staged and unified gold."""
    gold_tables = {"staged": staged, "unified": unified}
    combined = union_all(
        gold.select(SUPER_ID, YEAR, F.col("pim").alias(name))
        for name, gold in gold_tables.items()
    )
    totals = combined.groupBy(SUPER_ID, YEAR).agg(
        F.count("staged").alias("n_staged"),
        F.count("unified").alias("n_unified"),
        amounts.sum_or_zero("staged").alias("pim_staged"),
        amounts.sum_or_zero("unified").alias("pim_unified"),
    )
    diff_type = (
        F.when(F.col("n_unified") == 0, "only_staged")
        .when(F.col("n_staged") == 0, "only_unified")
        .otherwise("both")
    )
    return totals.filter("n_staged != n_unified OR pim_staged != pim_unified").select(
        SUPER_ID,
        YEAR,
        diff_type.alias("difference"),
        "n_staged",
        "n_unified",
        "pim_staged",
        "pim_unified",
    )
