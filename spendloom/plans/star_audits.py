"""Data quality checks that compare the star schema with its source bronze table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.columns import any_null, with_column_once
from spendloom.functions.keys import fact_key
from spendloom.layout import SOURCE_KEY, UNIT, YEAR, Layout
from spendloom.operators.cleaning import parse_amounts, validate_rows
from spendloom.operators.constraints import (
    ForeignKey,
    count_null_keys,
    count_orphans,
    primary_key_violations,
)
from spendloom.operators.materiality import (
    assess_materiality,
    unpivot_total_pairs,
    merge_summaries,
)
from spendloom.operators.reshape import (
    pivot_totals,
    align_columns,
    melt_nonzero,
    melt_positive,
    count_precedence_levels,
)
from spendloom.operators.totals import column_totals, count_table_rows
from spendloom.plans.dimensions import (
    DIMENSIONS,
    INSTITUTION,
    JOIN_CODES,
    DimensionTables,
    build_foreign_keys,
)
from spendloom.plans.star import FACT_KEY, GRAIN, winning_amount
from spendloom.sources.warehouse import Warehouse

KEY_VIOLATIONS = "fact_key_violations"
KEYED_CANDIDATES = "keyed_candidates"

# Text in the published reconciliation report: measure captions, row label and audit statuses.
RECONCILED_MEASURES = {"pia": "PIA", "pim": "PIM", "devengado": "DEV"}
RECONCILIATION = "Reconciliación {caption} {year}"
EXACT = "✅ OK (Exacto)"
IMMATERIAL = "✅ OK (Inmaterial)"
REVIEW = "❌ REVISAR DIFERENCIA"

# Column name for each dimension in the published row count report.
SIZE_COLUMNS = {
    "institucion": "total_entidades",
    "geografia": "total_puntos_geograficos",
    "clasificador": "total_tipos_gasto",
    "programa": "total_programas_presupuestales",
}


def reconcile_star(
    bronze: DataFrame, fact: DataFrame, years: Sequence[int] = (2024, 2025)
) -> DataFrame:
    """Reconcile opening budget, modified budget and accruals between bronze and the fact table."""
    amount_columns = {
        f"{measure}_{year}": (measure, year)
        for year in years
        for measure in RECONCILED_MEASURES
    }
    bronze_totals = column_totals(
        parse_amounts(
            align_columns(bronze, [*amount_columns]), [*amount_columns], amounts.number
        ),
        [*amount_columns],
    )
    filtered_facts = fact.filter(
        F.col(YEAR).isin(*years)
        & F.col("tipo_monto").isin(*map(str.upper, RECONCILED_MEASURES))
    )
    fact_totals = pivot_totals(
        filtered_facts,
        [(measure.upper(), year) for measure, year in amount_columns.values()],
    )
    summary = merge_summaries(
        bronze_totals, fact_totals.toDF(*(f"fact_{name}" for name in amount_columns))
    )
    column_pairs = {
        RECONCILIATION.format(caption=RECONCILED_MEASURES[measure], year=year): (
            name,
            f"fact_{name}",
        )
        for name, (measure, year) in amount_columns.items()
    }
    paired_totals = unpivot_total_pairs(
        summary, column_pairs, ("validation", "total_bronze", "total_gold")
    )
    audit_columns = {
        "error_percentage": F.when(F.isnull("total_bronze"), 0).otherwise(
            F.col("error_percentage")
        ),
        "audit_status": F.when(F.col("is_exact"), EXACT)
        .when(F.col("is_immaterial"), IMMATERIAL)
        .otherwise(REVIEW),
    }
    comparison = assess_materiality(
        paired_totals, "total_bronze", "total_gold", places=10
    )
    return comparison.withColumns(audit_columns).drop("is_exact", "is_immaterial")


def count_members(dimensions: DimensionTables) -> DataFrame:
    """Return a single row with the row count of each dimension."""
    return count_table_rows(
        {SIZE_COLUMNS[dimension.name]: table for dimension, table in dimensions.items()}
    )


def build_orphan_report(
    bronze: DataFrame, dimension_lookups: DimensionTables
) -> DataFrame:
    """Count bronze rows with no matching dimension member: by unit alone, per dimension, and across ``all`` four."""
    return count_orphans(
        bronze,
        [
            ForeignKey(UNIT, [UNIT], dimension_lookups[INSTITUTION]),
            *build_foreign_keys(dimension_lookups),
        ],
    )


def build_self_orphan_report(bronze: DataFrame) -> DataFrame:
    """Compute :func:`build_orphan_report` for dimensions built from ``bronze`` itself, in one scan with no join.

    These dimensions contain every key, so a row is orphaned if and only if one of its join keys is null.
    """
    return count_null_keys(
        bronze,
        {UNIT: [UNIT], **{dimension.name: dimension.key for dimension in DIMENSIONS}},
    )


def summarize_amount_outcomes(bronze: DataFrame) -> DataFrame:
    """Count and sum non-zero bronze amounts by their outcome in the fact table load."""
    is_rejected = F.isnull(SOURCE_KEY) | amounts.has_invalid_amount(
        Layout.of(bronze.columns).amount_names
    )
    row_drop_reason = F.when(is_rejected, "rejected_row").when(
        any_null(JOIN_CODES), "null_dimension"
    )
    unpivoted = melt_nonzero(
        with_column_once(bronze, "lost", row_drop_reason), [SOURCE_KEY, "lost"]
    )
    unpivoted = unpivoted.withColumn(
        "lost", F.coalesce("lost", F.when(F.col("sign") < 0, "negative"))
    )

    # Deduplicate the remaining amounts per source key. The key is irrelevant for dropped amounts, so group those without it.
    is_candidate = F.isnull("lost")
    groups = unpivoted.groupBy(
        YEAR, "tipo_monto", "lost", F.when(is_candidate, F.col(SOURCE_KEY))
    ).agg(
        F.count("*").alias("n_cells"),
        F.sum("monto").alias("total"),
        winning_amount(count_precedence_levels(bronze)).alias("winner"),
    )
    outcomes = groups.selectExpr(
        YEAR,
        "tipo_monto",
        """stack(
            3,
            lost, n_cells, total,
            IF(lost IS NULL, 'loaded', NULL), 1L, CAST(winner AS DECIMAL(28,2)),
            IF(lost IS NULL, 'key_conflict', NULL), n_cells - 1, CAST(total - winner AS DECIMAL(28,2))
        ) AS (fate, n_cells, total)""",
    )
    return (
        outcomes.filter("fate IS NOT NULL AND n_cells > 0")
        .groupBy(YEAR, "tipo_monto", "fate")
        .agg(F.sum("n_cells").alias("n_cells"), amounts.total("total").alias("total"))
    )


def check_fact_key(bronze: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the null and duplicate keys among candidate fact rows.

    The candidates are published, unchanged apart from the added fact key, only if there are no violations.
    """
    valid_rows = validate_rows(bronze).accepted.filter(~any_null(JOIN_CODES))
    candidates = melt_positive(valid_rows, [SOURCE_KEY]).drop("precedence")
    key = fact_key(GRAIN).alias(FACT_KEY)
    invalid_keys = primary_key_violations(
        candidates, GRAIN, F.count_distinct("monto").alias("n_amounts")
    )
    with warehouse.publish(KEY_VIOLATIONS) as release:
        report = invalid_keys.select(
            *GRAIN, key, "problem", F.col("n_rows").alias("n_candidates"), "n_amounts"
        )
        violations = release.write(KEY_VIOLATIONS, report)
        release.notes["keyed"] = release.tables[KEY_VIOLATIONS].n_rows == 0
        if release.notes["keyed"]:
            release.write(
                KEYED_CANDIDATES, candidates.select(key, "*"), partition_by=[YEAR]
            )
    return violations
