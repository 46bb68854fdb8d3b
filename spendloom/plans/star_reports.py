"""Reports from the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.layout import MEASURES, SOURCE_KEY, YEAR, Layout
from spendloom.operators.joins import lookup_join
from spendloom.operators.reshape import pivot_totals, first_word
from spendloom.plans.dimensions import CLASSIFIER, GEOGRAPHY, INSTITUTION, PROGRAM
from spendloom.plans.star import Star


def totals_by_type_and_year(fact: DataFrame) -> DataFrame:
    """Count and sum facts per amount type and year, ranked by year and then type."""
    totals = fact.groupBy("tipo_monto", YEAR).agg(
        F.count("*").alias("n_facts"), amounts.total("monto").alias("total")
    )
    # An unpartitioned window is safe because there is at most one row per amount column of the extract.
    return totals.withColumn(
        "sort_rank", F.row_number().over(Window.orderBy(YEAR, "tipo_monto"))
    )


def totals_with_institutions(fact: DataFrame) -> DataFrame:
    """Return the fact count, total amount and distinct institution count per year and amount type."""
    return fact.groupBy(YEAR, "tipo_monto").agg(
        F.count("*").alias("n_facts"),
        amounts.total("monto").alias("total"),
        F.count_distinct(INSTITUTION.id_column).alias("n_institutions"),
    )


def pivot_to_wide(fact: DataFrame, layout: Layout) -> DataFrame:
    """Pivot to one row per source key, with a column per year and amount type in ``layout``, in budget stage order."""
    stage_order = {measure: index for index, measure in enumerate(MEASURES)}
    columns = sorted(
        layout.amounts,
        key=lambda column: (
            column.year,
            stage_order.get(column.measure, len(stage_order)),
        ),
    )
    pivot_values = dict.fromkeys(
        (first_word(column), column.year) for column in columns
    )
    # Each key has at most one fact per pivot column, and narrow rows are cheaper to shuffle than sparse wide rows.
    # Without an explicit count, Spark coalesces partitions by compressed size, which understates aggregation memory.
    n_partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pivot_totals(
        fact.repartition(n_partitions, SOURCE_KEY), pivot_values, by=[SOURCE_KEY]
    )


def spend_by_department(star: Star) -> DataFrame:
    """Sum budget and accruals by department, expense group and year, with each group's share of department accruals."""
    amount_type = F.col("tipo_monto")
    facts = star.fact.filter(amount_type.isin("PIM", "DEVENGADO"))
    for dimension, attribute in ((GEOGRAPHY, "dpto_cod"), (CLASSIFIER, "generica")):
        dimension_lookup = star.dimensions[dimension].select(
            dimension.id_column, attribute
        )
        facts = lookup_join(facts, dimension_lookup, [dimension.id_column])
    totals = facts.groupBy("dpto_cod", "generica", YEAR).agg(
        amounts.sum_or_zero(F.when(amount_type == "PIM", F.col("monto"))).alias("pim"),
        amounts.sum_or_zero(F.when(amount_type == "DEVENGADO", F.col("monto"))).alias(
            "devengado"
        ),
        F.count_distinct(INSTITUTION.id_column).alias("n_institutions"),
        F.count_distinct(PROGRAM.id_column).alias("n_activities"),
    )
    department_total = F.sum("devengado").over(Window.partitionBy("dpto_cod", YEAR))
    return totals.withColumn(
        "department_share", amounts.ratio(F.col("devengado"), department_total)
    )
