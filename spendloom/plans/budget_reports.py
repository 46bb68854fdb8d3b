"""Budget execution reports. Each aggregates first, then ranks or compares only the totals."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.layout import MEASURES, SHORT_MEASURE_NAMES, UNIT, YEAR
from spendloom.operators.ordering import with_rank
from spendloom.operators.reshape import unpivot_years
from spendloom.runtime import checkpoint

HEADLINE_MEASURES = ("pia", "pim", "devengado", "girado")
INSTITUTION_LEVELS = ("nivel_gobierno", "sector", "pliego", UNIT)

# The value of tipo_act_proy that marks an investment project.
INVESTMENT_PROJECT = "2"

# Stages from the modified budget onward; each should be an upper bound on the next.
BOUNDED_STAGES = MEASURES[1:]


def _ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, amounts.ratio(numerator, denominator))


def compute_unit_execution(gold_df: DataFrame) -> DataFrame:
    """Compute the budget execution rate per unit and year, ranking units by unspent budget within each year."""
    pim, accrued = F.col("pim"), F.col("devengado")
    totals_df = gold_df.groupBy(UNIT, YEAR).agg(
        *amounts.sum_columns(*HEADLINE_MEASURES)
    )
    rates_df = totals_df.withColumns(
        {
            "execution_rate": _ratio_if_positive(accrued, pim),
            "unspent": (pim - accrued).cast(amounts.TOTAL_TYPE),
        }
    )
    return with_rank(checkpoint(rates_df), ["-unspent"], "unspent_rank", within=[YEAR])


def roll_up_institutions(gold_df: DataFrame) -> DataFrame:
    """Roll up yearly totals at every ``depth`` of the hierarchy, from 0 (grand total) to 4 (unit)."""
    keys = [YEAR, *INSTITUTION_LEVELS]
    # Pre-aggregate by unit because grouping sets replicate each input row once per set.
    unit_totals_df = gold_df.groupBy(*keys).agg(
        F.count("*").alias("n_lines"), *amounts.sum_columns(*HEADLINE_MEASURES)
    )
    depth = len(INSTITUTION_LEVELS) - F.bit_count(F.grouping_id())
    rollup_df = unit_totals_df.groupingSets(
        [keys[: level + 1] for level in range(len(keys))], *keys
    ).agg(
        depth.alias("depth"),
        F.sum("n_lines").alias("n_lines"),
        *amounts.sum_columns(*HEADLINE_MEASURES),
    )
    return rollup_df.select(
        YEAR, "depth", *INSTITUTION_LEVELS, "n_lines", *HEADLINE_MEASURES
    )


def compute_budget_changes_by_function(gold_df: DataFrame) -> DataFrame:
    """Compute in-year budget increases and reductions, and year-over-year growth, per function and year."""
    change = F.col("pim") - F.col("pia")
    totals_df = gold_df.groupBy("funcion", YEAR).agg(
        *amounts.sum_columns("pia", "pim"),
        amounts.sum_or_zero(F.when(change > 0, change)).alias("raised"),
        amounts.sum_or_zero(F.when(change < 0, -change)).alias("reduced"),
    )
    prior_year_pim = F.max("pim").over(
        Window.partitionBy("funcion").orderBy(YEAR).rangeBetween(-1, -1)
    )
    return totals_df.withColumn(
        "pim_growth", _ratio_if_positive(F.col("pim") - prior_year_pim, prior_year_pim)
    )


def compute_funding_shares(gold_df: DataFrame) -> DataFrame:
    """Compute each funding source's share of the budget per year, government level and department."""
    group_keys = [YEAR, "nivel_gobierno", "departamento_ejecutora"]
    source_totals_df = gold_df.groupBy(*group_keys, "fuente_financ_agregada").agg(
        *amounts.sum_columns("pim", "devengado")
    )
    pim = F.col("pim")
    group_window = Window.partitionBy(*group_keys)
    return source_totals_df.select(
        "*",
        _ratio_if_positive(pim, F.sum(pim).over(group_window)).alias("pim_share"),
        (pim == F.max(pim).over(group_window)).alias("is_main"),
    )


def get_top_projects(gold_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` investment projects by accrued amount for each target department and year."""
    project_lines_df = gold_df.filter(
        (F.col("tipo_act_proy") == INVESTMENT_PROJECT) & (F.col("act_proy") != "")
    )
    project_totals_df = project_lines_df.groupBy(
        "departamento_meta", YEAR, "act_proy"
    ).agg(
        F.max("act_proy_nombre").alias("act_proy_nombre"),
        *amounts.sum_columns("pim", "devengado"),
    )
    rank_window = Window.partitionBy("departamento_meta", YEAR).orderBy(
        F.desc("devengado"), "act_proy"
    )
    top_projects_df = project_totals_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= k)
    return top_projects_df.select(
        "departamento_meta",
        YEAR,
        "place",
        "act_proy",
        "act_proy_nombre",
        "pim",
        "devengado",
    )


def find_stage_order_violations(lines_df: DataFrame) -> DataFrame:
    """Summarize, per unit, year and stage, the budget lines whose amount exceeds that of the previous stage.

    ``lines_df`` is a wide-format extract with decimal amounts.
    """

    def build_excess_struct(previous_stage: str, stage: str) -> Column:
        excess = F.col(SHORT_MEASURE_NAMES.get(stage, stage)) - F.col(
            SHORT_MEASURE_NAMES.get(previous_stage, previous_stage)
        )
        return F.struct(F.lit(stage).alias("stage"), excess.alias("excess"))

    stage_excesses = F.array(
        *(
            build_excess_struct(previous_stage, stage)
            for previous_stage, stage in pairwise(BOUNDED_STAGES)
        )
    )
    violations_df = (
        unpivot_years(lines_df, BOUNDED_STAGES)
        .select(UNIT, YEAR, F.inline(stage_excesses))
        .filter("excess > 0")
    )
    return violations_df.groupBy(UNIT, YEAR, "stage").agg(
        F.count("*").alias("n_lines"),
        amounts.total("excess").alias("excess"),
        F.max("excess").cast(amounts.TOTAL_TYPE).alias("max_excess"),
    )
