"""Outlier scoring of budget lines within their peer groups.

A peer group is the set of gold rows with the same year, government level and expense group. Each feature
is binned and scored by its bin's surprisal, in bits, relative to the group's most frequent bin, as in the
histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). The histograms come from a single
aggregation, so no pairwise comparisons are needed.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.amounts import ratio
from spendloom.functions.columns import with_column_once
from spendloom.layout import MEASURES, SHORT_MEASURE_NAMES, SOURCE_KEY, UNIT, YEAR
from spendloom.operators.joins import null_safe_lookup_join
from spendloom.plans.gold import SUPER_ID

PEER_GROUP_KEY = (YEAR, "nivel_gobierno", "generica")

_SIZE_FEATURE_INDEX = 0
_STAGES = [SHORT_MEASURE_NAMES.get(measure, measure) for measure in MEASURES]


def _binned_features() -> list[Column]:
    """Return low-cardinality bin labels for a line's size, execution rate, budget change and stage order."""
    pia = F.col("pia")
    pim = F.col("pim")
    accrued = F.col("devengado")
    max_abs_amount = F.greatest(*map(F.abs, _STAGES), F.lit(1))
    size_bin = F.format_string(
        "amounts in the order of 1e%02d", F.floor(F.log10(max_abs_amount))
    )
    rate_bin_index = F.least(F.floor(ratio(accrued, pim) * 5), F.lit(4))
    execution_bin = (
        F.when(accrued <= 0, "nothing accrued")
        .when(accrued > pim, "accrued beyond the budget")
        .otherwise(
            F.format_string(
                "%d to %d%% accrued", rate_bin_index * 20, rate_bin_index * 20 + 20
            )
        )
    )
    change_bin = (
        F.when(pia <= 0, "no opening budget")
        .when(pim > pia * 10, "budget raised over tenfold")
        .when(pim > pia * 2, "budget more than doubled")
        .when(pim * 2 < pia, "budget more than halved")
        .otherwise("budget near its opening level")
    )
    violations = F.concat_ws(
        ", ",
        F.when(F.least(*_STAGES) < 0, "negative amount"),
        *(
            F.when(F.col(stage) > F.col(bound), f"{stage} above {bound}")
            for bound, stage in pairwise(_STAGES[1:])
        ),
    )
    return [
        size_bin,
        execution_bin,
        change_bin,
        F.when(violations == "", "stages in order").otherwise(violations),
    ]


def score_lines(gold_df: DataFrame) -> DataFrame:
    """Return each gold row with its outlier ``score``, peer count and highest-scoring bin as ``reason``.

    A line in the most frequent bin of every feature scores 0 and has a null reason. ``gold_df`` is
    scanned twice: once to build the histograms and once to score.
    """
    output_columns = [
        SUPER_ID,
        SOURCE_KEY,
        UNIT,
        *PEER_GROUP_KEY,
        "pia",
        "pim",
        "devengado",
    ]
    binned_df = with_column_once(gold_df, "bands", F.array(*_binned_features())).select(
        *output_columns, "bands"
    )
    feature_scores = F.transform(
        "bands", lambda bin_label: F.col("bits_of_band")[bin_label]
    )
    scored_df = null_safe_lookup_join(
        binned_df, _compute_peer_stats(binned_df), PEER_GROUP_KEY
    ).withColumn("bits", feature_scores)

    max_score = F.array_max("bits")
    reason = F.when(
        max_score > 0,
        F.element_at("bands", F.array_position("bits", max_score).cast("int")),
    )
    score = F.aggregate("bits", F.lit(0.0), lambda acc, x: acc + x)
    return scored_df.select(
        *output_columns, "n_peers", score.alias("score"), reason.alias("reason")
    )


def _compute_peer_stats(binned_df: DataFrame) -> DataFrame:
    """Return one row per peer group with its row count and a map of each observed bin to its surprisal."""
    exploded_df = binned_df.select(
        *PEER_GROUP_KEY, F.posexplode("bands").alias("trait", "band")
    )
    feature_window = Window.partitionBy(*PEER_GROUP_KEY, "trait")
    # Unusually small amounts do not warrant an audit. Size bin labels sort lexicographically by magnitude.
    is_below_modal_size = (F.col("trait") == _SIZE_FEATURE_INDEX) & (
        F.col("band") < F.max_by("band", F.struct("count", "band")).over(feature_window)
    )
    histograms_df = (
        exploded_df.groupBy(*PEER_GROUP_KEY, "trait", "band")
        .count()
        .withColumn(
            "bits",
            F.when(is_below_modal_size, 0.0).otherwise(
                F.log2(F.max("count").over(feature_window) / F.col("count"))
            ),
        )
        .withColumn("n_peers", F.sum("count").over(feature_window))
    )
    return histograms_df.groupBy(*PEER_GROUP_KEY).agg(
        F.max("n_peers").alias("n_peers"),
        F.map_from_entries(F.collect_list(F.struct("band", "bits"))).alias(
            "bits_of_band"
        ),
    )
