"""Point-in-time budget and spending totals for each unit at every month end.

To avoid building table snapshots, each budget line's versions are converted to deltas by landing
month, and the deltas are summed per unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.dates import last_day_of, utc_month
from spendloom.layout import LINE_KEY, SOURCE_KEY, UNIT
from spendloom.operators.cleaning import validate_rows

_METRIC_COLUMNS = ("n_rows", "n_revised", "pim", "devengado")


def compute_month_end_execution(
    bronze: DataFrame, revisions: DataFrame, year: int
) -> DataFrame:
    """Return one row per unit and UTC month end, from the first to the last revision landing month.

    A line's latest valid revision landed by each month end replaces its bronze rows, so late-arriving
    data never changes an earlier month. ``pim`` and ``devengado`` are the amounts for ``year``, with
    blank and invalid values treated as 0. ``devengado_change`` is the month-over-month difference.
    """
    first_month, last_month = revisions.agg(
        utc_month(F.min("landed_at")), utc_month(F.max("landed_at"))
    ).first()
    first_month = F.lit(first_month).cast("int")
    last_month = F.lit(last_month).cast("int")
    line_deltas = _compute_monthly_deltas(
        _get_latest_monthly_versions(bronze, revisions, year)
    )
    unit_deltas = line_deltas.groupBy(UNIT, "month").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )

    effective_deltas = unit_deltas.withColumn(
        "known_in", F.explode(F.sequence(F.coalesce("month", first_month), last_month))
    )
    is_landing_month = F.col("month") == F.col("known_in")
    return effective_deltas.groupBy(
        last_day_of(F.col("known_in")).alias("month_end"), UNIT
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_revised").alias("n_revised"),
        *amounts.sum_columns("pim", "devengado"),
        amounts.sum_or_zero(F.when(is_landing_month, F.col("devengado"))).alias(
            "devengado_change"
        ),
    )


def _get_latest_monthly_versions(
    bronze: DataFrame, revisions: DataFrame, year: int
) -> DataFrame:
    """Return the latest ``version`` per line and landing month (null for bronze). Newer versions sort higher."""
    pim, devengado = (
        amounts.number_or_zero(f"{measure}_{year}") for measure in ("pim", "devengado")
    )
    fields = f"n_revised long, published_at timestamp, arrival_id long, n_rows long, pim {amounts.TOTAL_TYPE}"
    version_type = f"struct<{fields}, devengado {amounts.TOTAL_TYPE}>"

    bronze_version = F.struct(
        F.lit(0), F.lit(None), F.lit(None), F.count("*"), F.sum(pim), F.sum(devengado)
    )
    latest_revision = F.max(
        F.struct(F.lit(1), "published_at", "arrival_id", F.lit(1), pim, devengado)
    )
    valid_revisions = validate_rows(revisions, [SOURCE_KEY]).accepted
    sources = [
        (bronze, F.lit(None).cast("int"), bronze_version),
        (valid_revisions, utc_month("landed_at"), latest_revision),
    ]
    base_versions, revised_versions = (
        df.groupBy(*LINE_KEY, month.alias("month")).agg(
            version.cast(version_type).alias("version")
        )
        for df, month, version in sources
    )
    return base_versions.union(revised_versions)


def _compute_monthly_deltas(versions: DataFrame) -> DataFrame:
    """Compute each line's monthly metric deltas, which are 0 if a newer version had already landed."""
    line_window = Window.partitionBy(*LINE_KEY).orderBy(F.asc_nulls_first("month"))
    effective_versions = versions.withColumn("now", F.max("version").over(line_window))
    effective_versions = effective_versions.withColumn(
        "before", F.lag("now").over(line_window)
    )
    return effective_versions.selectExpr(
        UNIT,
        "month",
        *(
            f"now.{name} - coalesce(before.{name}, 0) AS {name}"
            for name in _METRIC_COLUMNS
        ),
    )
