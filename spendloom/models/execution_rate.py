"""Budget execution rate forecasting per source key.

The forecast is the global mean rate plus three additive effects: expense type, spending unit and
source key. Each effect is fitted on the residuals of the previous ones and shrunk towards 0, more
strongly when it has fewer observations. Fitting takes one aggregation per effect, and every forecast
can be explained by its three terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.text import trimmed_or_null
from spendloom.layout import SOURCE_KEY, UNIT, YEAR, Layout
from spendloom.operators.cleaning import parse_amounts_lenient
from spendloom.operators.joins import lookup_join
from spendloom.operators.reshape import unpivot_years
from spendloom.runtime import SizedDataFrame, checkpoint, measure

# Each effect's grouping columns and shrinkage strength (the observation count at which it gets half weight).
EFFECTS = ((("tipo_act_proy", "generica"), 20), ((UNIT,), 6), ((SOURCE_KEY,), 10))

# Fallback forecast when there are no earlier years to train on.
DEFAULT_RATE = 0.5


def _clip(rate: Column) -> Column:
    return F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0))


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result is independent of row order."""
    return F.sum(value.cast("decimal(12,10)")).cast("double")


def compute_yearly_rates(raw_df: DataFrame) -> DataFrame:
    """Compute the execution rate for each source key and year with a positive budget.

    The rate is accruals divided by budget, clipped to [0, 1]. The output includes each key's code columns.
    """
    measures = ("pim", "devengado")
    amount_columns = Layout.of(raw_df.columns).only(measures).amount_names
    code_columns = [
        name for names, _ in EFFECTS for name in names if name != SOURCE_KEY
    ]
    totals_df = (
        parse_amounts_lenient(raw_df.dropna(subset=SOURCE_KEY), amount_columns)
        .groupBy(SOURCE_KEY)
        .agg(
            *(F.min(trimmed_or_null(name)).alias(name) for name in code_columns),
            *amounts.sum_columns(*amount_columns),
        )
    )
    rate = _clip(amounts.ratio(F.col("devengado"), F.col("pim"))).alias("actual_rate")
    return (
        unpivot_years(totals_df, measures)
        .filter("pim > 0")
        .select(SOURCE_KEY, *code_columns, YEAR, rate)
    )


@dataclass(frozen=True)
class RateModel:
    """An additive model with a global mean rate and a lookup table for each of the :data:`EFFECTS`."""

    mean_rate: float
    effects: tuple[SizedDataFrame, ...]

    @classmethod
    def fit(cls, rates_df: DataFrame) -> RateModel:
        """Fit the model on the output of :func:`compute_yearly_rates`, which is scanned once per effect."""
        mean = rates_df.agg(
            F.try_divide(_exact_sum(F.col("actual_rate")), F.count("*"))
        ).first()[0]
        model = cls(DEFAULT_RATE if mean is None else mean, ())
        residual_sum = _exact_sum(F.col("actual_rate") - F.col("predicted_rate"))
        for columns, shrinkage in EFFECTS:
            effect_df = (
                model.predict(rates_df)
                .groupBy(*columns)
                .agg((residual_sum / (F.count("*") + shrinkage)).alias("effect"))
            )
            model = cls(model.mean_rate, (*model.effects, measure(effect_df)))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted_rate`` column. Unseen or null codes contribute an effect of 0."""
        df = df.withColumn("predicted_rate", F.lit(self.mean_rate))
        adjusted_rate = _clip(F.col("predicted_rate") + F.zeroifnull("effect"))
        for (columns, _), effect in zip(EFFECTS, self.effects):
            df = (
                lookup_join(df, effect, columns, "left")
                .withColumn("predicted_rate", adjusted_rate)
                .drop("effect")
            )
        return df


def backtest(raw_df: DataFrame, year: int | None = None) -> DataFrame:
    """Return each key's actual and predicted rate for ``year`` (default: latest), training on earlier years."""
    year = year or Layout.of(raw_df.columns).years[-1]
    rates_df = checkpoint(compute_yearly_rates(raw_df))
    model = RateModel.fit(rates_df.filter(F.col(YEAR) < year))
    return model.predict(rates_df.filter(F.col(YEAR) == year)).select(
        SOURCE_KEY, "actual_rate", "predicted_rate"
    )
