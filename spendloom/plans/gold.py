"""Two pipelines from the raw extract to gold, which has one row per budget line and active year.

* The **staged** pipeline cleans all text, drops inactive rows, and keeps a year if its budget or
  spending is positive. Its layers are raw, homogenized, filtered, long and gold.
* The **unified** pipeline cleans only labels and uses all seven measures to determine active years.

They produce different rows and keys, and both are in use. Neither requires a shuffle.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendloom.functions.amounts import screened_number
from spendloom.functions.keys import super_key
from spendloom.layout import MEASURES, RAW_LINE_KEY, SOURCE_KEY, UNIT, YEAR, Layout
from spendloom.operators.cleaning import (
    ValidationResult,
    clean_codes,
    clean_labels,
    filter_active,
    parse_amounts,
    validate_rows,
)
from spendloom.operators.duplicates import find_duplicate_keys
from spendloom.operators.reshape import unpivot_years
from spendloom.plans.rejects import publish_with_rejects, write_with_rejects
from spendloom.sources.warehouse import Warehouse

HOMOGENIZED = "homogenized"
FILTERED = "filtered"
LONG = "long"
GOLD = "gold"
UNIFIED_GOLD = "gold_unified"

SUPER_ID = "super_id"
IDENTITY_COLUMNS = (*RAW_LINE_KEY, YEAR)

# Measures whose net sum must be positive for the staged pipeline to keep a row or a year, respectively.
ROW_ACTIVITY_MEASURES = (
    "pia",
    "pim",
    "certificado",
    "comprometido",
    "devengado",
    "girado",
)
YEAR_ACTIVITY_MEASURES = ("pia", "pim", "devengado", "girado")

logger = logging.getLogger(__name__)


class StagedLayers(NamedTuple):
    """The layers of the staged pipeline, whether or not they are materialized."""

    raw: DataFrame
    homogenized: DataFrame
    filtered: DataFrame
    long: DataFrame
    gold: DataFrame


def with_decimal_amounts(extract: DataFrame) -> ValidationResult:
    """Reject invalid rows and parse the remaining amounts as decimals, treating blanks as 0."""
    accepted, rejected = validate_rows(extract)
    return ValidationResult(
        parse_amounts(
            accepted, Layout.of(extract.columns).amount_names, screened_number
        ),
        rejected,
    )


def homogenize(raw: DataFrame) -> ValidationResult:
    """Parse amounts as decimals and clean the code and label columns."""
    typed, rejected = with_decimal_amounts(raw)
    return ValidationResult(clean_text(typed), rejected)


def clean_text(df: DataFrame) -> DataFrame:
    """Clean the code and label columns, leaving the source key and unit unchanged."""
    layout = Layout.of(df.columns)
    code_columns = [name for name in layout.codes if name not in (SOURCE_KEY, UNIT)]
    return clean_labels(clean_codes(df, code_columns), layout.labels)


def select_active_rows(homogenized: DataFrame) -> DataFrame:
    """Keep rows whose activity measures have a positive net sum across all years."""
    return filter_active(homogenized, ROW_ACTIVITY_MEASURES)


def active_years(filtered: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and year, keeping years with budget or spending."""
    return unpivot_years(filtered, active_on=YEAR_ACTIVITY_MEASURES)


def with_super_id(long: DataFrame) -> DataFrame:
    """Prepend ``super_id``, a hash key of budget line and year. Uniqueness is not enforced."""
    return long.select(super_key(IDENTITY_COLUMNS).alias(SUPER_ID), "*")


def build_staged_layers(raw: DataFrame) -> StagedLayers:
    """Build every layer of the staged pipeline as a lazy transformation of ``raw``."""
    homogenized = homogenize(raw).accepted
    filtered = select_active_rows(homogenized)
    long = active_years(filtered)
    return StagedLayers(raw, homogenized, filtered, long, with_super_id(long))


def staged_gold(raw: DataFrame) -> ValidationResult:
    """Build the gold table using the staged pipeline."""
    homogenized, rejected = homogenize(raw)
    return ValidationResult(
        with_super_id(active_years(select_active_rows(homogenized))), rejected
    )


def build_unified_gold(raw: DataFrame) -> ValidationResult:
    """Build the gold table using the unified pipeline."""
    typed, rejected = with_decimal_amounts(raw)
    cleaned = clean_labels(typed, Layout.of(raw.columns).labels)
    return ValidationResult(
        with_super_id(unpivot_years(cleaned, active_on=MEASURES)), rejected
    )


def load_homogenized(
    raw: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Overwrite the homogenized table."""
    return publish_with_rejects(warehouse, HOMOGENIZED, homogenize(raw), strict=strict)


def load_staged_gold(
    raw: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Overwrite the gold table and record the number of duplicated ``super_id`` values in the release metadata."""
    with warehouse.publish(GOLD) as release:
        gold = write_with_rejects(
            release, GOLD, staged_gold(raw), strict=strict, partition_by=[YEAR]
        )
        release.notes["repeated_super_ids"] = n_duplicate_ids = find_duplicate_keys(
            gold, [SUPER_ID]
        ).count()
    logger.info(
        "Published %d gold rows; %d super_id values repeat.",
        release.tables[GOLD].n_rows,
        n_duplicate_ids,
    )
    return gold


def load_unified_gold(
    raw: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Overwrite the unified gold table without materializing intermediate layers."""
    return publish_with_rejects(
        warehouse,
        UNIFIED_GOLD,
        build_unified_gold(raw),
        strict=strict,
        partition_by=[YEAR],
    )
