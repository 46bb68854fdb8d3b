"""Resumable end-to-end pipeline runs over landed CSV files.

``source`` is a directory of CSV files or a record table; ``prefix`` filters files by relative path.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions import amounts
from spendloom.functions.columns import sum_of
from spendloom.layout import SOURCE_KEY, YEAR, Layout
from spendloom.operators.cleaning import parse_amounts_lenient
from spendloom.operators.reshape import align_columns, union_all
from spendloom.plans import gold, star_audits
from spendloom.plans.dimensions import DIMENSIONS
from spendloom.plans.gold import FILTERED, GOLD, HOMOGENIZED, LONG, StagedLayers
from spendloom.plans.gold_audits import audit_layers
from spendloom.plans.ingest import BRONZE, RAW, load_bronze, load_raw
from spendloom.plans.star import STAR, Star, load_star
from spendloom.runtime import run_concurrently
from spendloom.sources.csv_records import FILE
from spendloom.sources.landing import read_records
from spendloom.sources.parquet import compute_listing_signature
from spendloom.sources.warehouse import Warehouse

GOLD_AUDIT = "gold_audit"
STAR_CHECKS = "star_checks"

logger = logging.getLogger(__name__)


def run_stages(
    warehouse: Warehouse,
    run_name: str,
    signature: str,
    stages: Mapping[str, Callable[[], object]],
    *,
    resume: bool = True,
) -> list[str]:
    """Build datasets in order, saving progress after each, and return the names of those built.

    A stage is skipped if a previous run with the same ``signature`` completed it, its dataset has not
    been overwritten since, and no upstream stage was rebuilt.
    """
    previous_run = warehouse.current(run_name) if resume else None
    previously_finished = (
        previous_run.notes["finished"]
        if previous_run and previous_run.notes["signature"] == signature
        else {}
    )
    finished, built = {}, []
    for dataset, build in stages.items():
        current_release = warehouse.current(dataset)
        if (
            not built
            and current_release
            and previously_finished.get(dataset) == current_release.number
        ):
            logger.info("Keeping %s from an earlier run.", dataset)
            finished[dataset] = current_release.number
            continue
        logger.info("Building %s.", dataset)
        build()
        built.append(dataset)
        finished[dataset] = warehouse.require(dataset).number
        with warehouse.publish(run_name) as progress:
            progress.notes.update(signature=signature, finished=finished)
    return built


def run_staged_route(
    source: str,
    warehouse: Warehouse,
    *,
    prefix: str = "",
    strict: bool = False,
    resume: bool = True,
) -> StagedLayers:
    """Write the raw, homogenized, filtered, long and gold layers and their audit; return the stored layers."""
    spark, read = warehouse.spark, warehouse.read

    def read_layers() -> StagedLayers:
        return StagedLayers(*map(read, (RAW, HOMOGENIZED, FILTERED, LONG, GOLD)))

    stages = {
        RAW: lambda: load_raw(
            read_records(spark, source, prefix), warehouse, strict=strict
        ),
        HOMOGENIZED: lambda: gold.load_homogenized(
            read(RAW).drop(FILE), warehouse, strict=strict
        ),
        FILTERED: lambda: warehouse.write_table(
            FILTERED, gold.select_active_rows(read(HOMOGENIZED))
        ),
        LONG: lambda: warehouse.write_table(LONG, gold.active_years(read(FILTERED))),
        GOLD: lambda: warehouse.write_table(
            GOLD, gold.with_super_id(read(LONG)), partition_by=[YEAR]
        ),
        GOLD_AUDIT: lambda: warehouse.write_table(
            GOLD_AUDIT, audit_layers(read_layers())
        ),
    }
    run_stages(
        warehouse,
        "staged_route_run",
        _compute_run_signature(warehouse, source, prefix, strict),
        stages,
        resume=resume,
    )
    return read_layers()


def run_star_route(
    source: str,
    warehouse: Warehouse,
    *,
    prefix: str = "",
    strict: bool = False,
    resume: bool = True,
) -> Star:
    """Write bronze, the star schema and its data quality checks; return the stored star schema."""

    def read_bronze() -> DataFrame:
        bronze = warehouse.read(BRONZE)
        dimension_columns = (
            name for dimension in DIMENSIONS for name in dimension.columns
        )
        return align_columns(
            bronze, [*dict.fromkeys([*bronze.columns, SOURCE_KEY, *dimension_columns])]
        )

    stages = {
        BRONZE: lambda: load_bronze(
            read_records(warehouse.spark, source, prefix), warehouse, strict=strict
        ),
        STAR: lambda: load_star(read_bronze(), warehouse, strict=strict),
        STAR_CHECKS: lambda: _publish_star_checks(
            read_bronze(), Star.of(warehouse.require(STAR)), warehouse
        ),
    }
    run_stages(
        warehouse,
        "star_route_run",
        _compute_run_signature(warehouse, source, prefix, strict),
        stages,
        resume=resume,
    )
    return Star.of(warehouse.require(STAR))


def summarize_layers(layers: StagedLayers) -> DataFrame:
    """Return each layer's row count, distinct source key count, opening budget and accruals across all years."""
    measures = ("pia", "devengado")

    def summarize_layer(name: str, df: DataFrame) -> DataFrame:
        layout = Layout.of(df.columns)
        if name == RAW:
            df = parse_amounts_lenient(df, layout.only(measures).amount_names)
        return df.agg(
            F.lit(name).alias("layer"),
            F.count("*").alias("n_rows"),
            F.count_distinct(SOURCE_KEY).alias("n_keys"),
            *(
                amounts.sum_or_zero(sum_of(layout.only([m]).amount_names or [m])).alias(
                    m
                )
                for m in measures
            ),
        )

    return union_all(summarize_layer(name, df) for name, df in layers._asdict().items())


def _compute_run_signature(
    warehouse: Warehouse, source: str, prefix: str, strict: bool
) -> str:
    return f"files {compute_listing_signature(warehouse.spark, source)}, prefix {prefix!r}, strict {strict}"


def _publish_star_checks(bronze: DataFrame, star: Star, warehouse: Warehouse) -> None:
    dimension_lookups = {
        dimension: dimension.ids_by_key(table)
        for dimension, table in star.dimensions.items()
    }
    with warehouse.publish(STAR_CHECKS) as release:
        run_concurrently(
            release.spark,
            lambda: release.write(
                "reconciliation", star_audits.reconcile_star(bronze, star.fact)
            ),
            lambda: release.write(
                "dimension_sizes", star_audits.count_members(star.dimensions)
            ),
            lambda: release.write(
                "orphans", star_audits.build_orphan_report(bronze, dimension_lookups)
            ),
        )
