"""The four dimensions of the star schema.

Natural keys are compared without normalization. A key containing a null still gets a member and a
surrogate id, but never matches in a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.text import clean_label
from spendloom.layout import with_label_columns
from spendloom.operators.constraints import (
    ForeignKey,
    verify_foreign_keys,
    verify_primary_key,
)
from spendloom.operators.duplicates import most_common_per_key
from spendloom.operators.joins import lookup_join, null_safe_lookup_join
from spendloom.operators.ordering import with_surrogate_ids
from spendloom.operators.reshape import union_all
from spendloom.runtime import measure, run_concurrently
from spendloom.sources.warehouse import Release, Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension definition: a natural key and its descriptive bronze columns.

    ``columns`` lists the key and label columns in output order, ``label`` is the column holding a
    member's display name, and ``renames`` maps bronze names to output names where they differ.
    """

    name: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    label: str
    renames: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def table(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"

    @property
    def id_column(self) -> str:
        """The name of the surrogate id column."""
        return f"id_{self.name}"

    def members(self, rows: DataFrame) -> DataFrame:
        """Return one row per natural key, with its most frequent combination of labels."""
        label_columns = [name for name in self.columns if name not in self.key]
        return most_common_per_key(rows, self.key, label_columns).select(*self.columns)

    def numbered(self, members: DataFrame, start: int = 1) -> DataFrame:
        """Assign surrogate ids in natural key order and apply the output column names."""
        return with_surrogate_ids(
            members, self.key, self.id_column, start
        ).withColumnsRenamed(dict(self.renames))

    def build(self, bronze: DataFrame) -> DataFrame:
        """Build the full dimension table from bronze."""
        return self.numbered(self.members(bronze))

    def ids_by_key(self, table: DataFrame) -> DataFrame:
        """Select the natural key, aliased to its bronze column names, and the surrogate id."""
        return table.select(
            *(F.col(self.renames.get(name, name)).alias(name) for name in self.key),
            self.id_column,
        )


INSTITUTION = Dimension(
    name="institucion",
    key=("sec_ejec", "ejecutora"),
    columns=(
        "sec_ejec",
        *with_label_columns("ejecutora"),
        "nivel_gobierno_nombre",
        "sector_nombre",
        "pliego_nombre",
    ),
    label="ejecutora_nombre",
)
GEOGRAPHY = Dimension(
    name="geografia",
    key=("departamento_ejecutora", "provincia_ejecutora", "distrito_ejecutora"),
    columns=with_label_columns(
        "departamento_ejecutora", "provincia_ejecutora", "distrito_ejecutora"
    ),
    label="distrito_ejecutora_nombre",
    renames={
        "departamento_ejecutora": "dpto_cod",
        "departamento_ejecutora_nombre": "dpto_nom",
        "provincia_ejecutora": "prov_cod",
        "provincia_ejecutora_nombre": "prov_nom",
        "distrito_ejecutora": "dist_cod",
        "distrito_ejecutora_nombre": "dist_nom",
    },
)
CLASSIFIER = Dimension(
    name="clasificador",
    key=("generica", "especifica_det"),
    columns=(
        *with_label_columns("generica", "especifica_det"),
        "categoria_gasto_nombre",
    ),
    label="especifica_det_nombre",
)
PROGRAM = Dimension(
    name="programa",
    key=("actividad_accion_obra",),
    columns=(
        *with_label_columns("actividad_accion_obra"),
        "producto_proyecto_nombre",
        "programa_ppto_nombre",
    ),
    label="actividad_accion_obra_nombre",
    renames={
        "actividad_accion_obra": "actividad_cod",
        "actividad_accion_obra_nombre": "actividad_nom",
    },
)

DIMENSIONS = (INSTITUTION, GEOGRAPHY, CLASSIFIER, PROGRAM)
JOIN_CODES = tuple(name for dimension in DIMENSIONS for name in dimension.key)

DimensionTables = Mapping[Dimension, DataFrame]


def build_dimensions(
    bronze: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DimensionTables:
    """Build the dimension tables concurrently without publishing them."""
    tables = run_concurrently(
        bronze.sparkSession,
        *(partial(dimension.build, bronze) for dimension in dimensions),
    )
    return dict(zip(dimensions, tables))


def verify_ids(tables: DimensionTables) -> DataFrame:
    """Raise unless each dimension's surrogate id is a valid primary key. All are checked in one pass.

    Returns ``dimension`` and ``id`` for every member, so later checks do not have to rescan the tables.
    """
    id_dfs = (
        table.select(F.lit(dim.name), dim.id_column).toDF("dimension", "id")
        for dim, table in tables.items()
    )
    ids = measure(union_all(id_dfs)).compact
    verify_primary_key(ids, ["dimension", "id"])
    return ids


def verify_references(fact: DataFrame, tables: DimensionTables) -> None:
    """Raise unless each dimension's ids are unique and include every id referenced by ``fact``.

    If a dimension's ids are contiguous, only fact rows outside their range can be orphans, so Parquet
    statistics let the check skip files without such rows. If there is a gap, all fact rows are looked up.
    """
    ids = verify_ids(tables)
    id_stats = (
        ids.groupBy("dimension").agg(F.min("id"), F.max("id"), F.count("*")).collect()
    )
    contiguous = {
        name: (min_id, max_id)
        for name, min_id, max_id, count in id_stats
        if max_id - min_id + 1 == count
    }
    foreign_keys, predicates = [], []
    for dim in tables:
        members = ids.filter(F.col("dimension") == dim.name).select(
            F.col("id").alias(dim.id_column)
        )
        foreign_keys.append(ForeignKey(dim.name, [dim.id_column], members))
        predicates.append(
            ~F.col(dim.id_column).between(*contiguous[dim.name])
            if dim.name in contiguous
            else F.lit(True)
        )
    verify_foreign_keys(fact.filter(reduce(or_, predicates)), foreign_keys)


def load_dimension(
    bronze: DataFrame, warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Overwrite a dimension that is published as a standalone dataset."""
    with warehouse.publish(dimension.table) as release:
        stored = release.write(dimension.table, dimension.build(bronze))
        verify_ids({dimension: stored})
    return stored


def extend_dimension(
    rows: DataFrame, warehouse: Warehouse, dimension: Dimension, dataset: str
) -> DataFrame:
    """Append new members to the dimension in ``dataset`` and return the updated table.

    ``is_new`` flags all members appended since the initial build, including those from earlier calls.
    """
    with warehouse.publish(dataset, update=True) as release:
        n_members = warehouse.require(dataset).tables[dimension.table].n_rows
        n_initial = release.notes.setdefault(
            f"{dimension.table}_first_members", n_members
        )
        return append_members(release, dimension, rows).withColumn(
            "is_new", F.col(dimension.id_column) > n_initial
        )


def append_members(
    release: Release, dimension: Dimension, rows: DataFrame
) -> DataFrame:
    """Append new natural keys from ``rows`` with the next surrogate ids, leaving existing members unchanged."""
    existing_keys = dimension.ids_by_key(release.read(dimension.table))
    new_members = dimension.members(
        null_safe_lookup_join(rows, existing_keys, dimension.key, "left_anti")
    )
    release.append(
        dimension.table,
        dimension.numbered(
            new_members, start=release.tables[dimension.table].n_rows + 1
        ),
    )
    return release.read(dimension.table)


class DimensionLookups:
    """Natural key to surrogate id lookups for each dimension, sized once and reused across joins.

    For a dimension too large to broadcast, hot keys are counted in ``source``, the rows before validation.
    """

    def __init__(
        self, tables: DimensionTables, source: DataFrame | None = None
    ) -> None:
        self._source = source
        lookup_dfs = [
            dimension.ids_by_key(table) for dimension, table in tables.items()
        ]
        measured = run_concurrently(
            lookup_dfs[0].sparkSession, *(partial(measure, df) for df in lookup_dfs)
        )
        self._lookups = dict(zip(tables, measured))
        self.id_columns = [dimension.id_column for dimension in tables]

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join the surrogate ids onto ``rows``, dropping rows that do not match every dimension."""
        source = rows if self._source is None else self._source
        for dimension, lookup in self._lookups.items():
            rows = lookup_join(rows, lookup, dimension.key, keys_like=source)
        return rows


def build_foreign_keys(members: DimensionTables) -> list[ForeignKey]:
    """Build foreign keys from a wide extract to tables whose natural keys use bronze column names."""
    return [
        ForeignKey(dimension.name, dimension.key, table)
        for dimension, table in members.items()
    ]


def get_distinct_keys(bronze: DataFrame) -> DimensionTables:
    """Return each dimension's distinct natural keys, for checks that need neither labels nor ids."""
    return {
        dimension: bronze.select(*dimension.key).distinct() for dimension in DIMENSIONS
    }


def find_conflicting_labels(bronze: DataFrame) -> DataFrame:
    """Find natural keys with multiple labels, which deduplicating to one row per key would hide."""
    max_key_size = max(len(dimension.key) for dimension in DIMENSIONS)
    code_columns = [f"code_{index + 1}" for index in range(max_key_size)]

    def build_stack_args(dimension: Dimension) -> str:
        padded_key = [
            *dimension.key,
            *["CAST(NULL AS STRING)"] * (max_key_size - len(dimension.key)),
        ]
        return f"'{dimension.name}', {', '.join(padded_key)}, {dimension.label}"

    stack_expr = (
        f"stack({len(DIMENSIONS)}, {', '.join(map(build_stack_args, DIMENSIONS))})"
    )
    key_labels = bronze.select(
        F.expr(stack_expr).alias("dimension_name", *code_columns, "label")
    ).filter("label IS NOT NULL")
    label_counts = key_labels.groupBy("dimension_name", *code_columns, "label").agg(
        F.count("*").alias("rows")
    )
    key_stats = label_counts.groupBy("dimension_name", *code_columns).agg(
        F.count("*").alias("n_labels"),
        F.count_distinct(clean_label("label")).alias("n_cleaned"),
        F.min_by("label", F.struct(-F.col("rows"), "label")).alias("top_label"),
        F.max("rows").alias("top_rows"),
        F.sum("rows").alias("n_rows"),
    )
    return key_stats.filter("n_labels > 1")
