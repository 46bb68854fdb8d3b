"""Grain analysis: find the columns that distinguish rows with a duplicate key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import (
    array_of,
    with_column_once,
    literal_array,
    create_literal_df,
)
from spendloom.functions.keys import row_digest
from spendloom.operators.duplicates import find_duplicate_keys, rows_with_duplicate_key
from spendloom.operators.joins import lookup_join, null_safe_lookup_join
from spendloom.operators.profiling import (
    CELL_COLUMN,
    POSITION_COLUMN,
    aggregate_per_column,
)
from spendloom.runtime import checkpoint, measure, get_max_rows_per_task

_GROUP_COLUMN = "_group"
_SUBGROUP_COLUMN = "_part"
_CELLS_COLUMN = "_cells"


def varying_attributes(
    df: DataFrame, key: Sequence[str], columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Count the distinct values of the given columns across all rows with a duplicate key.

    ``columns_by_alias`` maps each output column name to the column to count.
    """
    projected_df = df.select(*dict.fromkeys([*key, *columns_by_alias.values()]))
    duplicates_df = rows_with_duplicate_key(checkpoint(projected_df), key)
    return duplicates_df.agg(
        *(
            F.count_distinct(column).alias(name)
            for name, column in columns_by_alias.items()
        )
    )


def profile_varying_columns(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Report, per column, the number of duplicate keys with multiple values and the maximum distinct count per key."""
    duplicate_keys = measure(find_duplicate_keys(df, [key]).select(key).dropna())
    diffs_df = _diff_against_reference_row(
        lookup_join(df, duplicate_keys, [key], "left_semi"), key, columns
    )
    diff_counts_df = (
        diffs_df.select(_GROUP_COLUMN, F.inline(_CELLS_COLUMN))
        .distinct()
        .groupBy(_GROUP_COLUMN, POSITION_COLUMN)
        .count()
    )
    profile_df = aggregate_per_column(
        diff_counts_df,
        columns,
        F.count("*").alias("n_varying_keys"),
        F.max("count").alias("n_others"),
    )
    n_keys = duplicate_keys.n_rows
    return profile_df.fillna(0).selectExpr(
        "column_name",
        f"{n_keys}L AS n_repeated_keys",
        "n_varying_keys",
        f"n_others + {min(n_keys, 1)} AS max_values",
    )


def discover_grain(df: DataFrame, key: str, candidates: Sequence[str]) -> DataFrame:
    """Greedily extend ``key`` with the candidate column that increases the distinct count the most.

    Returns one row per step and stops when no column adds cardinality. Ties are broken by ascending
    column name, and null counts as a value. Exact duplicates and single-row groups cannot be split
    further, so both are pruned to reduce the input to later steps.
    """
    n_rows, n_distinct = df.agg(F.count("*"), F.count_distinct(F.struct(key))).first()
    steps = [(key, n_distinct)]
    duplicates_df = null_safe_lookup_join(
        df, find_duplicate_keys(df, [key]), [key], "left_semi"
    )
    diffs = measure(
        _diff_against_reference_row(duplicates_df, key, candidates).distinct()
    )
    selected_positions = []
    while gains := _compute_cardinality_gains(
        _with_subgroup_digest(diffs.compact, selected_positions)
    ):
        best_position = min(
            gains, key=lambda position: (-gains[position], candidates[position])
        )
        selected_positions.append(best_position)
        n_distinct += gains[best_position]
        steps.append((candidates[best_position], n_distinct))
        if diffs.n_rows > get_max_rows_per_task(df.sparkSession):
            diffs = measure(
                rows_with_duplicate_key(
                    _with_subgroup_digest(diffs.compact, selected_positions),
                    [_SUBGROUP_COLUMN],
                ).drop(_SUBGROUP_COLUMN)
            )

    report_rows = (
        {
            "step_no": step_no,
            "column_name": name,
            "n_distinct": cardinality,
            "n_surplus": n_rows - cardinality,
        }
        for step_no, (name, cardinality) in enumerate(steps)
    )
    schema = "step_no: int, column_name: string, n_distinct: bigint, n_surplus: bigint"
    return create_literal_df(df.sparkSession, report_rows, schema)


def _diff_against_reference_row(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Encode each row as its key digest and the cells that differ from that key's reference row.

    Each cell is stored as a column position and a 64-bit digest. Digests are only compared within the same key and column.
    """
    digests = F.transform(array_of(columns), lambda cell: F.xxhash64(cell))
    hashed_df = checkpoint(
        df.select(row_digest([key]).alias(_GROUP_COLUMN), digests.alias("digests"))
    )
    joined_df = lookup_join(
        hashed_df,
        hashed_df.groupBy(_GROUP_COLUMN).agg(F.min("digests").alias("fixed")),
        [_GROUP_COLUMN],
    )

    def diff_cell(digest: Column, position: Column) -> Column:
        return F.when(
            digest != F.col("fixed")[position],
            F.struct(position.alias(POSITION_COLUMN), digest.alias(CELL_COLUMN)),
        )

    return joined_df.select(
        _GROUP_COLUMN,
        F.array_compact(F.transform("digests", diff_cell)).alias(_CELLS_COLUMN),
    )


def _with_subgroup_digest(df: DataFrame, selected_positions: list[int]) -> DataFrame:
    """Add a digest of the row's key and its differing cells at the selected column positions."""
    positions = literal_array(selected_positions, "int")
    serialized_cells = F.to_json(
        F.filter(
            _CELLS_COLUMN,
            lambda cell: F.array_contains(positions, cell[POSITION_COLUMN]),
        )
    ).cast("binary")
    return with_column_once(
        df,
        _SUBGROUP_COLUMN,
        F.unhex(F.sha2(F.concat(_GROUP_COLUMN, serialized_cells), 256)),
    )


def _compute_cardinality_gains(df: DataFrame) -> dict[int, int]:
    """Map each varying column's position to the number of groups gained by adding it to the key."""
    # Append a sentinel cell at position -1 to every row, so its count gives the subgroup's row count.
    sentinel = F.struct(
        F.lit(-1).alias(POSITION_COLUMN), F.lit(0).cast("long").alias(CELL_COLUMN)
    )
    cells_df = df.select(
        _SUBGROUP_COLUMN, F.inline(F.array_append(_CELLS_COLUMN, sentinel))
    )
    counts_df = cells_df.groupBy(_SUBGROUP_COLUMN, POSITION_COLUMN).agg(
        F.count_distinct(CELL_COLUMN).alias("n_values"), F.count("*").alias("n")
    )
    # Rows that match the reference value, if there are any, contribute one more distinct value.
    gain = F.col("n_values") - (
        F.col("n") == F.max("n").over(Window.partitionBy(_SUBGROUP_COLUMN))
    ).cast("int")
    return dict(
        counts_df.withColumn("gain", gain)
        .filter("gain > 0")
        .groupBy(POSITION_COLUMN)
        .sum("gain")
        .collect()
    )
