"""Pack document pieces into training sequences using hierarchical residual best-fit bin packing.

Pieces are hash-partitioned into groups, and each group is packed with best-fit decreasing. Nearly full bins
are final. Each underfull bin becomes a single item in the next round, which merges several groups. This
repeats up a merge tree until one group remains. The packing rounds use only ids and lengths.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.tasks import Batches, map_columns, iter_rows
from spendloom.runtime import checkpoint, measure

# A bin id encodes the round, the group and the bin's index within the group.
_GROUP_SHIFT, _ROUND_SHIFT = 28, 56


@dataclass(frozen=True)
class MergeTreeConfig:
    """Merge tree settings: about ``group_items`` items per group, with ``fan_in`` groups merged per round.

    A bin is final once its fill ratio reaches ``nearly_full``. Of the remaining bins, each group carries over
    the emptiest ``group_items / fan_in`` to the next round, which keeps later groups as small as the initial ones.
    """

    group_items: int = 50_000
    fan_in: int = 8
    nearly_full: float = 0.99

    def __post_init__(self) -> None:
        if not 2 <= self.fan_in <= self.group_items:
            raise ValueError("fan_in must lie between 2 and group_items.")


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    tree: MergeTreeConfig = MergeTreeConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` so that no sequence's total ``length`` exceeds ``capacity``.

    Pieces in a sequence are contiguous from offset 0. A hash of ``key_cols`` assigns groups and breaks ties,
    making reruns deterministic. Other columns pass through, and existing ``sequence_id`` and ``offset`` columns
    are overwritten. Duplicate rows are packed separately, a null length counts as 0, and a length that is
    negative or exceeds ``capacity`` fails the job. Empty input returns an empty result.
    """
    with_ids = pieces.select(
        F.monotonically_increasing_id().alias("item"),
        F.xxhash64(*key_cols).alias("draw"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        F.struct("*").alias("piece"),
    )
    materialised = measure(with_ids)
    n_groups = max(1, math.ceil(materialised.n_rows / tree.group_items))
    items = materialised.frame.select(
        F.pmod("draw", F.lit(n_groups)).alias("group"), "item", "length", "draw"
    )
    assigned = materialised.frame.join(
        _assign_bins(items, n_groups, 0, capacity, tree), "item"
    )
    row = (
        F.col("piece")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed.groupBy("sequence_id").agg(pieces).withColumn("token_ids", token_ids)
    )
    return sequences.selectExpr(
        "sequence_id",
        "token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield each item's bin and offset, choosing the fullest bin it fits in or opening a new one."""
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    n_bins = 0
    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"A piece of length {length} fits no sequence of {capacity}."
            )
        best_index = bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            free_size, bin_id = capacity, n_bins
            n_bins += 1
        else:
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index]
        yield bin_id, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)


def _assign_bins(
    items: DataFrame, n_groups: int, round_no: int, capacity: int, tree: MergeTreeConfig
) -> DataFrame:
    """Run this and all later rounds recursively, returning the final ``bin`` and ``offset`` of each ``item``."""
    packed = _pack_groups(items, round_no, capacity, tree)
    if n_groups == 1:
        return packed.select("item", "bin", "offset")
    packed = checkpoint(packed)
    residual_items = packed.filter("residual_length > 0").selectExpr(
        f"group DIV {tree.fan_in} AS group",
        "bin AS item",
        "residual_length AS length",
        "bin AS draw",
    )
    parent_bins = _assign_bins(
        residual_items, math.ceil(n_groups / tree.fan_in), round_no + 1, capacity, tree
    )
    joined = packed.join(parent_bins.toDF("bin", "outer_bin", "shift"), "bin", "left")
    return joined.selectExpr(
        "item",
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def _pack_groups(
    items: DataFrame, round_no: int, capacity: int, tree: MergeTreeConfig
) -> DataFrame:
    """Run one packing round. The first item of each carried-over bin stores the bin's load in ``residual_length``."""

    def pack(batches: Batches) -> Iterator[tuple]:
        for group, rows in groupby(iter_rows(batches), key=itemgetter(0)):
            groups, ids, lengths = zip(*rows)
            bins, offsets = np.array([*best_fit(lengths, capacity)]).T
            loads = np.bincount(bins, lengths).astype(np.int64)
            is_residual = np.zeros(len(loads), np.bool_)
            is_residual[
                np.argsort(loads, kind="stable")[: tree.group_items // tree.fan_in]
            ] = True
            is_residual &= loads < tree.nearly_full * capacity
            residual_lengths = np.where(
                is_residual[bins] & (offsets == 0), loads[bins], 0
            )
            yield groups, ids, bins + (
                round_no << _ROUND_SHIFT | group << _GROUP_SHIFT
            ), offsets, residual_lengths

    sorted_items = items.repartition("group").sortWithinPartitions(
        "group", F.desc("length"), "draw"
    )
    schema = "group long, item long, bin long, offset long, residual_length long"
    return map_columns(sorted_items.select("group", "item", "length"), pack, schema)
