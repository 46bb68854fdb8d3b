"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents in seeded random order. A document's virtual finish time is the
cumulative size of its queue, itself included, divided by the source's target. Sorting by finish time
interleaves the sources so that the target proportions hold throughout the mix, which is truncated once
the budget is reached. Only ids and sizes are shuffled, and running totals are computed over sorted
ranges of bounded size, so a skewed source is spread across many tasks.

The mix uses a prefix of each source's queue. The last selected entry, the source's cutoff, therefore
determines every document's repeat count, so the texts can be mixed without shuffling them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.documents import WHITESPACE, or_empty
from spendloom.operators.joins import null_safe_lookup_join
from spendloom.operators.ordering import with_surrogate_ids, with_preceding_sum
from spendloom.runtime import measure


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    ``schedule`` has one row per document occurrence: ``doc_id``, ``source``, ``size``, ``epoch`` (0-based),
    ``finish_time`` and ``start``, the total size of all earlier occurrences. ``documents`` has one row per input
    row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies``. ``cuts`` has
    one row per ``source`` in the mix, with its last scheduled entry as ``cut``.
    """

    schedule: DataFrame
    documents: DataFrame
    cuts: DataFrame
    seed: int

    def take(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per occurrence in the mix, preserving all columns.

        ``docs`` (``doc_id``, ``source``) must be the documents that were mixed, excluding those of size 0. Rows
        that match on both columns (null-safe) all get the highest repeat count among them.
        """
        keyed_docs = docs.select(
            "doc_id", F.col("source").cast("string"), F.struct("*").alias("document")
        )
        repeats = F.explode(F.array_repeat(F.lit(0), _repeat_count(self.seed)))
        return (
            null_safe_lookup_join(keyed_docs, self.cuts, ["source"])
            .select("document", repeats)
            .select("document.*")
        )


def count_document_words(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id``, ``source`` and the word count as ``size``. A null text has size 0."""
    size = F.regexp_count(or_empty("text"), F.lit(f"[^{WHITESPACE}]+")).cast("long")
    return measure(
        docs.select("doc_id", F.col("source").cast("string"), size.alias("size"))
    ).compact


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = with_surrogate_ids(
        sizes.select("source").distinct(), ["source"], "place", start=0
    )
    return sources.select(
        "source",
        F.get(F.lit([*map(float, weights)]), F.col("place") % len(weights)).alias(
            "weight"
        ),
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Mix ``sizes`` (``doc_id``, ``source``, ``size``) according to ``weights`` (one ``weight`` per ``source``).

    The budget is ``share`` times the total size. Documents are never split and appear at most
    ``max_epochs`` times. The mix ends with the last document that starts within the budget. The result
    is deterministic for a given input and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and documents whose size is null
    or 0 are never selected. Duplicate rows count as separate documents. Empty input returns an empty mix.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")
    typed = sizes.select("doc_id", F.col("source").cast("string"), size)
    docs = measure(typed.withColumn("row", F.monotonically_increasing_id())).compact
    budget = share * (docs.agg(F.sum("size")).first()[0] or 0)
    docs = null_safe_lookup_join(
        docs, compute_source_targets(docs, weights, budget, max_epochs), ["source"]
    )

    sort_cols = ["finish_time", "source"]
    interleaved = with_preceding_sum(
        _with_finish_times(docs, max_epochs, seed), sort_cols, F.col("size"), "start"
    )
    schedule = interleaved.filter(F.col("start") < budget)

    last_entry = F.max_by(F.struct("epoch", "doc_id", "size", "row"), "start").alias(
        "cut"
    )
    cutoffs = measure(schedule.groupBy("source").agg(last_entry)).compact
    copies = (
        F.when(F.col("size") > 0, _repeat_count(seed, "size", "row"))
        .otherwise(0)
        .cast("long")
    )
    with_copies = null_safe_lookup_join(docs, cutoffs, ["source"], "left").withColumn(
        "copies", copies
    )
    return MixResult(
        schedule.select("doc_id", "source", "size", "epoch", "finish_time", "start"),
        with_copies.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        ),
        cutoffs,
        seed,
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, its weighted share of the budget.

    Targets are capped at ``max_epochs`` times the source's size. The excess is redistributed to the other
    sources by weight until none exceeds its cap.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = null_safe_lookup_join(
        totals, weights.select("source", "weight"), ["source"], "left"
    )
    sources = measure(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    ).compact
    cap = F.col("source_size") * max_epochs

    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * scale).alias("target"),
            )
        scale = next_scale


def _with_finish_times(docs: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Compute virtual finish times for the epochs each source's target requires, with a new random order per epoch."""
    n_epochs = F.least(
        F.ceil(F.try_divide("target", "source_size")), F.lit(max_epochs)
    ).cast("int")
    epoch = F.explode(F.sequence(F.lit(0), n_epochs - 1)).alias("epoch")
    queued = docs.filter("size > 0 AND target > 0").select(
        "row", "doc_id", "source", "size", "target", epoch
    )
    shuffled = queued.withColumn("draw", _shuffle_key(seed, "epoch", "doc_id"))
    sort_cols = ["epoch", "draw", "doc_id", "size", "row"]
    with_offsets = with_preceding_sum(
        shuffled, sort_cols, F.col("size"), "before", within=["source"]
    )
    return with_offsets.selectExpr(
        "row",
        "doc_id",
        "source",
        "size",
        "epoch",
        "(before + size) / target AS finish_time",
    )


def _repeat_count(seed: int, *tiebreak_cols: str) -> Column:
    """Count a row's occurrences: one per epoch before the cutoff epoch, plus one if it sorts at or before ``cut``."""

    def build_sort_key(prefix: str) -> Column:
        shuffle_key = _shuffle_key(seed, "cut.epoch", f"{prefix}doc_id").alias("draw")
        return F.struct(
            shuffle_key, *(f"{prefix}{name}" for name in ("doc_id", *tiebreak_cols))
        )

    return F.coalesce(
        F.col("cut.epoch") + (build_sort_key("") <= build_sort_key("cut.")).cast("int"),
        F.lit(0),
    )


def _shuffle_key(seed: int, epoch_col: str, doc_id_col: str) -> Column:
    return F.xxhash64(F.lit(seed), epoch_col, doc_id_col)
