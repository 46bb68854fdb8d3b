"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

``ordering`` counts shingle frequencies and picks the size boundary between small and large sets.
``candidates`` enumerates pairs of rare shingles for small sets and scans posting lists for large ones.
``verification`` checks the candidates' exact similarity in ``tiles`` of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.jaccard.candidates import (
    find_candidate_groups,
    build_shared_postings,
)
from spendloom.llm.jaccard.counting import count_links
from spendloom.llm.jaccard.keys import KeyedDocs
from spendloom.llm.jaccard.ordering import count_shingles
from spendloom.llm.jaccard.settings import Similarity, Tuning
from spendloom.llm.jaccard.verification import find_spanning_edges
from spendloom.operators.components import find_component_roots
from spendloom.operators.joins import lookup_join
from spendloom.runtime import checkpoint, measure

__all__ = ["Similarity", "Tuning", "count_links", "drop_similar", "similar_groups"]


def similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), tuning: Tuning = Tuning()
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of the graph defined by ``similarity``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    in its group. There are no false negatives and no cap on candidates; a pair is skipped only if it cannot
    reach the threshold or is already known to be connected. Shingles are compared by their 64-bit hashes.

    A text that is null or has no words has no shingles and matches nothing. A text shorter than one shingle
    is treated as a single shingle. Duplicate rows get the same result, and different texts with the same
    ``doc_id`` are separate documents. A null ``doc_id`` is included, but becomes the ``component_id`` only
    if the group has no other ID. Empty input returns an empty result.
    """
    keyed = KeyedDocs.of(docs.select("doc_id", "text"))
    return keyed.per_row(
        _find_duplicate_groups(keyed, similarity, tuning).drop("first_key")
    )


def drop_similar(
    docs: DataFrame, similarity: Similarity = Similarity(), tuning: Tuning = Tuning()
) -> DataFrame:
    """Drop near-duplicates, keeping one document with the smallest ``doc_id`` per :func:`similar_groups` group.

    All input columns are preserved. Duplicate rows count as one document and are kept or dropped together.
    """
    keyed = KeyedDocs.of(docs)
    return keyed.without(
        _find_duplicate_groups(keyed, similarity, tuning).filter("key != first_key")
    )


def _find_duplicate_groups(
    keyed: KeyedDocs, similarity: Similarity, tuning: Tuning
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``first_key`` (the key of a document with that ID) per ``key``."""
    texts = keyed.texts
    order = count_shingles(texts, similarity, tuning)
    postings = measure(build_shared_postings(texts, order, similarity, tuning)).compact
    edges = find_spanning_edges(
        texts, find_candidate_groups(postings), similarity, tuning
    )

    sizes = (
        postings.filter("is_first")
        .groupBy("doc_id")
        .agg(F.max("size").cast("long").alias("size"))
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "doc_id")
    groups = (
        texts.select("doc_id")
        .join(sizes, "doc_id", "left")
        .join(roots, "doc_id", "left")
        .selectExpr(
            "doc_id AS key",
            "coalesce(size, 0) AS n_shingles",
            "coalesce(root, doc_id) AS root",
        )
    )
    if keyed.others is None:
        return groups.selectExpr(
            "key", "n_shingles", "root AS component_id", "root AS first_key"
        )

    # Hashed keys don't preserve doc_id order, so each group's smallest doc_id must be computed separately.
    members = checkpoint(groups.join(keyed.ids.distinct(), "key"))
    representatives = members.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first")
    )
    labelled = lookup_join(members, representatives, ["root"])
    return labelled.selectExpr(
        "key", "n_shingles", "first.doc_id AS component_id", "first.key AS first_key"
    )
