"""Unique document keys, with surrogate keys for rows whose ID is duplicated or null."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.documents import (
    or_empty,
    split_by_id_uniqueness,
    select_texts,
    without,
)
from spendloom.operators.joins import lookup_join
from spendloom.runtime import scratch_table


@dataclass(frozen=True)
class KeyedDocs:
    """Input documents and their distinct ``texts``, in which ``doc_id`` holds the document key.

    Rows in ``named`` have a unique ID, which is their key. Rows in ``others`` use a 64-bit hash of ID and
    text. This way duplicate rows enter the join once, and texts that share an ID are not shuffled together.
    """

    named: DataFrame
    others: DataFrame | None
    texts: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> KeyedDocs:
        """Assign keys to ``docs``. Only texts with a duplicate or null ID are shuffled."""
        unique_id_docs, ambiguous_id_docs = split_by_id_uniqueness(docs)
        texts = select_texts(unique_id_docs)
        if ambiguous_id_docs is not None:
            texts = texts.union(
                scratch_table(
                    ambiguous_id_docs.select(_hashed_key(), or_empty("text")).distinct()
                )
            )
        return cls(unique_id_docs, ambiguous_id_docs, texts)

    @property
    def ids(self) -> DataFrame:
        """The ``key`` and ``doc_id`` of every input row."""
        doc_id = F.col("doc_id").cast("long")
        unique_ids = self.named.select(doc_id.alias("key"), doc_id)
        return (
            unique_ids
            if self.others is None
            else unique_ids.union(self.others.select(_hashed_key(), doc_id))
        )

    def per_row(self, results: DataFrame) -> DataFrame:
        """Expand per-key ``results`` to one row per input row, replacing ``key`` with the original ``doc_id``."""
        if self.others is None:
            return results.withColumnRenamed("key", "doc_id")
        return lookup_join(self.ids, results, ["key"]).drop("key")

    def without(self, excluded: DataFrame) -> DataFrame:
        """Return the input rows whose ``key`` is not in ``excluded``, with all their columns."""
        excluded_keys = excluded.select(F.col("key").alias("doc_id"))
        remaining_docs = without(self.named, excluded_keys)
        if self.others is None:
            return remaining_docs
        hashed_rows = self.others.select(
            _hashed_key().alias("doc_id"), F.struct("*").alias("row")
        )
        return remaining_docs.union(without(hashed_rows, excluded_keys).select("row.*"))


def _hashed_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), or_empty("text")).alias("key")
