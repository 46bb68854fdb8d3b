"""Exact deduplication with content-defined chunking, using only DataFrame operations.

Each text is split at content-defined boundaries. Each distinct chunk gets an ID, and the ordered list
of chunk IDs is the text's recipe. Two texts are equal if and only if their recipes are, so documents
are grouped by recipe (about 1% of the text size) without shuffling the full texts.

Hash collisions are resolved explicitly. A chunk ID is a fingerprint plus a variant number, which is
assigned by comparing chunks with the same fingerprint byte for byte.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import with_column_once
from spendloom.llm.documents import (
    WHITESPACE,
    or_empty,
    split_by_id_uniqueness,
    select_texts,
    without,
)
from spendloom.operators.joins import lookup_join, prefilter_by_keys
from spendloom.runtime import checkpoint, measure


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk boundary and fingerprint width settings for content-defined chunking.

    A chunk ends with the first anchor after ``min_bytes``, or at ``max_bytes`` if there is none. An anchor
    is a run of ``anchor_bytes`` bytes, each belonging to a fixed random half of all byte values, so an
    anchor occurs about once every ``2 ** anchor_bytes`` positions regardless of the writing system.
    """

    min_bytes: int = 512
    max_bytes: int = 4096
    anchor_bytes: int = 8
    fingerprint_bits: int = 64

    def __post_init__(self) -> None:
        if self.anchor_bytes < 1 or self.max_bytes < self.min_bytes + self.anchor_bytes:
            raise ValueError(
                "max_bytes must leave room for min_bytes and an anchor of at least one byte."
            )

    def chunks(self, text: Column) -> Column:
        """Split a text into an ordered array of chunks, decoded as one character per byte."""
        anchor = "".join(
            _random_byte_class(offset) for offset in range(self.anchor_bytes)
        )
        max_gap = self.max_bytes - self.min_bytes - self.anchor_bytes
        pattern = f"(?s).{{{self.min_bytes}}}.{{0,{max_gap}}}?{anchor}|.{{1,{self.max_bytes}}}"
        return F.regexp_extract_all(
            F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(pattern), 0
        )

    def fingerprint(self, chunk: Column) -> Column:
        """Hash a chunk to ``fingerprint_bits`` bits. Different chunks may occasionally collide."""
        return F.shiftright(F.xxhash64(chunk), 64 - self.fingerprint_bits)


def find_exact_duplicates(
    docs: DataFrame,
    ignore_chars: str = WHITESPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose texts are identical after removing ``ignore_chars``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    of the normalised text. Each group keeps the longest original text, breaking ties by smallest ``doc_id``.

    Null texts, empty texts and texts with only ignored characters form one group. Duplicate rows each count
    towards ``group_size`` and get the same result. A null ``doc_id`` sorts last when breaking ties.
    Empty input returns an empty result.
    """
    recipes = build_chunk_recipes(docs, ignore_chars, chunking)
    best = F.min(F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id"))
    groups = recipes.groupBy("recipe").agg(
        best["doc_id"].alias("best_id"), F.count("*").alias("n_rows")
    )
    matched = lookup_join(recipes, groups.filter("n_rows > 1"), ["recipe"], "left")
    keep_id = F.when(F.isnull("n_rows"), F.col("doc_id")).otherwise(F.col("best_id"))
    return matched.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n_rows", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    ignore_chars: str = WHITESPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return the one row per group that :func:`find_exact_duplicates` keeps, with all input columns.

    Rows with a duplicate or null ``doc_id`` are distinguished by text, so an ID conflict never drops a text.
    """
    dedup_results = find_exact_duplicates(docs, ignore_chars, chunking)
    unique_id_docs, ambiguous_id_docs = split_by_id_uniqueness(docs)
    deduplicated = without(unique_id_docs, dedup_results.filter("NOT kept"))
    if ambiguous_id_docs is None:
        return deduplicated
    digest = F.sha2(_normalise_text(or_empty("text"), ignore_chars), 256).alias(
        "text_sha256"
    )
    rows = ambiguous_id_docs.select(
        F.col("doc_id").cast("long"), digest, F.struct("*").alias("row")
    )
    longest_row = F.max_by(
        "row", F.struct(F.length(or_empty("row.text")), F.to_json("row"))
    ).alias("row")
    keys_to_keep = dedup_results.filter("kept").select(_row_key()).distinct()
    return deduplicated.union(
        rows.groupBy(_row_key())
        .agg(longest_row)
        .join(keys_to_keep, "row_key", "left_semi")
        .select("row.*")
    )


def build_chunk_recipes(
    docs: DataFrame,
    ignore_chars: str = WHITESPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_chars``, ``text_sha256`` and ``recipe`` (ordered, verified chunk IDs) for each row."""
    chunked = with_column_once(
        select_texts(docs), "normalised", _normalise_text(F.col("text"), ignore_chars)
    ).select(
        "doc_id",
        F.length("text").alias("n_chars"),
        F.sha2("normalised", 256).alias("text_sha256"),
        chunking.chunks(F.col("normalised")).alias("chunks"),
    )
    fingerprinted = checkpoint(
        chunked.withColumn(
            "fingerprints", F.transform("chunks", chunking.fingerprint)
        ).drop("chunks")
    )
    chunks = chunked.select(
        _row_key(), F.posexplode_outer("chunks").alias("place", "chunk")
    )
    chunks = chunks.withColumn("fingerprint", chunking.fingerprint(F.col("chunk")))

    def build_chunk_id(fingerprint: Column, position: Column) -> Column:
        variant = F.coalesce(F.try_element_at("variants", position), F.lit(0))
        return F.struct(fingerprint.alias("fingerprint"), variant.alias("variant"))

    verified = _resolve_fingerprint_collisions(fingerprinted, chunks)
    return verified.select(
        "doc_id",
        "n_chars",
        "text_sha256",
        F.transform("fingerprints", build_chunk_id).alias("recipe"),
    )


def _resolve_fingerprint_collisions(
    fingerprinted: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Add ``variants``, a map from chunk position to variant number for chunks with colliding fingerprints.

    Fingerprints that occur only once need no check, and identical chunks are deduplicated before the shuffle.
    """
    fingerprint_counts = (
        fingerprinted.select(F.explode("fingerprints").alias("fingerprint"))
        .groupBy("fingerprint")
        .count()
    )
    repeated_fingerprints = measure(
        fingerprint_counts.filter("count > 1").select("fingerprint")
    )
    distinct_chunks = (
        prefilter_by_keys(chunks, repeated_fingerprints, ["fingerprint"])
        .select("fingerprint", "chunk")
        .distinct()
    )
    variant_counts = distinct_chunks.groupBy("fingerprint").agg(
        F.count("chunk").alias("n_contents")
    )
    collisions = measure(variant_counts.filter("n_contents > 1").select("fingerprint"))
    if collisions.n_rows == 0:
        return fingerprinted.withColumn("variants", F.lit(None).cast("map<int, int>"))

    colliding_chunks = checkpoint(
        lookup_join(
            chunks.dropna(subset="chunk"), collisions, ["fingerprint"], "left_semi"
        )
    )
    variant_number = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy("chunk")
    )
    chunk_variants = (
        colliding_chunks.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    chunks_by_row = lookup_join(
        colliding_chunks, chunk_variants, ["fingerprint", "chunk"]
    ).groupBy("row_key")
    variants = chunks_by_row.agg(
        F.map_from_entries(F.collect_set(F.struct("place", "variant"))).alias(
            "variants"
        )
    )
    return fingerprinted.select("*", _row_key()).join(variants, "row_key", "left")


def _normalise_text(text: Column, ignore_chars: str) -> Column:
    for character in ignore_chars:
        text = F.replace(text, F.lit(character))
    return text


def _row_key() -> Column:
    return F.struct("doc_id", "text_sha256").alias("row_key")


def _random_byte_class(seed: int) -> str:
    shuffled = sorted(
        range(256), key=lambda byte: hashlib.sha256(bytes([seed, byte])).digest()
    )
    return "[" + "".join(f"\\x{byte:02x}" for byte in sorted(shuffled[:128])) + "]"
