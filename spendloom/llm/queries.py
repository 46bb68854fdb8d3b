"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Each job returns a compact report, with
digests in place of long outputs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.errors import MissingInputError
from spendloom.llm.chat import ChatTemplate, format_chats
from spendloom.llm.exact_dedup import find_exact_duplicates
from spendloom.llm.jaccard import Similarity, similar_groups
from spendloom.llm.language_id import fit_language_model, identify_languages
from spendloom.llm.licenses import bundled_rules, scan_licenses
from spendloom.llm.mixing import (
    MixResult,
    assign_cyclic_weights,
    mix_sources,
    count_document_words,
)
from spendloom.llm.neighbours import build_index, search
from spendloom.llm.packing import pack_pieces
from spendloom.llm.quality import fit_quality_model, score_quality
from spendloom.llm.tokens import tokenize_and_split
from spendloom.llm.warc import read_warc, write_warc
from spendloom.runtime import scratch_folder
from spendloom.sources.parquet import read_table

BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")
QUERY_EVERY, N_NEIGHBOURS = 50, 5
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, a deterministic third of the ids excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text selected by the loss mask.

    Only multi-part conversations need an extra shuffle to reassemble their parts.
    """
    template = ChatTemplate()
    lines = F.transform(
        template.parse(F.col("text")),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    parsed_part = F.struct(
        "part",
        F.array_join("lines", "").alias("turns"),
        template.trained_text(F.col("segments")).alias("trained"),
    )
    parts = format_chats(turns, template).withColumn("lines", lines)
    group_cols = ["conv_id", "well_ordered", "complete"]
    sizes = {"n_turns": F.size("lines"), "formatted_chars": F.length("text")}
    multipart_groups = parts.filter("n_parts > 1").groupBy(*group_cols)
    merged = multipart_groups.agg(
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        *(F.sum(size).alias(n) for n, size in sizes.items()),
    )
    totals = merged.union(
        parts.filter("n_parts = 1").select(
            *group_cols, F.array(parsed_part), *sizes.values()
        )
    )
    return totals.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(F.array_join("parts.trained", "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join("parts.trained", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "well_ordered",
        "complete",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict the language of every document."""
    return predict_languages(read_table(spark, data_dir, "documents"))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Run the :func:`language_id` job on the given documents."""
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "bits_per_byte"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its licenses. The three base phrases are reported even when suppressed."""
    rules = bundled_rules()
    base_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(rules)
        if rule.pattern in BASE_LICENSE_PHRASES
    ]
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents", spread=True), rules
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.withColumn(
        "base", F.filter("detections", lambda match: match["rule"].isin(base_rule_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "labels")).alias("labels"),
        "score",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and read back the record metadata."""
    archive_path = out_dir or scratch_folder(spark)
    write_warc(read_table(spark, data_dir, "pages"), archive_path)
    return read_warc(spark, archive_path).drop("url", "payload", "file")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    return similar_groups(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, percent=90),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and score the quality of every document."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    model = fit_quality_model(read_table(spark, data_dir, "documents"), labels)
    scored = score_quality(read_table(spark, data_dir, "documents", spread=True), model)
    return scored.select(
        "doc_id",
        is_held_out(),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours by cosine similarity for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors, N_NEIGHBOURS),
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0),
        N_NEIGHBOURS,
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack the chunks into sequences of at most 2,048 tokens."""
    return build_packing_plan(
        read_table(spark, data_dir, "documents", spread=True), tokenizer_file
    )


def build_packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Run the :func:`best_fit_packing` job on the given documents.

    The default tokenizer is loaded from the local directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {TOKENIZER_NAME}."
            )
        tokenizer_file = (
            f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_NAME).resolve()}"
        )
    chunks = tokenize_and_split(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents", spread=True))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with source weights 1, 2, 3."""
    return build_weighted_mix(read_table(spark, data_dir, "documents")).documents


def build_weighted_mix(docs: DataFrame) -> MixResult:
    """Build the mix used by :func:`source_mix` from the given documents."""
    word_counts = count_document_words(docs)
    return mix_sources(
        word_counts,
        assign_cyclic_weights(word_counts, SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
    )
