"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return rows of ``docs`` unchanged. Intermediate results are written as Parquet to the cluster's shared
directory, so losing an executor never requires recomputing more than one stage.

Every stage reads the full text, passes extra columns through regardless of name, and returns empty output
for empty input. No row is dropped because of another row's text under the same ``doc_id``, including null IDs.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from spendloom.llm.documents import has_words
from spendloom.llm.exact_dedup import drop_exact_duplicates
from spendloom.llm.jaccard import Similarity, drop_similar
from spendloom.llm.language_id import drop_unidentified, fit_language_model
from spendloom.llm.queries import is_held_out, build_packing_plan, build_weighted_mix
from spendloom.runtime import build_session, scratch_folder
from spendloom.sources.parquet import read_table

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=5, percent=80)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters (including null text) or match none of the model's languages.

    Rows with a null ``lang`` are excluded from training only. If no document is labeled, only those with
    no letters are dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs.filter(~is_held_out())))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest and breaking ties by lowest ID.

    Null text is treated as empty, and one copy of each duplicate row is kept.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of near-duplicates (80% Jaccard similarity on five-word shingles).

    Documents with no words, including null text, are always kept. Duplicate rows are kept or dropped together.
    """
    return drop_similar(docs, NEAR_DUPLICATE_SIMILARITY)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source weights, returning each zero to three times.

    Null counts as a source, and documents with no words are never sampled. Every copy of a duplicate row is
    returned as many times as the most-sampled copy.
    """
    return build_weighted_mix(docs).take(docs.filter(has_words()))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence and offset to each chunk of each row.

    Duplicate documents are packed once per occurrence. Null or empty text contributes only its end marker.
    """
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    scratch_dir = scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    data_dir, out_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(out_dir)
