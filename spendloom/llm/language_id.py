"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text and a suffix automaton built from it. A document is parsed greedily, left to
right, into the longest phrases that occur in the reference. Each phrase costs the bits needed to encode a pointer
into the reference, which makes references of different lengths comparable. The lowest-cost language is predicted.

Only the references are broadcast. Documents are scored within their partitions, without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.llm.documents import or_empty, select_texts
from spendloom.llm.tasks import Batches, split_batches, map_struct
from spendloom.llm.words import utf8_values
from spendloom.runtime import measure

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Texts are split into windows of this many bytes for vectorised parsing. Phrases never cross a window boundary.
WINDOW_BYTES = 512

_LINE_CHARS = 256
_PADDING = b"\0"
_PHRASE_LENGTH_BITS = 8
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class SuffixAutomaton:
    """Matches substrings of a reference text, restarting when the next byte cannot extend the match."""

    def __init__(self, reference: bytes) -> None:
        alphabet = sorted(set(reference))
        padding = len(alphabet)
        unseen = len(alphabet) + 1
        width = len(alphabet) + 2
        self._column = np.full(256, unseen, np.uint8)
        self._column[[*alphabet, *_PADDING]] = range(padding + 1)

        transitions = _build_suffix_transitions(
            self._column[np.frombuffer(reference, np.uint8)].tolist(), width
        )
        starts_phrase = transitions == 0
        starts_phrase[0] = True
        starts_phrase[:, padding] = False
        np.copyto(transitions, transitions[0].copy(), where=starts_phrase)
        # Each entry packs the next state's row offset with a start-of-phrase flag in the lowest bit.
        transitions *= 2 * width
        transitions += starts_phrase
        self._table = transitions.ravel()
        self.bits_per_phrase = math.log2(len(reference)) + _PHRASE_LENGTH_BITS

    def count_phrases(self, windows: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of bytes. An unseen byte counts as one phrase."""
        state = np.zeros(windows.shape[1], np.int32)
        phrase_counts = np.zeros_like(state)
        for current_bytes in windows:
            entry = self._table.take(state + self._column.take(current_bytes))
            phrase_counts += entry & 1
            state = entry >> 1
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """One normalised reference text per language."""

    references: Mapping[str, bytes]

    @cached_property
    def _automata(self) -> dict[str, SuffixAutomaton]:
        return {
            language: SuffixAutomaton(text)
            for language, text in sorted(self.references.items())
        }

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, confidence score and cost in bits per byte for each text."""
        normalised = normalise(texts)
        n_windows = np.array(
            [math.ceil(len(text) / WINDOW_BYTES) for text in normalised]
        )
        padded = b"".join(
            text.ljust(n * WINDOW_BYTES, _PADDING)
            for text, n in zip(normalised, n_windows)
        )
        windows = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES).T
        )

        automata = self._automata.values()
        phrase_counts = np.column_stack(
            [automaton.count_phrases(windows) for automaton in automata]
        )
        phrase_bits = np.array([automaton.bits_per_phrase for automaton in automata])
        bits = (
            np.add.reduceat(phrase_counts, np.cumsum(n_windows) - n_windows)
            * phrase_bits
        )
        min_bits = bits.min(axis=1)
        # Each extra phrase relative to the best language divides a language's odds by e.
        odds = np.exp((min_bits[:, None] - bits) / phrase_bits.mean())
        languages = np.array([*self._automata], object)[bits.argmin(axis=1)]
        return (
            languages,
            1 / odds.sum(axis=1),
            min_bits / [len(text) for text in normalised],
        )


def fit_language_model(
    labelled_docs: DataFrame,
    docs_per_language: int = 500,
    reference_chars: int = 65_536,
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a model on a hash-based sample of ``labelled_docs`` (``doc_id``, ``text``, ``lang``).

    About ``docs_per_language`` documents per language are split into lines, which are deduplicated and
    concatenated into a reference of at most ``reference_chars`` characters. Lines shared by several languages
    are treated as boilerplate and used last. Each automaton needs about 15 MB per Python worker at the default
    size, so exceeding ``max_languages`` labels raises an error. Rows with a null label or no letters are ignored.
    """

    def sample_by_language(
        df: DataFrame, key: str, size: Column, target_size: int
    ) -> DataFrame:
        """Sample rows totalling about ``target_size`` per language, filtering within each partition."""
        totals = df.groupBy("lang").agg(F.sum(size)).limit(max_languages + 1).collect()
        if len(totals) > max_languages:
            raise ValueError(
                f"There are more language labels than max_languages={max_languages}."
            )
        rates = F.create_map(
            *(
                F.lit(value)
                for language, total in totals
                for value in (language, target_size / total)
            )
        )
        hashed = df.withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
        )
        return hashed.filter(
            F.col("draw") < rates.cast("map<string, double>")[F.col("lang")]
        )

    docs = labelled_docs.select(
        "doc_id", F.col("lang").cast("string"), or_empty("text")
    ).dropna(subset="lang")
    line = F.explode_outer(
        F.regexp_extract_all("text", F.lit(f".{{1,{_LINE_CHARS}}}"), 0)
    ).alias("line")
    lines = (
        sample_by_language(docs, "doc_id", F.lit(1), docs_per_language)
        .select("lang", line)
        .filter(F.col("line").rlike(LETTER))
    )
    distinct_lines = lines.groupBy("line").agg(F.collect_set("lang").alias("langs"))
    sample = measure(
        distinct_lines.selectExpr(
            "line", "size(langs) AS n_langs", "explode(langs) AS lang"
        )
    ).compact

    lines_by_language = defaultdict(list)
    candidates = sample_by_language(
        sample, "line", F.length("line"), 2 * reference_chars
    ).select("n_langs", "draw", "line", "lang")
    for *_, text, language in sorted(candidates.collect()):
        lines_by_language[language].append(text)
    references = [
        " ".join(texts)[:reference_chars] for texts in lines_by_language.values()
    ]
    return LanguageModel(
        dict(zip(lines_by_language, normalise(pa.array(references, pa.string()))))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte``. Texts are never truncated. ``score`` is
    the predicted language's share of the odds, from 0 to 1, and ties go to the first label in code point order.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
    Duplicate rows are preserved, and empty input returns an empty result.
    """
    texts = select_texts(docs)
    if not model.references:
        defaults = {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "bits_per_byte": F.lit(None).cast("double"),
        }
        return texts.select("doc_id").withColumns(defaults)
    return texts.withColumn(
        "language", _predict_language(docs.sparkSession, model)
    ).select("doc_id", "language.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    low_score_max_bits: float = 8.0,
    max_bits: float = 16.0,
) -> DataFrame:
    """Drop rows of ``docs`` whose ``text`` matches none of the model's languages, preserving all columns.

    A text is dropped if it has no letters or costs more than ``max_bits`` per byte. Only an unseen script costs
    that much, and only if every reference has at least a few hundred bytes. A low score alone is not enough,
    because short or bilingual texts fit several languages well. Texts below ``min_score`` are dropped only if
    the best language also costs over ``low_score_max_bits`` per byte (by default, more than uncompressed text).

    Rows are filtered on their own text, regardless of id, in a single pass without a join. If the model is
    empty, only texts without letters are dropped.
    """
    if not model.references:
        return docs.filter(or_empty("text").rlike(LETTER))
    prediction = _predict_language(docs.sparkSession, model)
    bits_threshold = F.when(
        prediction["score"] < min_score, low_score_max_bits
    ).otherwise(max_bits)
    return docs.filter(prediction["bits_per_byte"] <= bits_threshold)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for the ``text`` column."""
    broadcast_model = spark.sparkContext.broadcast(LanguageModel(model.references))

    def predict(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text", 1 << 21):
            languages, scores, bits = broadcast_model.value.predict(batch["text"])
            no_letters = ~batch["has_letter"].to_numpy(zero_copy_only=False)
            languages[no_letters], scores[no_letters] = UNDETERMINED, 0.0
            yield languages, scores, pa.array(bits, mask=no_letters)

    inputs = F.struct(
        or_empty("text"), or_empty("text").rlike(LETTER).alias("has_letter")
    )
    return map_struct(
        spark, inputs, predict, "lang_pred string, score double, bits_per_byte double"
    )


def normalise(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, split on ASCII non-letters and surround each word with single spaces."""
    lowered = utf8_values(pc.utf8_lower(texts))
    return [
        b" %b " % b" ".join(text.translate(_LETTERS_ONLY_TABLE).split())
        for text in lowered
    ]


def _build_suffix_transitions(symbols: list[int], n_symbols: int) -> np.ndarray:
    """Build the state-by-symbol transition table online (Blumer et al., 1985). 0 means no transition."""
    table = np.zeros((2 * len(symbols) + 1, n_symbols), np.int32)
    transitions = memoryview(table)
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0

    def add_state(length: int, suffix_link: int) -> int:
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(suffix_links) - 1

    for symbol in symbols:
        state = last_state
        last_state = add_state(max_lengths[last_state] + 1, 0)
        while state >= 0 and not transitions[state, symbol]:
            transitions[state, symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state, symbol]
        if max_lengths[next_state] == max_lengths[state] + 1:
            suffix_links[last_state] = next_state
            continue
        clone = add_state(max_lengths[state] + 1, suffix_links[next_state])
        table[clone] = table[next_state]
        while state >= 0 and transitions[state, symbol] == next_state:
            transitions[state, symbol] = clone
            state = suffix_links[state]
        suffix_links[next_state] = suffix_links[last_state] = clone
    return table[: len(suffix_links)]
