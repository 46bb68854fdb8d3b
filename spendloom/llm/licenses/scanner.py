"""Match signature rules against texts and resolve overlapping detections."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.documents import select_texts
from spendloom.llm.licenses.signatures import Rule, bundled_rules
from spendloom.llm.tasks import Batches, map_columns, split_batches
from spendloom.llm.words import Words, utf8_values

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_DETECTION_SCHEMA = "rule int, label string, priority int, word long, n_words int, start long, end long, counts boolean"


class Detection(NamedTuple):
    """A match of rule index ``rule`` starting at word index ``word``. ``start`` and ``end`` are code point offsets."""

    rule: int
    label: str
    priority: int
    word: int
    n_words: int
    start: int
    end: int
    counts: bool = True

    def suppresses(self, other: Detection) -> bool:
        """Return whether this detection has higher priority than an overlapping one, or contains one of equal priority."""
        contains = self.start <= other.start and other.end <= self.end
        return self.priority > other.priority or (
            self.priority == other.priority and contains
        )


class Scanner:
    """An ordered list of rules, compiled and indexed by keyword."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated: dict[bytes, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[Detection]]:
        """Return the word count of a UTF-8 text and all its detections, ordered by position."""
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        rule_ids = {
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._gated[keyword]
        }
        return len(words), (
            _resolve_overlaps([*self._detect(rule_ids, text, normalised, words)])
            if rule_ids
            else []
        )

    def _detect(
        self, rule_ids: set[int], text: bytes, normalised: bytes, words: list[bytes]
    ) -> Iterator[Detection]:
        joined = b" ".join([b"", *words, b""])
        matches = [
            (rule_id, *match.span())
            for rule_id in rule_ids
            for match in self._patterns[rule_id].finditer(joined)
        ]
        if not matches:
            return
        word_spans = Words.of([normalised])
        space_offsets = np.append(0, np.cumsum(word_spans.lengths + 1))
        code_point_offsets = np.append(
            [0, 0], np.cumsum(np.frombuffer(text, np.uint8) >> 6 != 2)
        )
        starts = code_point_offsets[word_spans.starts]
        ends = code_point_offsets[word_spans.starts + word_spans.lengths]
        for rule_id, *span in matches:
            first, stop = np.searchsorted(space_offsets, span).tolist()
            rule = self._rules[rule_id]
            yield Detection(
                rule_id,
                rule.label,
                rule.priority,
                first,
                stop - first,
                starts[first],
                ends[stop - 1],
            )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Scan the full texts of ``docs`` (``doc_id``, ``text``) for licenses, using the bundled rules by default.

    Returns one row per input row: ``doc_id``, ``n_words``, all ``detections`` (see :class:`Detection`;
    ``counts`` is false if suppressed), the sorted distinct ``labels`` of unsuppressed detections, and
    ``score``, the highest priority divided by 100. Ties between detections go to the earlier rule.

    A null or empty text has no words, no detections and score 0. Duplicate rows are preserved, and empty
    input returns an empty result.
    """
    scanner = Scanner(bundled_rules() if rules is None else rules)

    def scan(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            yield batch["doc_id"], *zip(*map(scanner.scan, utf8_values(batch["text"])))

    scanned = map_columns(
        select_texts(docs),
        scan,
        f"doc_id long, n_words long, detections array<struct<{_DETECTION_SCHEMA}>>",
    )
    unsuppressed = F.filter("detections", lambda detection: detection["counts"])
    score = F.coalesce(F.array_max("detections.priority"), F.lit(0)) / 100
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": score,
        }
    )


def _resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Flag suppressed detections, highest priority first, comparing each only with accepted ones it overlaps."""
    accepted_by_word: dict[int, list[Detection]] = defaultdict(list)
    resolved = []
    for detection in sorted(
        detections, key=lambda d: (-d.priority, -d.n_words, d.rule)
    ):
        positions = range(detection.word, detection.word + detection.n_words)
        if any(
            accepted.suppresses(detection)
            for position in positions
            for accepted in accepted_by_word[position]
        ):
            resolved.append(detection._replace(counts=False))
            continue
        resolved.append(detection)
        for position in positions:
            accepted_by_word[position].append(detection)
    return sorted(resolved, key=lambda d: (d.word, d.rule))
