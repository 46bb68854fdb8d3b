"""Tests for license detection. All notices are synthetic."""

import re

import pytest

from spendloom.llm.licenses import Scanner, bundled_rules, parse_rules, scan_licenses
from tests.llm.support import documents
from tests.support.tables import assert_rows, physical_plan

NOTICES = {
    "Released under the MIT License.": {"mit"},
    "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "SPDX-License-Identifier: CC-BY-NC-SA-4.0": {"cc-by-nc-sa"},
    "Licensed under the Apache License,\n * Version 2.0": {"apache-2.0"},
    "the GNU Lesser General Public License": {"lgpl"},
    "GNU Lesser General Public License, version 2.1": {"lgpl-2.1"},
    "GNU Affero General Public License v3": {"agpl-3.0"},
    "GNU General Public License as published by the Free Software Foundation; either version 2": {
        "gpl-2.0"
    },
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": {"cc-by-nc-nd"},
    "Creative Commons Attribution-ShareAlike 4.0": {"cc-by-sa"},
    "Use the MIT license or GPLv3.": {"mit", "gpl-3.0"},
    "© 2031 Nobody. Tous droits réservés.": {"copyright", "all-rights-reserved"},
    "Submit license forms mit dem Antrag; an Apache helicopter; the general public.": set(),
}
RULES = bundled_rules()


@pytest.mark.parametrize(("text", "labels"), NOTICES.items())
def test_most_specific_rule_takes_precedence(text, labels):
    assert {
        detection.label
        for detection in Scanner(RULES).scan(text.encode())[1]
        if detection.counts
    } == labels


def test_keyword_prefilter_has_no_false_negatives():
    text = " ".join(NOTICES)
    normalized = " ".join(
        ["", *re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()), ""]
    )
    expected = [
        n
        for n, rule in enumerate(RULES)
        for _ in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    assert (
        sorted(detection.rule for detection in Scanner(RULES).scan(text.encode())[1])
        == expected
    )
    assert len(RULES) > 200
    assert all(
        any(keyword in rule.pattern for keyword in rule.keywords) for rule in RULES
    )


def test_resolves_overlaps_by_priority_then_containment_then_rule_order():
    def detect_labels(rules, text):
        return [
            detection.label
            for detection in Scanner(parse_rules(rules)).scan(text)[1]
            if detection.counts
        ]

    assert detect_labels("weak name a a b c\nstrong tag c c d", b"a b c d") == [
        "strong"
    ]
    assert detect_labels("inner name b b\nouter name a a b c", b"a b c b") == [
        "outer",
        "inner",
    ]
    assert detect_labels("left name a a b\nright name c b c", b"a b c") == [
        "left",
        "right",
    ]
    assert detect_labels("first name a a\nsecond name a a", b"a") == ["first"]


def test_detection_offsets_refer_to_original_text():
    text = "😀 señor -- MIT\t(License)"
    n_words, (detection,) = Scanner(RULES).scan(text.encode())
    assert (
        n_words,
        detection.word,
        detection.n_words,
        text[detection.start : detection.end],
    ) == (4, 2, 2, "MIT\t(License")


def test_scans_edge_case_rows_in_full_without_shuffle(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "mit license " * 5000),
        (4, "word " * 300_000 + "CC0"),
        (2, ""),
    ]
    scanned = scan_licenses(documents(spark, rows))
    assert "Exchange" not in physical_plan(scanned)
    assert_rows(
        scanned.selectExpr(
            "doc_id",
            "n_words",
            "size(filter(detections, found -> found.counts))",
            "labels",
            "score",
        ),
        [
            *((doc_id, 0, 0, [], 0) for doc_id in (1, 2, 2)),
            (None, 10_000, 5000, ["mit"], 0.75),
            (4, 300_001, 1, ["cc0-1.0"], 0.75),
        ],
    )
    assert_rows(scan_licenses(documents(spark, [])), [])
