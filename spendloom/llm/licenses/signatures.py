"""License signature rules and a parser for their plain-text format."""

from __future__ import annotations

from dataclasses import dataclass
from importlib.resources import files

# Priority of each rule kind when detections overlap. Divided by 100, it is also the confidence score.
PRIORITIES = {
    "tag": 99,
    "url": 95,
    "text": 90,
    "version": 85,
    "name": 75,
    "short": 55,
    "hint": 30,
}

_PATTERN_MACROS = {
    "<v>": "(?:version |ver |v ?)?",
    "<license>": "licen[sc]e",
    "<spdx>": "spdx license identifier",
    "<cc>": "creative commons",
    "<nc>": "non ?commercial",
    "<sa>": "share ?alike",
    "<nd>": "no ?deriv(?:ative works|atives|s)",
    "<fsf>": "(?:as published by the free software foundation (?:either )?)?",
    "<gap>": "(?:[^ ]+ ){0,12}?",
}


@dataclass(frozen=True)
class Rule:
    """A license signature whose ``pattern`` matches whole lowercase words joined by single spaces.

    Every match must contain one of the ``keywords`` as a whole word, because the rule is skipped otherwise.
    """

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str

    @property
    def priority(self) -> int:
        """The priority of the rule's kind."""
        return PRIORITIES[self.kind]


def parse_rules(text: str) -> list[Rule]:
    """Parse one rule per line: label, kind, comma-separated keywords, pattern. Lines starting with ``#`` are comments."""
    rules = []
    for line in text.splitlines():
        if line.strip() and not line.startswith("#"):
            label, kind, keywords, pattern = line.strip().split(maxsplit=3)
            if kind not in PRIORITIES:
                raise ValueError(f"Unknown kind of rule in: {line}")
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(Rule(label, kind, tuple(keywords.split(",")), pattern))
    return rules


def bundled_rules() -> list[Rule]:
    """Load the rules bundled with the library, in file order."""
    return parse_rules(
        (files(__package__) / "signatures.txt").read_text(encoding="utf-8")
    )
