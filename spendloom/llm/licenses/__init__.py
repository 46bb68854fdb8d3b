"""License detection using ordered signature rules.

Texts are normalised to lowercase words. Each rule is a regular expression over those words and runs only
if the text contains one of its keywords, so most texts skip regex matching entirely. Overlapping detections
are resolved by priority and containment. The scan runs in a single pass, without a shuffle.
"""

from spendloom.llm.licenses.scanner import Scanner, scan_licenses
from spendloom.llm.licenses.signatures import Rule, bundled_rules, parse_rules

__all__ = ["Rule", "Scanner", "bundled_rules", "parse_rules", "scan_licenses"]
