"""Pure-Python reference implementation of amount parsing."""

import re
from decimal import ROUND_HALF_UP, Decimal

_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def parse_decimal(cell: str | None) -> Decimal | None:
    """Parse a cell as an unrounded decimal, returning None if it is blank, invalid or out of range."""
    text = (cell or "").strip(" \t\r\n")
    if _NUMBER.fullmatch(text) and Decimal(text).copy_abs() < Decimal(
        "9999999999999999.995"
    ):
        return Decimal(text)
    return None


def round_to_cents(cell: str | None) -> Decimal | None:
    value = parse_decimal(cell)
    return None if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def is_junk(cell: str | None) -> bool:
    return bool(cell) and parse_decimal(cell) is None
