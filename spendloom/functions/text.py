"""Normalization of codes, labels and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish acute vowels and their unaccented forms. Ñ and Ü are distinct letters and are preserved.
ACCENTED_VOWELS = "ÁÉÍÓÚ"
PLAIN_VOWELS = "AEIOU"

FOUR_DIGITS = "[0-9]{4}"


def clean_code(text: Column | str) -> Column:
    """Trim spaces and uppercase a code, preserving leading zeros, tabs and nulls."""
    return F.upper(F.trim(text))


def clean_label(text: Column | str) -> Column:
    """Trim spaces, uppercase and remove acute accents from a label."""
    return F.translate(clean_code(text), ACCENTED_VOWELS, PLAIN_VOWELS)


def trimmed_or_null(text: Column | str) -> Column:
    """Trim spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalise_for_comparison(label: Column) -> Column:
    """Normalize a label so that comparisons ignore case, accents, Unicode form and punctuation."""
    unaccented = F.translate(
        F.upper(label), ACCENTED_VOWELS + "ÜÑ", PLAIN_VOWELS + "UN"
    )
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(unaccented, r"\p{M}+", ""), r"[^\p{L}\p{N}]+", " "
        )
    )


def strip_white_space(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def snake_name(name: Column) -> Column:
    """Convert a header name to ASCII snake_case; ``AÑO`` becomes ``a_o``."""
    unaccented = F.translate(
        F.lower(name), ACCENTED_VOWELS.lower(), PLAIN_VOWELS.lower()
    )
    return F.btrim(F.regexp_replace(unaccented, "[^a-z0-9]+", "_"), F.lit("_"))


def simple_name(name: Column) -> Column:
    """Lowercase a header name and replace spaces, including leading and trailing ones, with underscores."""
    return strip_white_space(F.translate(F.lower(name), " ", "_"))


def unquoted_name(name: Column) -> Column:
    """Remove double quotes and surrounding whitespace from a header name."""
    return strip_white_space(F.translate(name, '"', ""))


def lower_name(name: Column) -> Column:
    """Lowercase a header name."""
    return F.lower(name)
