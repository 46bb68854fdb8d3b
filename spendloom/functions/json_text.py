"""Extract and validate JSON in HTTP bodies. These functions never fail on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}
_SENTINEL_PAIR_SCHEMA = (
    "pair array<struct<success: variant, seal: string>>, _broken string"
)


def extract_object_text(body: Column) -> Column:
    """Extract the text from the first ``{`` to the last ``}``, or an empty string if there is no match."""
    return F.regexp_extract(body, r"(?s)\A[^{]*+(\{.*\})", 1)


def is_bare_object(body: Column) -> Column:
    """Check whether the body is enclosed in braces, ignoring surrounding whitespace."""
    stripped = F.btrim(body, F.lit(" \t\r\n"))
    return stripped.startswith("{") & stripped.endswith("}")


def parse_json(text: Column, schema: str) -> Column:
    """Parse standard JSON using ``schema``. Fields with a mismatched type become null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def inspect_object(text: Column) -> Column:
    """Return a struct of ``valid`` (the text is exactly one JSON object) and its boolean ``success`` field.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is
    parsed as the first element of an array, followed by its own hash as a sentinel. The sentinel is
    the second element only if the text is exactly one complete value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )

    def build_result(parsed: Column) -> Column:
        first = F.get(parsed["pair"], 0)
        second = F.get(parsed["pair"], 1)
        is_valid = (
            parsed["_broken"].isNull()
            & first.isNotNull()
            & second["seal"].eqNullSafe(sentinel)
        )
        is_boolean = F.schema_of_variant(first["success"]) == "BOOLEAN"
        success = F.when(is_valid & is_boolean, first["success"].try_cast("boolean"))
        return F.struct(is_valid.alias("valid"), success.alias("success"))

    return F.transform(
        F.array(parse_json(wrapped_json, _SENTINEL_PAIR_SCHEMA)), build_result
    )[0]
