"""Standardize spending unit and expense line labels across extracts.

Each label is compared only with the preferred label for its code. This avoids pairwise comparison,
so the cost is linear rather than quadratic in the number of distinct labels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.text import clean_code, normalise_for_comparison
from spendloom.layout import CLASSIFIER_LEVELS, UNIT
from spendloom.operators.duplicates import distinct_on
from spendloom.operators.joins import lookup_join
from spendloom.operators.reshape import union_all
from spendloom.runtime import checkpoint, measure

# Maps each entity kind to its code columns and label column.
LABELLED_ENTITIES = {
    "unit": ((UNIT,), "ejecutora_nombre"),
    "expense_line": (CLASSIFIER_LEVELS, "especifica_det_nombre"),
}

# Spanish articles, prepositions and conjunctions, which often differ between variants of a label.
STOP_WORDS = (
    "A",
    "AL",
    "CON",
    "DE",
    "DEL",
    "E",
    "EL",
    "EN",
    "LA",
    "LAS",
    "LOS",
    "O",
    "PARA",
    "POR",
    "Y",
)

# A longer variant replaces the most frequent one only if it adds more than MAX_TYPO_EDITS characters,
# or if it has multiple rows and at least MIN_SUPPORT_RATIO of the most frequent variant's row count.
MAX_TYPO_EDITS = 2
MIN_SUPPORT_RATIO = 0.2

_ENTITY_KEY = ("kind", "code")


def match_labels(
    extracts: Mapping[str, DataFrame],
    *,
    min_token_similarity: float = 0.7,
    max_edit_ratio: float = 0.12,
) -> DataFrame:
    """Return one row per kind, code and label, mapped to its ``preferred_label``.

    ``relation`` describes how the label matches the preferred label:

    * ``preferred``: exact match;
    * ``spelling``: differs only in case, accents or spacing;
    * ``cut_off``: a prefix of the preferred label;
    * ``reworded``: token Jaccard similarity, ignoring stop words, is at least ``min_token_similarity``;
    * ``misspelled``: edit distance is at most ``max_edit_ratio`` of the normalized preferred label's length.

    An ``unrelated`` label was probably recorded under the wrong code. It is not merged, and maps to the
    most frequent spelling of its own normalized form instead.
    """
    labels = checkpoint(_count_labels(extracts))
    variants = measure(
        labels.groupBy(*_ENTITY_KEY, "form").agg(
            F.sum("n_rows").alias("weight"),
            F.min_by("label", F.struct(-F.col("n_rows"), "label")).alias("spelling"),
        )
    )
    joined = lookup_join(
        lookup_join(labels, variants, [*_ENTITY_KEY, "form"]),
        _select_preferred_labels(variants.frame),
        _ENTITY_KEY,
    )

    form = F.col("form")
    best_form = F.col("best_form")
    token_similarity = F.try_divide(
        F.size(
            F.array_intersect(
                _tokenize_without_stop_words(form),
                _tokenize_without_stop_words(best_form),
            )
        ),
        F.size(
            F.array_union(
                _tokenize_without_stop_words(form),
                _tokenize_without_stop_words(best_form),
            )
        ),
    )
    relation = (
        F.when(F.col("label") == F.col("best_label"), "preferred")
        .when(form == best_form, "spelling")
        .when(best_form.startswith(form), "cut_off")
        .when(token_similarity >= min_token_similarity, "reworded")
        .when(
            F.levenshtein(form, best_form) <= max_edit_ratio * F.length(best_form),
            "misspelled",
        )
        .otherwise("unrelated")
    )
    preferred_label = F.when(
        F.col("relation") == "unrelated", F.col("spelling")
    ).otherwise(F.col("best_label"))
    return joined.withColumn("relation", relation).select(
        *_ENTITY_KEY,
        "label",
        preferred_label.alias("preferred_label"),
        "relation",
        "n_rows",
        "extracts",
    )


def _count_labels(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and collect source extracts per normalized code and label, skipping labels with no words."""

    def build_label_struct(
        kind: str, code_columns: Sequence[str], label_column: str
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.array(*code_columns).alias("codes"),
            F.col(label_column).alias("label"),
        )

    exploded_labels = F.inline(
        F.array(
            *(
                build_label_struct(kind, *columns)
                for kind, columns in LABELLED_ENTITIES.items()
            )
        )
    )
    occurrences = union_all(
        extract.select(F.lit(name).alias("extract"), exploded_labels)
        for name, extract in extracts.items()
    )
    label_counts = occurrences.groupBy("extract", "kind", "codes", "label").count()

    has_all_codes = F.forall("codes", lambda code: F.trim(code) != "")
    normalized_codes = F.transform(
        "codes", lambda code: F.regexp_replace(clean_code(code), "^0+(?=.)", "")
    )
    labels = (
        label_counts.filter(has_all_codes)
        .groupBy("kind", F.array_join(normalized_codes, ".").alias("code"), "label")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sort_array(F.collect_set("extract")).alias("extracts"),
        )
    )
    return labels.withColumn("form", normalise_for_comparison(F.col("label"))).filter(
        "form != ''"
    )


def _select_preferred_labels(variants: DataFrame) -> DataFrame:
    """Select each code's most frequent variant, or a plausible longer one if it is truncated mid-word."""
    frequency_order = [F.desc("weight"), F.length("form").desc(), "form"]
    top_variants = distinct_on(variants, _ENTITY_KEY, frequency_order).selectExpr(
        *_ENTITY_KEY, "form AS leader", "weight AS leader_weight"
    )
    form, top_form = F.col("form"), F.col("leader")
    extends_last_word = form.startswith(top_form) & (
        F.substr(form, F.length(top_form) + 1, F.lit(1)) != " "
    )
    exceeds_typo_threshold = F.length(form) - F.length(top_form) > MAX_TYPO_EDITS
    has_support = (F.col("weight") > 1) & (
        F.col("weight") >= MIN_SUPPORT_RATIO * F.col("leader_weight")
    )
    candidates = lookup_join(variants, top_variants, _ENTITY_KEY).filter(
        (form == top_form)
        | (extends_last_word & (exceeds_typo_threshold | has_support))
    )
    preferred = distinct_on(
        candidates, _ENTITY_KEY, [form == top_form, *frequency_order]
    )
    return preferred.select(
        *_ENTITY_KEY, form.alias("best_form"), F.col("spelling").alias("best_label")
    )


def _tokenize_without_stop_words(form: Column) -> Column:
    return F.array_except(F.split(form, " "), F.lit([*STOP_WORDS]))
