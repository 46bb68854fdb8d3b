import random

import numpy as np
import pytest

from spendloom.llm import queries
from spendloom.llm.language_id import (
    LanguageModel,
    SuffixAutomaton,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import documents, random_text, with_colliding_columns
from tests.support.tables import (
    assert_rows,
    frame,
    physical_plan,
    collect_rows,
    read_rows,
)

# Syllables for generating text in synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ren tu",
    "bb": "sch ei ung ber zu",
    "cc": "да ни ко ст ве",
    "dd": "山 川 日 月 木",
}


def make_labelled_df(spark, rows):
    return with_colliding_columns(
        frame(spark, "doc_id long, text string, lang string", rows)
    )


def test_suffix_automaton_phrase_counts_match_naive_greedy_parse():
    def naive_count(text, reference):
        count = start = 0
        while start < len(text):
            end = start + 1
            while end < len(text) and text[start : end + 1] in reference:
                end += 1
            count, start = count + 1, end
        return count

    rng = random.Random(2)
    for _ in range(50):
        reference = bytes(rng.choices(b"abc", k=rng.randint(1, 200)))
        texts = [
            bytes(rng.choices(b"aaabbbcccd", k=rng.randint(0, 60))) for _ in range(20)
        ]
        windows = np.array([[*text.ljust(60, b"\0")] for text in texts], np.uint8).T
        assert SuffixAutomaton(reference).count_phrases(windows).tolist() == [
            naive_count(t, reference) for t in texts
        ]


def test_identifies_language_of_held_out_documents(spark, medium_data):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_data, "documents")}
    result = collect_rows(queries.language_id(spark, medium_data))
    assert len(result) == len(labels)
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, is_held_out, language, *_ in result
                if is_held_out
            ]
        )
        > 0.98
    )


def test_handles_edge_cases_and_non_latin_scripts(spark):
    rng = random.Random(3)
    training = [
        (n, random_text(rng, 300, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 2)
    ]
    training += [
        training[0],
        (20, None, "aa"),
        (21, "123", "digits"),
        (22, "unlabelled", None),
        (23, "ka", "tiny"),
    ]
    model = fit_language_model(make_labelled_df(spark, training))
    assert set(model.references) == {*SYLLABLES, "tiny"}

    cases = [
        (random_text(rng, 12, syllables), lang) for lang, syllables in SYLLABLES.items()
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 \0 ?! €", "und"),
        ("KALO, MIREN TUKA!", "aa"),
    ]
    cases.append(
        (
            random_text(rng, 2_000, SYLLABLES["aa"])
            + random_text(rng, 100_000, SYLLABLES["bb"]),
            "bb",
        )
    )
    rows = [(n, text, lang) for n, (text, lang) in enumerate(cases)] * 2 + [
        (None, *cases[0])
    ]
    result = collect_rows(
        identify_languages(documents(spark, [row[:2] for row in rows]), model)
    )

    assert [row[:2] for row in result] == [(n, lang) for n, _, lang in rows]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for _, lang, score, _ in result
    )


def test_ties_resolve_to_first_label_alphabetically(spark):
    model = LanguageModel({"b": b" same ", "a": b" same "})
    assert_rows(
        identify_languages(documents(spark, [(1, "same")]), model).drop(
            "bits_per_byte"
        ),
        [(1, "a", 0.5)],
    )
    assert_rows(identify_languages(documents(spark, []), model), [])


def test_drop_unidentified_filters_rows_by_text_in_one_pass(spark):
    identified = [(1, "kalo miren"), (None, "miren")]
    unidentified = [(1, None), (1, "жила ноть"), (None, "42")]
    result = drop_unidentified(
        documents(spark, identified + unidentified),
        LanguageModel({"aa": b" kalo miren " * 500}),
    )
    plan = physical_plan(result)

    assert (
        plan.count("ArrowEvalPython"),
        plan.count("Join"),
        plan.count("Exchange"),
    ) == (1, 0, 0)
    assert_rows(result, collect_rows(documents(spark, identified)))


def test_empty_training_set_yields_undetermined_language(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), model),
        [(1, "und", 0, None)],
    )


def test_rejects_too_many_language_labels(spark):
    with pytest.raises(ValueError, match="more language labels"):
        fit_language_model(
            make_labelled_df(spark, [(n, "x", str(n)) for n in range(3)]),
            max_languages=2,
        )
