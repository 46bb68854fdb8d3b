import random

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm import queries
from spendloom.llm.passages import N_FEATURES, PassageBags, extract_passage_features
from spendloom.llm.quality import (
    AttentionForwardPass,
    fit_quality_model,
    init_weights,
    score_quality,
)
from tests.llm.support import documents, random_text
from tests.support.tables import assert_rows, frame, collect_rows, read_rows


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in init_weights(rng).items()
    }
    bags = PassageBags(rng.normal(0, 0.3, (9, N_FEATURES)), np.array([1, 5, 3]))
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        scores = AttentionForwardPass(
            {**weights, name: weights[name] + delta}, bags
        ).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in AttentionForwardPass(weights, bags).gradient(labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [
        "a b a b a b",
        " \n",
        "a b a b",
        random_text(random.Random(1), 129) + "  ",
        "",
        "\0 É!",
    ]
    batched = extract_passage_features(pa.array(texts))
    assert batched.counts.tolist() == [1, 1, 1, 3, 1, 1]
    per_text_features = [
        extract_passage_features(pa.array([text])).features for text in texts
    ]
    assert np.array_equal(batched.features, np.vstack(per_text_features))


def test_per_class_recall_on_held_out_documents(spark, medium_data):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")
    }
    scored = [
        row
        for row in collect_rows(queries.quality_scores(spark, medium_data))
        if row[1] and row[0] in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, *_, predicted in scored
                    if true_labels[doc_id] == label
                ]
            )
            >= 0.9
        )


def test_attention_locates_spam_passage_and_edge_case_rows_are_scored(spark):
    rng = random.Random(5)

    def make_text(n_passages, spam_index=None):
        spam = random_text(rng, 64, "BUY$ NOW! 99%")
        return " ".join(
            spam if n == spam_index else random_text(rng, 64) for n in range(n_passages)
        )

    training_rows = [
        (n, make_text(6, None if n % 2 else rng.randrange(6))) for n in range(120)
    ] + [(200, None)]
    labels = [(n, n % 2) for n in range(120)] + [
        (0, 0),
        (1, None),
        (3, 7),
        (None, 1),
        (200, 0),
        (200, 1),
        (999, 1),
    ]
    model = fit_quality_model(
        documents(spark, training_rows),
        frame(spark, "doc_id long, label int", labels),
        max_passages=600,
    )

    rows = [
        (1, make_text(8)),
        (2, make_text(8, 5)),
        (3, make_text(2000, 1999)),
        (4, None),
        (5, ""),
        (5, ""),
        (None, ""),
    ]
    clean_row, spam_row, long_row, *blank_rows = collect_rows(
        score_quality(documents(spark, rows), model)
    )
    assert spam_row[1] < 0.5 < clean_row[1]
    assert (np.argmax(spam_row[2]), np.argmax(long_row[2])) == (5, 1999)
    assert [row[1:] for row in blank_rows] == [
        (pytest.approx(blank_rows[0][1]), [1])
    ] * 4


def test_model_without_labels_returns_neutral_scores(spark):
    model = fit_quality_model(
        documents(spark, []), frame(spark, "doc_id long, label int", [])
    )
    assert_rows(
        score_quality(documents(spark, [(1, "any text")]), model), [(1, 0.5, [1])]
    )
    assert_rows(score_quality(documents(spark, []), model), [])
