"""Document quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. The model encodes each passage, pools
the encodings with gated attention, and scores the result. A single low-quality passage can therefore
determine the score of a long document, and the attention weights identify that passage.

Training uses a bounded sample. Scoring is a single pass over all documents, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.documents import select_texts
from spendloom.llm.learning import Weights, minimise_adam, sigmoid
from spendloom.llm.passages import N_FEATURES, PassageBags, extract_passage_features
from spendloom.llm.tasks import Batches, map_columns, split_batches
from spendloom.operators.joins import broadcast_if_small
from spendloom.runtime import checkpoint

_ENCODING_SIZE, _ATTENTION_SIZE = 24, 12
_BATCH_DOCS = 128
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.1


class AttentionForwardPass:
    """Forward pass over a batch of bags, holding the scores and the activations needed for backpropagation."""

    def __init__(self, weights: Weights, bags: PassageBags) -> None:
        self._weights, self._bags = weights, bags
        self._encoded = np.tanh(
            bags.features @ weights["encode"] + weights["encode_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        energy = (self._content * self._gate) @ weights["attend"]
        exp_energy = np.exp(
            energy - bags.spread(np.maximum.reduceat(energy, bags.starts))
        )
        self.attention = exp_energy / bags.spread(bags.total(exp_energy))
        self._pooled = bags.total(self.attention[:, None] * self._encoded)
        self.scores = sigmoid(self._pooled @ weights["score"] + weights["score_bias"])

    def gradient(self, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self._weights
        bags = self._bags
        encoded = self._encoded
        content = self._content
        gate = self._gate
        d_logit = (self.scores - labels) / len(labels)
        d_passage = bags.spread(d_logit) * self.attention
        d_energy = d_passage * (
            (encoded - bags.spread(self._pooled)) @ weights["score"]
        )
        d_gated = np.outer(d_energy, weights["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded_attention = (
            d_content @ weights["content"].T + d_gate @ weights["gate"].T
        )
        d_input = (np.outer(d_passage, weights["score"]) + d_encoded_attention) * (
            1 - encoded**2
        )
        return {
            "encode": bags.features.T @ d_input,
            "encode_bias": d_input.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attend": (content * gate).T @ d_energy,
            "score": self._pooled.T @ d_logit,
            "score_bias": d_logit.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights and the mean feature vector used to centre the inputs."""

    weights: Weights
    centre: np.ndarray

    def apply(self, bags: PassageBags) -> AttentionForwardPass:
        """Compute scores and attention weights in double precision."""
        return AttentionForwardPass(
            self.weights,
            replace(bags, features=bags.features - self.centre.astype(np.float64)),
        )


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise small random weights, with a zero output layer so that every document scores 0.5."""
    shapes = {
        "encode": (N_FEATURES, _ENCODING_SIZE),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attend": (_ATTENTION_SIZE,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "encode_bias": np.zeros(_ENCODING_SIZE),
        "score": np.zeros(_ENCODING_SIZE),
        "score_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 8000,
    max_passages: int = 80_000,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Whole documents are sampled by hash, up to ``max_docs`` documents and ``max_passages`` passages in total.
    Labels other than 0 or 1, including null, are ignored, and conflicting labels for a document are averaged.
    If there are no labelled documents, the model scores everything 0.5.
    """
    rng = np.random.default_rng(seed)
    initial_weights = init_weights(rng)
    sample = _sample_labelled_docs(docs, labels, max_docs, max_passages, seed)
    if not sample.num_rows:
        return QualityModel(initial_weights, np.zeros(N_FEATURES))
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, N_FEATURES)
    feature_mean = features.mean(axis=0)
    bags = PassageBags(features - feature_mean, sample["n_passages"].to_numpy())
    targets = sample["label"].to_numpy()

    def gradient_fn(weights: Weights) -> Weights:
        batch_idx = rng.integers(len(targets), size=_BATCH_DOCS)
        return AttentionForwardPass(weights, bags.take(batch_idx)).gradient(
            targets[batch_idx]
        )

    return QualityModel(
        minimise_adam(
            initial_weights, gradient_fn, steps, _LEARNING_RATE, _WEIGHT_DECAY
        ),
        feature_mean,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``), returning ``doc_id``, ``score`` (0 to 1) and ``attention``.

    ``attention`` lists the weight of each passage in order; long texts are not truncated. Null or empty
    text is scored as a single empty passage. Duplicate rows are preserved, and an empty input returns an
    empty result.
    """

    def score_batches(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            bags = extract_passage_features(batch["text"])
            result = model.apply(bags)
            offsets = pa.array([*bags.starts, len(bags.features)], pa.int32())
            yield batch["doc_id"], result.scores, pa.ListArray.from_arrays(
                offsets, result.attention.astype(np.float32)
            )

    return map_columns(
        select_texts(docs),
        score_batches,
        "doc_id long, score double, attention array<float>",
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_passages: int, seed: int
) -> pa.Table:
    def extract_features(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            bags = extract_passage_features(batch["text"])
            features = [
                bag.tobytes() for bag in np.split(bags.features, bags.starts[1:])
            ]
            yield batch["doc_id"], batch["label"], bags.counts, features

    order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    valid = labels.select("doc_id", F.col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    sampled = (
        valid.groupBy("doc_id")
        .agg(F.avg("label").cast("float").alias("label"))
        .orderBy(*order)
        .limit(max_docs)
    )
    texts = select_texts(docs).join(broadcast_if_small(sampled), "doc_id")
    doc_features = map_columns(
        texts,
        extract_features,
        "doc_id long, label float, n_passages long, features binary",
    )
    bags = checkpoint(doc_features.filter(F.col("n_passages") <= max_passages))

    counts = bags.groupBy("doc_id").agg(F.sum("n_passages").alias("n"))
    selected = counts.withColumn(
        "so_far", F.sum("n").over(Window.orderBy(*order))
    ).filter(f"so_far <= {max_passages}")
    return (
        bags.join(F.broadcast(selected), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
