"""Numerical helpers for training the small models in this package."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def minimise_adam(
    init_weights: Weights,
    grad_fn: Callable[[Weights], Weights],
    steps: int,
    lr: float,
    decay: float = 0,
) -> Weights:
    """Minimise a loss using Adam with decoupled weight decay (AdamW). The learning rate decays linearly to zero."""
    weights = {name: values.copy() for name, values in init_weights.items()}
    exp_avg = {name: np.zeros_like(values) for name, values in init_weights.items()}
    exp_avg_sq = {name: np.zeros_like(values) for name, values in init_weights.items()}
    for step in range(1, steps + 1):
        current_lr = lr * (1 - (step - 1) / steps)
        for name, grad in grad_fn(weights).items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (grad * grad - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= current_lr * (update + decay * weights[name])
    return weights
