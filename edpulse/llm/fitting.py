"""Numerical helpers shared by the models."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def minimise_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray], x0: np.ndarray, steps: int
) -> np.ndarray:
    """Minimise with resilient propagation (Rprop). A parameter's step size grows while its gradient keeps its sign."""
    params = x0.astype(float)
    step_sizes = np.full(len(x0), 0.25)
    prev_signs = np.zeros(len(x0))
    for _ in range(steps):
        signs = np.sign(gradient_fn(params))
        agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0), 1.0
        )
        prev_signs = np.where(agreement < 0, 0.0, signs)
        params -= step_sizes * prev_signs
    return params
