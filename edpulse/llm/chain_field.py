"""A linear-chain conditional random field (CRF) over two tags, clean (0) and toxic (1).

A tag sequence ``y`` has weight ``exp(sum(score[i] * y[i]) + bond * sum(y[i] * y[i + 1]))``. With two tags and a clean
tag padding both ends of each text, the transition weight ``bond`` and the score bias can express any transition matrix.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np

from edpulse.llm.fitting import minimise_rprop

_MAX_SCORE = 30.0
_L2_PENALTY = 0.05
_TRAINING_STEPS = 60


class LinearChainCRF(NamedTuple):
    """Fitted CRF parameters. ``weights`` is aligned with the sorted feature hashes in ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bond: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each column of feature hashes. Features not seen in training have zero weight."""
        if not len(self.features):
            return np.full(features.shape[1], self.bias)
        indices = np.searchsorted(self.features[:-1], features)
        return self.bias + np.where(
            self.features[indices] == features, self.weights[indices], 0.0
        ).sum(axis=0)


def fit_crf(
    features: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, tags: np.ndarray
) -> LinearChainCRF:
    """Maximise the L2-regularised conditional likelihood of ``tags``. Token ``i`` uses ``features[:, word_ids[i]]``."""
    unique_features, indices = np.unique(features.ravel(), return_inverse=True)
    indices = indices.reshape(features.shape)
    padded_tags = np.insert(tags, offsets[1:], False)
    observed_pairs = np.count_nonzero(padded_tags[1:] & padded_tags[:-1])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, (bias, transition_weight) = params[:-2], params[-2:]
        marginals, expected_pairs = compute_marginals(
            (bias + weights[indices].sum(axis=0))[word_ids], offsets, transition_weight
        )
        word_grad = np.bincount(word_ids, marginals - tags, features.shape[1])
        feature_grad = np.bincount(
            indices.ravel(), np.tile(word_grad, len(indices)), len(unique_features)
        )
        return (
            np.append(feature_grad, [word_grad.sum(), expected_pairs - observed_pairs])
            + _L2_PENALTY * params
        )

    initial_bias = np.log((tags.sum() + 1) / (len(tags) + 2))
    params = minimise_rprop(
        compute_gradient,
        np.append(np.zeros(len(unique_features)), [initial_bias, 0.0]),
        _TRAINING_STEPS,
    )
    return LinearChainCRF(unique_features, params[:-2], *params[-2:])


def compute_marginals(
    scores: np.ndarray, offsets: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, float]:
    """Run forward-backward to get each token's toxic probability and the expected number of adjacent toxic pairs."""
    # Concatenate the texts into one chain. A separator token with zero odds after each text keeps them independent.
    odds = np.insert(np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE)), offsets[1:], 0.0)
    transition_factor = np.exp(transition_weight)
    backward_messages = _forward_messages(odds[::-1], transition_factor)[::-1]
    forward = odds * _forward_messages(odds, transition_factor)
    backward = odds * backward_messages
    unary = forward * backward_messages
    pairwise = transition_factor * forward[:-1] * backward[1:]
    return (unary / (1 + unary))[odds > 0], (
        pairwise / (1 + forward[:-1] + backward[1:] + pairwise)
    ).sum()


def _forward_messages(odds: np.ndarray, transition_factor: float) -> np.ndarray:
    """Return each token's forward message: the factor by which the preceding tokens multiply its odds of being toxic.

    The recursion is exact but vectorised: the chain is split into blocks that are processed in lockstep. The first
    pass computes each block's 2x2 transfer matrix, and the second reruns each block from its incoming message.
    """
    block_size = isqrt(len(odds)) + 1
    odds_by_step = (
        np.pad(odds, (0, block_size * block_size - len(odds)))
        .reshape(block_size, block_size)
        .T.copy()
    )
    toxic = np.repeat([[1.0], [0.0]], block_size, axis=1)
    clean = np.repeat([[0.0], [1.0]], block_size, axis=1)
    for step_odds in odds_by_step:
        weighted = step_odds * toxic
        toxic = clean + transition_factor * weighted
        clean = clean + weighted
        scale = clean[0] + clean[1]
        toxic, clean = toxic / scale, clean / scale

    message = np.ones(block_size)
    for block in range(block_size - 1):
        message[block + 1] = (toxic[0, block] * message[block] + toxic[1, block]) / (
            clean[0, block] * message[block] + clean[1, block]
        )
    messages = np.empty_like(odds_by_step)
    for step, step_odds in enumerate(odds_by_step):
        messages[step], weighted = message, step_odds * message
        message = (1 + transition_factor * weighted) / (1 + weighted)
    return messages.T.ravel()[: len(odds)]
