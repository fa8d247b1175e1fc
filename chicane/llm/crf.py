"""A binary linear-chain conditional random field (CRF) trained on partially labelled sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

UNKNOWN = -1

# Training splits sequences into chains of this length so that it can vectorise across them.
CHAIN_LENGTH = 32


class LinearChainCrf(NamedTuple):
    """``weights`` score label 1 relative to label 0; ``transitions[a, b]`` scores b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, linked: np.ndarray) -> np.ndarray:
        """Return the most likely labels using the Viterbi algorithm.

        A new chain starts wherever ``linked`` is false. Ties resolve to label 0.
        """
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        # Only the score margin of the best path ending in 1 over the best ending in 0 is needed.
        margin, backpointers = 0.0, []
        for score, is_linked in zip(
            (features @ self.weights).tolist(), linked.tolist()
        ):
            if is_linked:
                score_10 = margin + trans_10
                score_11 = margin + trans_11
                backpointers.append((score_10 > trans_00, score_11 > trans_01))
                margin = score + max(score_11, trans_01) - max(score_10, trans_00)
            else:
                backpointers.append((margin > 0, margin > 0))
                margin = score
        label, labels = margin > 0, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return np.array(labels[::-1], np.int64)


def _compute_marginals(
    nodes: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute unary and pairwise label marginals with the scaled forward-backward algorithm.

    Node potentials are indexed [step, label, chain] and edge potentials are indexed
    [step, previous label, label, chain].
    """
    forward = nodes.copy()
    backward = np.ones_like(nodes)
    for step in range(1, len(nodes)):
        forward[step] *= (forward[step - 1, :, None] * edges[step]).sum(0)
        forward[step] /= forward[step].sum(0)
    for step in range(len(nodes) - 1, 0, -1):
        message = (edges[step] * (nodes[step] * backward[step])).sum(1)
        backward[step - 1] = message / message.sum(0)
    unary = forward * backward
    pairwise = forward[:-1, :, None] * edges[1:] * (nodes * backward)[1:, None]
    return unary / unary.sum(1, keepdims=True), pairwise / pairwise.sum(
        (1, 2), keepdims=True
    )


def _pad_to_chains(values: np.ndarray, fill_value: int) -> np.ndarray:
    padded = np.append(values, np.full(-len(values) % CHAIN_LENGTH, fill_value))
    return padded.reshape(-1, CHAIN_LENGTH).T


def log_likelihood_gradient(
    model: LinearChainCrf, features: np.ndarray, linked: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the known labels' log-likelihood: weights first, then transitions."""
    scores = _pad_to_chains(np.clip(features @ model.weights, -50, 50), 0)
    link_mask = _pad_to_chains(linked, 0)[:, None, None]
    observed = _pad_to_chains(labels, UNKNOWN)
    nodes = np.stack([np.ones_like(scores), np.exp(scores)], axis=1)
    edges = np.where(link_mask, np.exp(model.transitions)[:, :, None], 1.0)
    unclamped = _compute_marginals(nodes, edges)
    clamped = _compute_marginals(
        nodes * np.stack([observed != 1, observed != 0], axis=1), edges
    )
    residuals = (clamped[0] - unclamped[0])[:, 1].T.ravel()[: len(features)]
    return np.append(
        residuals @ features, ((clamped[1] - unclamped[1]) * link_mask[1:]).sum((0, 3))
    )


def fit_crf(
    features: np.ndarray,
    linked: np.ndarray,
    labels: np.ndarray,
    weight_penalty: float = 0.1,
    transition_penalty: float = 2.0,
    n_iterations: int = 80,
) -> LinearChainCrf:
    """Maximise the L2-penalised likelihood with Rprop, marginalising out :data:`UNKNOWN` labels."""

    def build_model(params: np.ndarray) -> LinearChainCrf:
        return LinearChainCrf(params[:-4], params[-4:].reshape(2, 2))

    params = np.zeros(features.shape[1] + 4)
    steps = np.full(len(params), 0.1)
    prev_sign = np.zeros(len(params))
    penalties = np.repeat([weight_penalty, transition_penalty], [features.shape[1], 4])
    for _ in range(n_iterations):
        gradient = log_likelihood_gradient(
            build_model(params), features, linked, labels
        )
        sign = np.sign(gradient - penalties * params)
        steps = np.minimum(
            steps
            * np.select([sign * prev_sign > 0, sign * prev_sign < 0], [1.2, 0.5], 1),
            1,
        )
        prev_sign = np.where(sign * prev_sign < 0, 0, sign)
        params += steps * prev_sign
    return build_model(params)
