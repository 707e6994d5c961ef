"""A skip-chain conditional random field (CRF), using loopy belief propagation for inference and training.

*Chain* edges connect adjacent tokens, and *skip* edges connect distant mentions of the same word. All edges of a
type share one table of pairwise potentials. Score arrays have one row per label and one column per token or edge.

A word's mention count alone must not bias its label. Each edge therefore applies the same penalty to any label
mismatch, word-level features (*traits*) are split across the word's mentions, and mention-level features (*cues*) can
only add evidence against label 0, the default.
"""

from typing import NamedTuple

import numpy as np

from normwright.llm.descent import minimize
from normwright.llm.words import index_in

PROPAGATION_ROUNDS = 5

_SHRINKAGE, _CUE_SPARSITY = 0.002, 0.1
_MIN_OCCURRENCES = 3


class TokenGraph(NamedTuple):
    """Tokens as rows of hashed features, with trait scaling factors (`shares`) and edges as two rows of indices."""

    traits: np.ndarray
    shares: np.ndarray
    cues: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def columns(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in `features` and the value of each trait and cue. Unknown ones map to `len(features)`."""
        indices = np.array(
            [index_in(row, features) for row in (*self.traits, *self.cues)], np.int64
        )
        values = np.vstack(
            [np.broadcast_to(self.shares, self.traits.shape), np.ones(self.cues.shape)]
        )
        return np.where(indices < 0, len(features), indices), values


class SkipChainCRF(NamedTuple):
    """Known `features`, their `weights` (last column for unknown features) and both pairwise score tables (`pairs`)."""

    features: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return propagate_beliefs(
            self.unary(*graph.columns(self.features)),
            self.pairs,
            [graph.chain, graph.skip],
        )[0]

    def unary(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the unary score of each label for each token."""
        return sum(
            self.weights.take(row, axis=1) * value
            for row, value in zip(columns, values)
        )


def propagate_beliefs(
    unary: np.ndarray,
    pairwise: np.ndarray,
    edges: list[np.ndarray],
    rounds: int = PROPAGATION_ROUNDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run `rounds` iterations of synchronous sum-product message passing in both directions along all edges.

    Returns the token marginals and, for each edge type, the expected count of each label pair. The number of rounds
    is fixed so that a text's result does not depend on the other texts in its batch.
    """
    potentials, beliefs = np.exp(pairwise), unary
    messages = [np.zeros((2, len(unary), endpoints.shape[1])) for endpoints in edges]

    def compute_cavity_beliefs(
        endpoints: np.ndarray, incoming: np.ndarray
    ) -> list[np.ndarray]:
        return [
            _softmax(beliefs.take(tokens, axis=1) - message)
            for tokens, message in zip(endpoints, incoming)
        ]

    for _ in range(rounds):
        updated_beliefs = unary.copy()
        for potential, endpoints, incoming in zip(potentials, edges, messages):
            left, right = compute_cavity_beliefs(endpoints, incoming)
            incoming[0], incoming[1] = np.log(potential @ right), np.log(
                potential.T @ left
            )
            for label, scores in enumerate(updated_beliefs):
                scores += np.bincount(
                    endpoints.ravel(), incoming[:, label].ravel(), len(scores)
                )
        beliefs = updated_beliefs

    expected_counts = []
    for potential, endpoints, incoming in zip(potentials, edges, messages):
        left, right = compute_cavity_beliefs(endpoints, incoming)
        expected_counts.append(
            potential * ((left / (left * (potential @ right)).sum(axis=0)) @ right.T)
        )
    return _softmax(beliefs), np.array(expected_counts)


def fit_crf(
    graph: TokenGraph, labels: np.ndarray, label_count: int, steps: int = 80
) -> SkipChainCRF:
    """Fit a CRF to the token `labels` by maximum likelihood, estimating expectations with belief propagation."""
    hashes, counts = np.unique(
        np.vstack([graph.traits, graph.cues]), return_counts=True
    )
    features = hashes[counts >= _MIN_OCCURRENCES]
    edges = [graph.chain, graph.skip]
    (columns, values), one_hot = graph.columns(features), np.eye(label_count)[:, labels]
    observed_counts = np.array(
        [one_hot[:, left] @ one_hot[:, right].T for left, right in edges]
    )
    mismatch_mask = 1 - np.eye(label_count)
    cue_mask = np.append(
        np.tile(np.append(np.isin(features, graph.cues), False), label_count),
        np.zeros(observed_counts.size),
    )

    def unpack_model(params: np.ndarray) -> SkipChainCRF:
        weights, pairwise = np.split(params, [len(params) - observed_counts.size])
        return SkipChainCRF(
            features,
            weights.reshape(label_count, -1),
            pairwise.reshape(observed_counts.shape),
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        model = unpack_model(params)
        marginals, expected_counts = propagate_beliefs(
            model.unary(columns, values), model.pairs, edges
        )
        errors = ((values * row).ravel() for row in marginals - one_hot)
        unary_grad = np.array(
            [np.bincount(columns.ravel(), row, len(features) + 1) for row in errors]
        )
        unary_grad[0] = unary_grad[:, -1] = 0
        pairwise_grad = ((expected_counts - observed_counts) * mismatch_mask).sum(
            axis=(1, 2), keepdims=True
        ) * mismatch_mask
        return (
            np.append(unary_grad, pairwise_grad)
            + _SHRINKAGE * params
            + _CUE_SPARSITY * cue_mask
        )

    return unpack_model(
        minimize(
            compute_gradient,
            np.zeros(len(cue_mask)),
            steps,
            floor=np.where(cue_mask, 0, -np.inf),
        )
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
