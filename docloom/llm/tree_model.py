"""Tree-structured conditional random field with exact sum-product inference, vectorized across trees."""

from dataclasses import dataclass

import numpy as np

_LOG_ZERO = -1e4


class Trees:
    """A forest defined by each node's parent (-1 for a root) and depth. Messages are passed one level at a time."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        by_depth = np.argsort(depths, kind="stable")
        self.levels = [
            (nodes, parents[nodes])
            for nodes in np.split(by_depth, np.cumsum(np.bincount(depths)))[1:-1]
        ]

    def marginals(
        self, scores: np.ndarray, pair_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and the expected edge count for each pair of states.

        ``scores[node, state]`` and ``pair_scores[parent_state, child_state]`` are log potentials.
        """
        pair_potentials = np.exp(pair_scores)
        subtree_scores = scores.copy()
        upward_pass = []
        for nodes, parents in reversed(self.levels):
            beliefs = _softmax(subtree_scores[nodes])
            messages = beliefs @ pair_potentials.T
            np.add.at(subtree_scores, parents, np.log(messages))
            upward_pass.append((beliefs, messages))
        marginals = _softmax(subtree_scores)
        pair_counts = np.zeros_like(pair_scores)
        for (nodes, parents), (beliefs, messages) in zip(
            self.levels, reversed(upward_pass)
        ):
            outside_beliefs = marginals[parents] / messages
            marginals[nodes] = beliefs * (outside_beliefs @ pair_potentials)
            pair_counts += outside_beliefs.T @ beliefs
        return marginals, pair_counts * pair_potentials


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: ``weights[feature, state]`` scores nodes and ``pair_scores`` scores parent-child state pairs."""

    weights: np.ndarray
    pair_scores: np.ndarray

    def marginals(self, trees: Trees, features: np.ndarray) -> np.ndarray:
        return trees.marginals(features @ self.weights, self.pair_scores)[0]

    def fitted(
        self,
        trees: Trees,
        features: np.ndarray,
        allowed_states: np.ndarray,
        prior_precision: float,
        steps: int = 80,
    ) -> "TreeModel":
        """Return a model trained to maximize the likelihood that every node is in one of its ``allowed_states``.

        The current model is the mean of a Gaussian prior with precision ``prior_precision``, so anything absent from
        the training data keeps its score. Uses Rprop: each weight has its own step size, which shrinks when its
        gradient changes sign.
        """
        prior = np.vstack([self.weights, self.pair_scores])
        params = prior.copy()
        step_sizes = np.full(prior.shape, 0.05)
        prev_signs = np.zeros(prior.shape)
        log_mask = np.where(allowed_states, 0, _LOG_ZERO)
        for _ in range(steps):
            weights, pair_scores = np.vsplit(params, [len(self.weights)])
            scores = features @ weights
            observed, observed_pairs = trees.marginals(scores + log_mask, pair_scores)
            expected, expected_pairs = trees.marginals(scores, pair_scores)
            gradient = np.vstack(
                [features.T @ (observed - expected), observed_pairs - expected_pairs]
            )
            signs = np.sign(np.round(gradient - prior_precision * (params - prior), 6))
            step_sizes = np.minimum(
                step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), 0.5
            )
            params += step_sizes * signs
            prev_signs = signs
        return TreeModel(*np.vsplit(params, [len(self.weights)]))


def _softmax(log_values: np.ndarray) -> np.ndarray:
    values = np.exp(log_values - log_values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)
