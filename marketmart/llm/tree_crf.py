"""A tree-structured conditional random field with exact inference by sum-product message passing.

Each node takes one of a few states. Node features define the unary potentials, and a pairwise
potential links parent and child states. Trees are processed in batches, one level at a time.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from marketmart.llm.fitting import Adam, log_sum_exp, softmax


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as per-node ``parents`` and ``depths``. Roots have depth 0."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by increasing depth, excluding the roots."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)[1:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each node's flags with those of all its ancestors."""
        flags = flags.copy()
        for level in self.levels:
            flags[level] |= flags[self.parents[level]]
        return flags


@dataclass(frozen=True)
class TreeCrf:
    """A tree CRF parameterised by log potentials.

    ``weights`` is indexed by (feature, state) and ``transitions`` by (parent state, child state).
    A forest's ``features`` are a matrix of feature indices with one row per node.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        states: np.ndarray,
        shape: tuple[int, int],
        l2_penalty: float = 1.0,
        epochs: int = 60,
    ) -> Self:
        """Maximise the regularised likelihood of ``states``; ``shape`` is (n_features, n_states)."""
        n_features, n_states = shape
        model = cls(np.zeros(shape), np.zeros((n_states, n_states)))
        observed = np.eye(n_states)[states]
        has_parent = forest.depths > 0
        observed_pairs = observed[forest.parents[has_parent]].T @ observed[has_parent]
        weight_optim = Adam(model.weights, 0.1)
        transition_optim = Adam(model.transitions, 0.1)
        for _ in range(epochs):
            marginals, expected_pairs = model.marginals(forest, features)
            gradient = np.column_stack(
                [
                    np.bincount(
                        features.ravel(),
                        np.repeat(errors, features.shape[1]),
                        n_features,
                    )
                    for errors in (marginals - observed).T
                ]
            )
            weight_optim.step(gradient + l2_penalty * model.weights)
            transition_optim.step(
                expected_pairs - observed_pairs + l2_penalty * model.transitions
            )
        return model

    def marginals(
        self, forest: Forest, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node state marginals and expected parent-child transition counts."""
        log_beliefs = sum(self.weights[column] for column in features.T)
        conditionals = []
        for level in reversed(forest.levels):
            log_joint = self.transitions + log_beliefs[level, None, :]
            messages = log_sum_exp(log_joint)
            conditionals.append(np.exp(log_joint - messages[..., None]))
            np.add.at(log_beliefs, forest.parents[level], messages)

        # Downward pass: root beliefs now cover the whole tree, so propagate them to the leaves.
        marginals = softmax(log_beliefs)
        expected_pairs = np.zeros_like(self.transitions)
        for level, conditional in zip(forest.levels, reversed(conditionals)):
            pair_marginals = marginals[forest.parents[level], :, None] * conditional
            marginals[level] = pair_marginals.sum(axis=1)
            expected_pairs += pair_marginals.sum(axis=0)
        return marginals, expected_pairs
