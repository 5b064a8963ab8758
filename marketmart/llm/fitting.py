"""Numerical utilities shared by the lightweight models."""

from dataclasses import dataclass
from typing import Self

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_sum_exp(values: np.ndarray, axis: int = -1) -> np.ndarray:
    max_value = values.max(axis, keepdims=True)
    return np.log(np.exp(values - max_value).sum(axis)) + max_value.squeeze(axis)


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - log_sum_exp(logits)[..., None])


class Adam:
    """Adam optimizer that updates one weight array in place, with per-parameter step sizes."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the weights and return the step sizes used."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_sizes = self._rate / (
            np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        )
        self._weights -= step_sizes * self._mean / (1 - 0.9**self._steps)
        return step_sizes


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float,
        prior: float = 0,
    ) -> Self:
        """Fit by Newton's method with L2 shrinkage towards ``prior``; empty input yields the prior."""
        design = np.column_stack([features, np.ones(len(features))])
        prior_mean = np.append(np.full(features.shape[1], prior, float), 0)

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            log_loss = np.logaddexp(0, logits).sum() - logits @ labels
            return log_loss + l2_penalty / 2 * np.square(weights - prior_mean).sum()

        weights, improvement = prior_mean, np.inf
        while improvement > 1e-4:
            probs = sigmoid(design @ weights)
            grad = design.T @ (probs - labels) + l2_penalty * (weights - prior_mean)
            scaled = design * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                scaled.T @ scaled + l2_penalty * np.eye(len(prior_mean)), grad
            )
            prev_loss = loss(weights)
            while (improvement := prev_loss - loss(weights - step)) < 0:
                step /= 2
            weights = weights - step
        return cls(weights[:-1], float(weights[-1]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias
