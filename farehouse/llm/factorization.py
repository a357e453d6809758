"""A second-order factorization machine (Rendle, 2010) over binary features.

    logit = bias + sum of w[i] + sum over pairs of <v[i], v[j]>

The pairwise term equals half of `|sum of v|^2 - sum of |v|^2`, so scoring a row is linear in its active features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from farehouse.llm.ragged import Ragged

BATCH_ROWS = 256
MIN_STEPS = 2_000
EPOCHS = 10
WEIGHT_STEP, FACTOR_STEP = 1.0, 0.1

# L2 penalties are in units of a single row's loss, so their relative effect decreases as the training set grows.
WEIGHT_PENALTY, FACTOR_PENALTY = 0.1, 3.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class FactorizationMachine(NamedTuple):
    """Model parameters: a global `bias`, plus one weight and one row of latent `factors` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: Ragged) -> np.ndarray:
        """Predict the positive-class probability of each row. Feature indices must be distinct within a row."""
        return sigmoid(self._forward(rows.holding(rows.values.astype(np.intp)))[0])

    def _forward(self, rows: Ragged) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's logit and the sum of each latent factor over the row's features."""
        adjusted_weights = self.weights - 0.5 * np.einsum(
            "ij,ij->i", self.factors, self.factors
        )
        linear, *factor_sums = (
            rows.holding(column.take(rows.values)).sums()
            for column in (adjusted_weights, *self.factors.T)
        )
        return (
            self.bias + linear + 0.5 * sum(total**2 for total in factor_sums),
            factor_sums,
        )

    @classmethod
    def fit(
        cls,
        rows: Ragged,
        labels: np.ndarray,
        num_features: int,
        rank: int,
        seed: int = 0,
    ) -> FactorizationMachine:
        """Minimize the L2-regularized logistic loss with AdaGrad. Deterministic for the same rows in the same order."""
        rng = np.random.default_rng(seed)
        # Row 0 holds the linear weights, and each remaining row holds one latent factor.
        parameters = np.zeros((1 + rank, num_features))
        parameters[1:] = rng.normal(0, 0.01, (num_features, rank)).T
        bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
        grad_sq_sums = np.ones_like(parameters)
        bias_grad_sq_sum = 1.0
        hyperparams = [(WEIGHT_STEP, WEIGHT_PENALTY)] + [
            (FACTOR_STEP, FACTOR_PENALTY)
        ] * rank
        feature_counts = np.maximum(np.bincount(rows.values, minlength=num_features), 1)

        for _ in range(
            max(MIN_STEPS, EPOCHS * len(rows) // BATCH_ROWS) if len(rows.values) else 0
        ):
            batch_indices = rng.integers(len(rows), size=BATCH_ROWS)
            batch = rows.take(batch_indices)
            batch = batch.holding(batch.values.astype(np.intp))
            logits, factor_sums = cls(bias, parameters[0], parameters[1:].T)._forward(
                batch
            )
            errors = sigmoid(logits) - labels[batch_indices]

            linear_grad, *interaction_terms = (
                np.bincount(
                    batch.values, np.repeat(errors * total, batch.lengths), num_features
                )
                for total in (1, *factor_sums)
            )
            gradients = [
                linear_grad,
                *(
                    term - factor * linear_grad
                    for term, factor in zip(interaction_terms, parameters[1:])
                ),
            ]
            batch_fractions = (
                np.bincount(batch.values, minlength=num_features) / feature_counts
            )
            for values, grad_sq_sum, gradient, (lr, penalty) in zip(
                parameters, grad_sq_sums, gradients, hyperparams
            ):
                gradient = gradient + penalty * batch_fractions * values
                grad_sq_sum += gradient**2
                values -= lr * gradient / np.sqrt(grad_sq_sum)
            bias_grad_sq_sum += errors.sum() ** 2
            bias -= WEIGHT_STEP * errors.sum() / np.sqrt(bias_grad_sq_sum)
        return cls(float(bias), parameters[0], parameters[1:].T)
