"""A second-order factorization machine (Rendle, 2010) over sparse rows.

Each feature has a linear weight and a low-dimensional vector of latent factors. Pairwise
interactions are the inner product of two features' factors, so a pair can contribute more or less
than the sum of its weights.
"""

from dataclasses import dataclass

import numpy as np

from labstrata.llm.arrays import lengths_to_offsets

FACTORS = 4
STEPS = 600
BATCH_ROWS = 256
LEARNING_RATE = 0.05
WEIGHT_PENALTY = 0.1
FACTOR_PENALTY = 30.0


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``row_indices``, in the given order."""
        row_lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = lengths_to_offsets(row_lengths)
        entry_indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_indices] - offsets[:-1], row_lengths
        )
        return SparseRows(
            self.features[entry_indices], self.values[entry_indices], offsets
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, per-feature weights and an ``(n_factors, n_features)`` factor matrix."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return row probabilities and, per entry, the scaled factor sum of the rest of its row."""
        row_indices = rows.owners()
        scaled_factors = self.factors[:, rows.features] * rows.values
        factor_sums = np.array(
            [np.bincount(row_indices, factor, len(rows)) for factor in scaled_factors]
        )
        other_factor_sums = (
            factor_sums.reshape(len(scaled_factors), len(rows))[:, row_indices]
            - scaled_factors
        )
        contributions = (
            self.weights[rows.features] * rows.values
            + (scaled_factors * other_factor_sums).sum(axis=0) / 2
        )
        logits = self.bias + np.bincount(row_indices, contributions, len(rows))
        return (1 + np.tanh(logits / 2)) / 2, other_factor_sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean logistic loss with respect to bias, weights and factors."""
        probabilities, other_factor_sums = self._forward(rows)
        logit_grads = (probabilities - labels) / len(rows)
        entry_grads = logit_grads[rows.owners()] * rows.values
        n_features = len(self.weights)
        grads = np.array(
            [
                np.bincount(rows.features, g, n_features)
                for g in (entry_grads, *(other_factor_sums * entry_grads))
            ]
        )
        return [logit_grads.sum(), grads[0], grads[1:]]


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, n_features: int, n_factors: int = FACTORS
) -> FactorizationMachine:
    """Minimise the L2-regularised logistic loss with Adam. Training is deterministic."""
    rng = np.random.default_rng(0)
    prior_log_odds = np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)])
    model = FactorizationMachine(
        prior_log_odds,
        np.zeros(n_features),
        rng.normal(0, 0.01, (n_factors, n_features)),
    )
    if not len(rows.features):
        return model

    params = (model.bias, model.weights, model.factors)
    penalties = np.array([0, WEIGHT_PENALTY, FACTOR_PENALTY]) / len(rows)
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, STEPS + 1):
        batch_indices = rng.choice(len(rows), min(BATCH_ROWS, len(rows)), replace=False)
        grads = model.gradients(rows.take(batch_indices), labels[batch_indices])
        learning_rate = LEARNING_RATE * min(1, 2 - 2 * step / STEPS)
        for param, grad, penalty, (first_moment, second_moment) in zip(
            params, grads, penalties, moments
        ):
            grad = grad + penalty * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return model
