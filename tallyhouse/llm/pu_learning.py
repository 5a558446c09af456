"""A linear positive-unlabelled (PU) classifier trained with the non-negative risk estimator of Kiryo et al. (2017).

Unlabelled examples are positive with a known class prior. The negative risk is therefore estimated as the loss from
treating all unlabelled examples as negative, minus the prior-weighted contribution of the positives among them. An
estimate below zero indicates overfitting, in which case training takes a gradient ascent step instead.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.optimizer import Adam


@dataclass(frozen=True)
class SparseRows:
    """A sparse COO matrix of ``count`` examples, with the ``row``, ``column`` and ``value`` of each nonzero entry."""

    count: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        margins = np.bincount(self.row, self.value * weights[self.column], self.count)
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def mean_gradient(self, margin_grads: np.ndarray, weight_count: int) -> np.ndarray:
        """Return the gradient of the mean loss with respect to the weights, given per-example margin gradients."""
        return (
            np.bincount(self.column, self.value * margin_grads[self.row], weight_count)
            / self.count
        )


@dataclass(frozen=True)
class RiskMinimizer:
    """Minimizes the PU risk under the sigmoid loss, weighting false negatives by ``miss_cost``.

    The last weight is the bias. All other weights are L2-regularized with strength ``penalty``.
    """

    miss_cost: float = 3.0
    penalty: float = 2e-5
    steps: int = 200
    rate: float = 0.1

    def fit(
        self,
        positives: SparseRows,
        unlabelled: SparseRows,
        prior: float,
        initial_weights: np.ndarray,
    ) -> np.ndarray:
        weights = initial_weights.copy()
        optimizer = Adam(weights, self.rate)
        for _ in range(self.steps):
            positive_probs = positives.probabilities(weights)
            unlabelled_probs = unlabelled.probabilities(weights)
            positive_grad = prior * positives.mean_gradient(
                positive_probs * (1 - positive_probs), len(weights)
            )
            negative_grad = (
                unlabelled.mean_gradient(
                    unlabelled_probs * (1 - unlabelled_probs), len(weights)
                )
                - positive_grad
            )
            negative_risk = unlabelled_probs.mean() - prior * positive_probs.mean()
            gradient = (
                negative_grad - self.miss_cost * positive_grad
                if negative_risk >= 0
                else -negative_grad
            )
            optimizer.step(gradient + self.penalty * np.append(weights[:-1], 0))
        return weights
