"""Gradient descent optimizers for models trained in NumPy."""

import numpy as np

from tallyhouse.llm.arrays import put_rows

FIRST_MOMENT_DECAY = 0.9
SECOND_MOMENT_DECAY = 0.99


class Adam:
    """Adam optimizer (Kingma and Ba, 2015).

    Updates ``weights`` in place, changing each by at most about ``learning_rate`` per step.
    """

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilon terms keep the moments of zero-gradient weights from decaying into slow subnormal floats.
        self._mean += (1 - FIRST_MOMENT_DECAY) * (gradient + 1e-20 - self._mean)
        self._square += (1 - SECOND_MOMENT_DECAY) * (
            gradient * gradient + 1e-16 - self._square
        )
        step_size = (
            self._rate
            * (1 - SECOND_MOMENT_DECAY**self._steps) ** 0.5
            / (1 - FIRST_MOMENT_DECAY**self._steps)
        )
        self._weights -= step_size * self._mean / np.sqrt(self._square)


class RowRmsProp:
    """Sparse row-wise RMSProp. Updates selected rows of a large ``table`` in place, at no cost for the other rows.

    Each row's update is divided by the running root mean square of its own gradients.
    """

    def __init__(self, table: np.ndarray, learning_rate: float):
        self._table, self._rate = table, learning_rate
        self._moments = np.zeros((len(table), 2), table.dtype)

    def step(self, indices: np.ndarray, gradient: np.ndarray) -> None:
        """Update the rows at ``indices``, which must be unique. ``gradient`` has one row per index."""
        moments = SECOND_MOMENT_DECAY * self._moments.take(indices, axis=0)
        weights = self._table.take(indices, axis=0)
        (square_sum, normalizer), dim = moments.T, gradient.shape[1]
        square_sum += np.square(gradient) @ np.full(dim, 1 / dim, gradient.dtype)
        square_sum += 1e-16
        normalizer += 1
        updates = (
            (self._rate * np.sqrt(normalizer / square_sum))
            .repeat(dim)
            .reshape(gradient.shape)
        )
        weights -= np.multiply(updates, gradient, out=updates)
        put_rows(self._moments, indices, moments)
        put_rows(self._table, indices, weights)
