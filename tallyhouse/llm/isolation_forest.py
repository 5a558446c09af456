"""Isolation forest (Liu, Ting and Zhou, 2008), which detects anomalies by how few random splits isolate them.

Each tree is fitted on a small subsample, because similar anomalies mask each other in larger samples.
"""

from dataclasses import dataclass

import numpy as np


def average_path_length(sample_size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``sample_size`` points."""
    return (
        2 * (np.log(sample_size - 1) + np.euler_gamma - (sample_size - 1) / sample_size)
        if sample_size > 2
        else max(sample_size - 1.0, 0.0)
    )


@dataclass(frozen=True)
class IsolationForest:
    """Isolation forest stored as arrays with one row per tree, in binary heap layout.

    Node ``n`` routes a point to ``2n + 1`` if its feature value exceeds the split threshold in ``cuts``, and to ``2n``
    otherwise. Nodes that do not split have an infinite threshold.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    points_per_tree: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        trees: int = 512,
        points_per_tree: int = 16,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on a random subsample of ``points``. Subsamples must have at least two points."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        shape = (trees, 1 << (sample_size - 1).bit_length())
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            sample_size,
        )
        for tree in range(trees):
            forest._grow(tree, 1, rng.choice(points, sample_size, replace=False), rng)
        return forest

    @property
    def _height(self) -> int:
        return (self.points_per_tree - 1).bit_length()

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self._height or not len(splittable_features):
            leaf = (node << self._height - depth) - (1 << self._height)
            self.path_lengths[tree, leaf] = depth + average_path_length(len(points))
            return
        feature = self.features[tree, node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        values = points[:, feature]
        threshold = self.cuts[tree, node] = rng.uniform(values.min(), values.max())
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)

    def _path_lengths_of(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))[:, None]
        trees = np.arange(len(self.cuts))
        nodes = np.ones((len(points), len(trees)), np.int32)
        for _ in range(self._height):
            nodes = 2 * nodes + (
                points[rows, self.features[trees, nodes]] > self.cuts[trees, nodes]
            )
        return self.path_lengths[trees, nodes - (1 << self._height)]

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Inliers score below about 0.5."""
        return 2 ** (
            -self._path_lengths_of(points).mean(axis=1)
            / average_path_length(self.points_per_tree)
        )

    def thinned(
        self, points: np.ndarray, is_anomaly: np.ndarray, trees: int = 64
    ) -> "IsolationForest":
        """Return a forest pruned to the ``trees`` trees that best separate labeled anomalies from benign outliers.

        Trees are selected greedily. Each step upweights the points in each class that the selected trees score worst.
        """
        path_lengths = self._path_lengths_of(points)
        path_lengths -= path_lengths.mean(axis=0)
        signs = np.where(is_anomaly, -1.0, 1.0)
        selected = []
        total_lengths = np.zeros(len(points))
        for _ in range(trees):
            sample_weights = np.exp(
                -signs * total_lengths / max(len(selected), 1) ** 0.5
            )
            sample_weights /= np.bincount(is_anomaly, sample_weights)[
                is_anomaly.astype(int)
            ]
            selected.append(np.argmax(signs * sample_weights @ path_lengths))
            total_lengths += path_lengths[:, selected[-1]]
        return IsolationForest(
            self.features[selected],
            self.cuts[selected],
            self.path_lengths[selected],
            self.points_per_tree,
        )
