"""Isolation forest for anomaly detection: outliers take fewer random splits to isolate than inliers.

See Liu, Ting and Zhou, "Isolation forest", 2008. Trees are stored as arrays in heap order, so traversal
is vectorized over all trees and all rows in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def expected_depth(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_rows` rows."""
    return (
        2 * (np.log(n_rows - 1) + np.euler_gamma - (n_rows - 1) / n_rows)
        if n_rows > 2
        else max(n_rows - 1, 0)
    )


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees in which node n routes a row to 2n + 1 if its `feature` exceeds `threshold`, else to 2n.

    Rows that reach a leaf continue left to the last level, which stores `path_length` normalized by the expected depth.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, trees: int = 200, rows_per_tree: int = 256, seed: int = 0
    ) -> IsolationForest:
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(rows))
        max_depth = max(sample_size - 1, 1).bit_length()
        shape = trees, 1 << max_depth
        forest = cls(np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape))

        def build_subtree(tree: int, node: int, samples: np.ndarray) -> None:
            depth = node.bit_length() - 1
            low = samples.min(axis=0)
            high = samples.max(axis=0)
            splittable_features = np.flatnonzero(low < high)
            if depth == max_depth or not len(splittable_features):
                leaf = (node << max_depth - depth) - (1 << max_depth)
                forest.path_length[tree, leaf] = (
                    depth + expected_depth(len(samples))
                ) / expected_depth(sample_size)
                return
            feature = splittable_features[rng.integers(len(splittable_features))]
            threshold = min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high[feature], -np.inf),
            )
            forest.feature[tree, node], forest.threshold[tree, node] = (
                feature,
                threshold,
            )
            right_mask = samples[:, feature] > threshold
            build_subtree(tree, 2 * node, samples[~right_mask])
            build_subtree(tree, 2 * node + 1, samples[right_mask])

        for tree in range(trees if sample_size > 1 else 0):
            build_subtree(
                tree, 1, rows[rng.choice(len(rows), sample_size, replace=False)]
            )
        return forest

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score in [0, 1]. Inliers score about 0.5 or less; shorter paths score higher."""
        trees, width = self.feature.shape
        node = np.ones((len(rows), trees), np.int64)
        tree_offsets = np.arange(trees) * width
        row_offsets = np.arange(len(rows))[:, None] * rows.shape[1]
        for _ in range(width.bit_length() - 1):
            flat_idx = tree_offsets + node
            node = 2 * node + (
                rows.take(row_offsets + self.feature.take(flat_idx))
                > self.threshold.take(flat_idx)
            )
        return np.exp2(-self.path_length.take(tree_offsets + node - width).mean(axis=1))
