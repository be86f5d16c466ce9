"""Brute-force reference implementations, written directly from the algorithm definitions."""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence

import numpy as np


def outlier_factors(
    points: np.ndarray, n_neighbours: int = 20, squared: bool = False
) -> np.ndarray:
    """Compute local outlier factors from all pairwise distances, breaking ties by lowest index.

    `squared` ranks neighbours by squared distance, since the square root can round distinct
    distances to the same value.
    """
    k = min(n_neighbours, len(points) - 1)
    knn_indices = np.empty((len(points), k), int)
    knn_distances = np.empty((len(points), k))
    for i, point in enumerate(points):
        squared_distances = ((points - point) ** 2).sum(axis=1)
        squared_distances[i] = np.inf
        distances = np.sqrt(squared_distances)
        knn_indices[i] = (squared_distances if squared else distances).argsort(
            kind="stable"
        )[:k]
        knn_distances[i] = distances[knn_indices[i]]
    density = 1 / (
        np.maximum(knn_distances, knn_distances[:, -1][knn_indices]).mean(axis=1)
        + 1e-10
    )
    return density[knn_indices].mean(axis=1) / density


def forest_scores(points: np.ndarray, seed: int, n_trees: int = 200) -> np.ndarray:
    """Compute isolation forest anomaly scores using recursively built trees."""
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def average_path_length(n: int) -> float:
        return (
            2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def grow_tree(sample: np.ndarray, row_indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(sample.min(axis=0) < sample.max(axis=0))
        if depth >= math.log2(sample_size) or not len(splittable_features):
            path_lengths[row_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            mask = compare(points[row_indices, feature], threshold)
            grow_tree(
                sample[compare(sample[:, feature], threshold)],
                row_indices[mask],
                depth + 1,
            )

    for _ in range(n_trees):
        grow_tree(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / n_trees / average_path_length(sample_size))


def features(products: Sequence[dict]) -> np.ndarray:
    """Return the four standardised features. Each product must have a price and a purchase price."""
    raw = np.array(
        [
            (
                math.log(max(product["price"], 0.01)),
                math.log(max(product["purchase_price"], 0.01)),
                product["price"] / product["purchase_price"],
                math.log1p(max(product["total_sales"] or 0, 0)),
            )
            for product in products
        ]
    )
    return (raw - raw.mean(axis=0)) / raw.std(axis=0)


def flag_top_scores(scores: Sequence[float]) -> np.ndarray:
    return np.asarray(scores) > np.quantile(scores, 0.95)


def sigma_clip_stats(values: Sequence[float]) -> dict:
    """Return summary statistics for one group after iterative sigma clipping."""
    retained, passes = list(values), 0
    while len(retained) > 1:
        mean, max_deviation = (
            statistics.fmean(retained),
            3 * statistics.stdev(retained) + 1e-9,
        )
        inliers = [value for value in retained if abs(value - mean) <= max_deviation]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return {
        "n": len(values),
        "kept": len(retained),
        "passes": passes,
        "mean": statistics.fmean(retained),
        "std": statistics.stdev(retained) if len(retained) > 1 else None,
    }


def shapiro_wilk(values: Sequence[float]) -> float:
    """Compute the Shapiro-Wilk W statistic from the explicit vector of Royston's weights."""
    n, normal = len(values), statistics.NormalDist()
    scores = np.array(
        [normal.inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    weights = scores / np.linalg.norm(scores)
    weights[-1] += np.polyval(
        [-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], n**-0.5
    )
    weights[-2] += np.polyval(
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5
    )
    weights[:2] = -weights[:-3:-1]
    weights[2:-2] *= math.sqrt(1 - 2 * (weights[:2] ** 2).sum()) / np.linalg.norm(
        weights[2:-2]
    )
    return float(np.corrcoef(weights, sorted(values))[0, 1] ** 2)


def log_loss(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    return np.logaddexp(0, np.where(labels, -1, 1) * (design_matrix @ weights)).mean()


def min_log_loss(design_matrix: np.ndarray, labels: np.ndarray) -> float:
    """Approximate the minimum log loss of unregularised logistic regression by Newton's method."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = design_matrix.T @ (
            design_matrix * (probabilities * (1 - probabilities))[:, None]
        )
        gradient = design_matrix.T @ (labels - probabilities)
        weights += 0.5 * np.linalg.solve(
            hessian + 1e-6 * np.eye(len(weights)), gradient
        )
    return log_loss(design_matrix, labels, weights)


def rank_correlation(a: Sequence[float], b: Sequence[float]) -> float:
    return np.corrcoef(np.argsort(a).argsort(), np.argsort(b).argsort())[0, 1]
