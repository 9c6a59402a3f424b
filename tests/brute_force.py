"""Brute-force reference implementations for validating the distributed algorithms."""

import math

import numpy as np


def distance_km(start, end):
    """Return the great-circle distance using the arctangent formula, which stays accurate for antipodal points."""
    (lat1, lon1), (lat2, lon2) = map(math.radians, start), map(math.radians, end)
    east = math.cos(lat2) * math.sin(lon2 - lon1)
    north = math.cos(lat1) * math.sin(lat2) - math.sin(lat1) * math.cos(
        lat2
    ) * math.cos(lon2 - lon1)
    up = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(
        lon2 - lon1
    )
    return 6371 * math.atan2(math.hypot(east, north), up)


def squared_distances(points, other_points):
    return (
        (np.asarray(points)[:, None, :] - np.asarray(other_points)[None, :, :]) ** 2
    ).sum(axis=2)


def kmeans_cost(points, k):
    """Return the lowest cost across ten standard k-means++ fits."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            min_sq_distances = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [
                    centers,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        for _ in range(30):
            assignments = squared_distances(points, centers).argmin(axis=1)
            centers = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances(points, centers).min(axis=1).sum())
    return min(costs)


def assert_good_clustering(points, centers, max_drift=0.01, max_cost_ratio=1.1):
    """Assert that centers are sorted and near their cluster means, with a cost within ``max_cost_ratio`` of k-means++."""
    centers = np.asarray(centers)
    assert centers.tolist() == sorted(centers.tolist())
    sq_distances = squared_distances(points, centers)
    means = [
        points[sq_distances.argmin(axis=1) == cluster].mean(axis=0)
        for cluster in range(len(centers))
    ]
    assert np.linalg.norm(means - centers, axis=1).max() <= max_drift
    assert sq_distances.min(axis=1).sum() <= max_cost_ratio * kmeans_cost(
        points, len(centers)
    )


def assert_near_quantile(estimate, values, probability, relative_error=0.001):
    """Assert that the estimate's rank is within ``relative_error`` of the exact quantile's rank."""
    sorted_values, n = sorted(values), len(values)
    min_rank = math.floor((probability - relative_error) * n)
    max_rank = math.ceil((probability + relative_error) * n) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )
