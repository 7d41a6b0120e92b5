"""The array arithmetic that clustering does inside its tasks."""

import sys

import numpy as np
from pyspark import cloudpickle

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A matrix with a row for each point and a column for each of the others."""
    return sum(
        np.subtract.outer(own, other) ** 2 for own, other in zip(points.T, others.T)
    )


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centre; ties go to the lowest."""
    return squared_distances(points, centres).argmin(axis=1)


def sums_by_cluster(
    clusters: np.ndarray, k: int, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """A row for each of k clusters: its weight, then the weighted sum of each column of values."""
    columns = [weights, *(weights * column for column in values.T)]
    return np.column_stack(
        [np.bincount(clusters, column, minlength=k) for column in columns]
    )


def update_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each centre at the mean given by ``sums_by_cluster``; a centre without points stays."""
    weights = sums[:, :1]
    return np.divide(sums[:, 1:], weights, out=centres.copy(), where=weights > 0)


def kmeans_pp_weights(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """How likely k-means++ (Arthur and Vassilvitskii, 2007) makes each point the next centre."""
    return (
        weights * squared_distances(points, centres).min(axis=1)
        if len(centres)
        else weights
    )
