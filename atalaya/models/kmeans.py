"""K-means with multiple initializations or user-supplied initial centres.

MLlib's estimator uses one initialization per fit and does not accept initial centres, so ten runs
for each of six values of k would scan the points sixty times per iteration. Here all runs share
each pass: tasks aggregate points by nearest centre for every run at once, and only the partial sums
are collected to the driver. Initial centres are sampled from all points in similar shared passes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    element_at,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from atalaya.models.geometry import (
    kmeans_pp_weights,
    update_centres,
    find_nearest_centres,
    sums_by_cluster,
)
from atalaya.models.points import count_distinct_sites

STARTS = 10
MAX_ITERATIONS = 300
CLUSTER_COUNTS = range(3, 9)


@dataclass(frozen=True)
class Clustering:
    """The result of one k-means run.

    Points are assigned to the nearest centre in ``assigned_by``, and ``centres`` are the resulting
    cluster means; the two are equal unless the run hit the iteration limit. ``cost`` is the sum of
    squared distances to the means. ``numbers`` are the cluster IDs used in the output.
    """

    assigned_by: np.ndarray
    centres: np.ndarray
    cost: float
    empty_clusters: int
    numbers: tuple[int, ...]

    def numbered_along(self, axis: int) -> "Clustering":
        """Return a copy with cluster IDs ordered by the cluster means along ``axis``."""
        order = np.lexsort([*self.centres.T, self.centres[:, axis]])
        return replace(self, numbers=tuple(np.argsort(order).tolist()))

    def membership(self, feature_cols: Sequence[str]) -> Column:
        """Return a struct of a point's ``cluster`` and its ``distance`` to that cluster's centre."""
        distances = _squared_distances(feature_cols, self.assigned_by)
        nearest_pos = array_position(distances, array_min(distances)).cast("int")
        return struct(
            element_at(lit(list(self.numbers)), nearest_pos).alias("cluster"),
            sqrt(
                element_at(_squared_distances(feature_cols, self.centres), nearest_pos)
            ).alias("distance"),
        )


def _squared_distances(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    distances = (
        " + ".join(
            f"pow(`{axis}` - ({value!r}D), 2)"
            for axis, value in zip(feature_cols, centre)
        )
        for centre in centres.tolist()
    )
    return expr(f"array({', '.join(distances)})")


def _collect_batch_summaries(
    sites: DataFrame, summarize: Callable[[np.ndarray], np.ndarray], num_cols: int
) -> list[np.ndarray]:
    """Reduce each batch of sites to a small matrix of ``num_cols`` columns and collect the results."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summary = summarize(np.column_stack(batch.columns).astype(float))
            yield pa.record_batch({"summary": [summary.tobytes()]})

    rows = sites.mapInArrow(reduce_batches, "summary binary").collect()
    return [np.frombuffer(row.summary).reshape(-1, num_cols) for row in rows]


def _compute_cluster_sums(
    sites: DataFrame, runs: dict[int, tuple[np.ndarray | None, np.ndarray]]
) -> dict[int, np.ndarray]:
    """Aggregate weighted points for all runs in one pass, given their previous and current centres.

    Returns, per run and cluster: the total weight, the weighted sums of each coordinate and of the
    squared distances to the centre, and the total weight of reassigned points.
    """

    def compute_partial_sums(batch: np.ndarray) -> np.ndarray:
        weights = batch[:, 0]
        points = batch[:, 1:]
        run_sums = []
        for previous, centres in runs.values():
            assignments = find_nearest_centres(points, centres)
            reassigned = assignments != (
                -1 if previous is None else find_nearest_centres(points, previous)
            )
            costs = ((points - centres[assignments]) ** 2).sum(axis=1)
            values = np.column_stack([points, costs, reassigned])
            run_sums.append(sums_by_cluster(assignments, len(centres), weights, values))
        return np.vstack(run_sums)

    partial_sums = _collect_batch_summaries(
        sites, compute_partial_sums, len(sites.columns) + 2
    )
    end_offsets = np.cumsum([len(centres) for _, centres in runs.values()])
    return (
        dict(zip(runs, np.split(sum(partial_sums), end_offsets)))
        if partial_sums
        else {}
    )


def run_lloyd(
    sites: DataFrame,
    feature_cols: Sequence[str],
    starts: Sequence[Sequence[Sequence[float]]],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each initialization until convergence or ``max_iterations``.

    ``sites`` comes from ``count_distinct_sites``. Cluster IDs follow the initial centres' order.
    """
    runs = {run: (None, np.array(centres, float)) for run, centres in enumerate(starts)}
    results = [
        Clustering(centres, centres, 0.0, len(centres), tuple(range(len(centres))))
        for _, centres in runs.values()
    ]
    weighted_points = sites.select("weight", *feature_cols)
    for _ in range(max_iterations):
        if not runs:
            break
        unconverged = {}
        for run, sums in _compute_cluster_sums(weighted_points, runs).items():
            centres = runs[run][1]
            means = update_centres(centres, sums[:, :-2])
            weights = sums[:, 0]
            costs = sums[:, -2]
            reassigned = sums[:, -1]
            # Moving a centre to the mean lowers the cost by cluster weight times the squared shift.
            cost = max(
                float(costs.sum() - weights @ ((means - centres) ** 2).sum(axis=1)), 0.0
            )
            num_empty = int((weights == 0).sum())
            results[run] = Clustering(
                centres, means, cost, num_empty, results[run].numbers
            )
            if reassigned.any():
                unconverged[run] = (centres, means)
        runs = unconverged
    return results


def _sample_next_centres(
    sites: DataFrame, feature_cols: list[str], chosen_centres: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the next k-means++ centre for every run in one pass, given its ``chosen_centres``.

    Each site's priority is its sampling weight divided by an exponential variate derived from a
    hash of its coordinates. Taking the maximum gives a weighted sample independent of partitioning.
    """
    num_runs, step = chosen_centres.shape[:2]
    hash_cols = [
        xxhash64(*feature_cols, lit(f"{seed} {run} {step}")) for run in range(num_runs)
    ]

    def sample_batch(batch: np.ndarray) -> np.ndarray:
        weights = batch[:, 0]
        points = batch[:, 1:-num_runs]
        hashes = batch[:, -num_runs:]
        sampling_weights = np.column_stack(
            [kmeans_pp_weights(points, weights, centres) for centres in chosen_centres]
        )
        priorities = sampling_weights / -np.log(hashes / 2**64 + 0.5)
        return np.column_stack(
            [priorities.max(axis=0), points[priorities.argmax(axis=0)]]
        )

    hashed_sites = sites.select("weight", *feature_cols, *hash_cols)
    candidates = np.array(
        _collect_batch_summaries(hashed_sites, sample_batch, 1 + len(feature_cols))
    )
    return candidates[candidates[:, :, 0].argmax(axis=0), np.arange(num_runs), 1:]


def _draw_starts(
    sites: DataFrame,
    feature_cols: list[str],
    k_values: list[int],
    starts: int,
    seed: int,
) -> list[np.ndarray]:
    """Sample initial centres for each k. Smaller k values reuse a prefix of the largest sample."""
    chosen_centres = np.empty((starts, 0, len(feature_cols)))
    for _ in range(max(k_values)):
        chosen_centres = np.hstack(
            [
                chosen_centres,
                _sample_next_centres(sites, feature_cols, chosen_centres, seed)[
                    :, None
                ],
            ]
        )
    return [centres[:k] for k in k_values for centres in chosen_centres]


def _append_farthest_site(
    sites: DataFrame, feature_cols: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    min_sq_distance = array_min(_squared_distances(feature_cols, centres))
    return np.vstack(
        [
            centres,
            sites.orderBy(min_sq_distance.desc(), *feature_cols)
            .select(*feature_cols)
            .first(),
        ]
    )


def fit(
    points: DataFrame,
    feature_cols: Sequence[str],
    k_values: Iterable[int] = CLUSTER_COUNTS,
    starts: int = STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 42,
) -> dict[int, Clustering]:
    """Return the best run for each k, ranked by fewest empty clusters and then lowest cost.

    Cluster IDs are ordered along the last axis. Each k is capped at the number of distinct points.
    """
    sites = count_distinct_sites(points, feature_cols)
    num_sites = sites.count()
    if not num_sites:
        return {}
    feasible_ks = sorted({min(k, num_sites) for k in k_values})
    initial_centres = _draw_starts(sites, list(feature_cols), feasible_ks, starts, seed)
    results = run_lloyd(sites, feature_cols, initial_centres, max_iterations)
    best = {}
    for i, k in enumerate(feasible_ks):
        candidates = results[i * starts : (i + 1) * starts]
        best[k] = min(
            candidates, key=lambda result: (result.empty_clusters, result.cost)
        )
        if k - 1 in best and best[k].cost > best[k - 1].cost:
            # An extra centre can always lower the cost, so every run hit a poor local minimum.
            extended_centres = _append_farthest_site(
                sites, feature_cols, best[k - 1].centres
            )
            best[k] = run_lloyd(
                sites, feature_cols, [extended_centres], max_iterations
            )[0]
    return {k: clustering.numbered_along(-1) for k, clustering in best.items()}


def assign(
    points: DataFrame, feature_cols: Sequence[str], clusterings: dict[int, Clustering]
) -> DataFrame:
    """Return one row per point and clustering, with its ``k``, ``cluster`` and ``distance``."""
    memberships = [
        struct(lit(k), clustering.membership(feature_cols))
        for k, clustering in clusterings.items()
    ]
    schema = "array<struct<k: int, _member: struct<cluster: int, distance: double>>>"
    return points.select("*", inline(array(*memberships).cast(schema))).select(
        *points.columns, "k", "_member.*"
    )
