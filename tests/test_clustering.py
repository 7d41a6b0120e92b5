"""Tests comparing clusters and silhouette scores with brute-force calculations over all points."""

import numpy as np
import pandas as pd
import pytest

from atalaya.models import kmeans, silhouette
from atalaya.models.points import PROFILE_AXES, count_distinct_sites, summarize_sites
from atalaya.plans import clustering
from atalaya.plans.inputs_sql import FILE_ROWS, TOTAL
from atalaya.sinks.tables import read_table
from tests.compare import collect_sorted_rows, run_sql
from tests.made_up import make_incident, write_inputs

FEATURE_COLUMNS = ["x", "y"]


def _standardize_features(profiles: pd.DataFrame) -> np.ndarray:
    features = profiles[["anio", "total"]]
    return ((features - features.mean()) / features.std()).fillna(0).to_numpy()


def _pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def _silhouette_scores(points: np.ndarray, labels) -> np.ndarray:
    labels, scores = np.asarray(labels), []
    masks = {label: labels == label for label in set(labels)}
    for point, point_label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        inter_cluster_distances = [
            distances[mask].mean()
            for label, mask in masks.items()
            if label != point_label
        ]
        if not inter_cluster_distances or masks[point_label].sum() == 1:
            scores.append(0.0)
            continue
        a = distances[masks[point_label]].sum() / (masks[point_label].sum() - 1)
        b = min(inter_cluster_distances)
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.array(scores)


def _assert_converged(profiles: pd.DataFrame, k: int) -> np.ndarray:
    """Assert clusters are ordered by mean total and points use the nearest centroid; return the distances."""
    assert sorted(set(profiles.cluster)) == list(range(k))
    assert profiles.groupby("cluster").total.mean().is_monotonic_increasing
    points = _standardize_features(profiles)
    centroids = np.array(
        [points[profiles.cluster == cluster].mean(axis=0) for cluster in range(k)]
    )
    distances = _pairwise_distances(points, centroids)
    assigned_distances = distances[np.arange(len(points)), profiles.cluster]
    assert assigned_distances == pytest.approx(distances.min(axis=1))
    return assigned_distances


def _make_blobs(spark, points_per_blob: int):
    noise = np.random.default_rng(5).normal(size=(4 * points_per_blob, 2))
    centroids = np.repeat(
        [[0, 0], [30, 10], [0, 40], [30, 70]], points_per_blob, axis=0
    )
    points = pd.DataFrame(centroids + noise, columns=FEATURE_COLUMNS).assign(
        blob=np.repeat(range(4), points_per_blob)
    )
    return spark.createDataFrame(points)


def test_scores_match_stored_assignments(spark, data_dir, tmp_path):
    scores = clustering.cluster_count_scores(spark, data_dir, str(tmp_path)).toPandas()
    scores = scores.set_index("k").sort_index()
    assert (
        list(scores.index) == list(range(3, 9)) and scores.cost.is_monotonic_decreasing
    )
    assert list(scores.index[scores.best]) == [scores.mean_silhouette.idxmax()]
    for k, profiles in (
        read_table(spark, str(tmp_path), "assignments").toPandas().groupby("k")
    ):
        mean_silhouette = _silhouette_scores(
            _standardize_features(profiles), profiles.cluster
        ).mean()
        expected = [
            len(profiles),
            (_assert_converged(profiles, k) ** 2).sum(),
            mean_silhouette,
        ]
        assert list(
            scores.loc[k, ["points", "cost", "mean_silhouette"]]
        ) == pytest.approx(expected)


def test_clustering_study_labels_every_profile_using_best_k(spark, data_dir, tmp_path):
    profiles = clustering.clustering_study(spark, data_dir, str(tmp_path)).toPandas()
    [k] = set(profiles.k)
    assert len(profiles) == clustering.department_year_profiles(spark, data_dir).count()
    _assert_converged(profiles, k)
    expected = _silhouette_scores(_standardize_features(profiles), profiles.cluster)
    assert profiles.silhouette.to_numpy() == pytest.approx(expected)
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "cluster_scores").filter("best"), "k"
    ) == [(k,)]
    assert read_table(spark, str(tmp_path), "cluster_summaries").count() == 3 * k


def test_points_and_clusters_are_independent_of_partitioning(
    spark, small_dir, configure
):
    results = []
    for coalesce_enabled in ("true", "false"):
        configure({"spark.sql.adaptive.coalescePartitions.enabled": coalesce_enabled})
        points_df = clustering.department_year_profiles(spark, small_dir)
        assigned_df = kmeans.assign(
            points_df, PROFILE_AXES, kmeans.fit(points_df, PROFILE_AXES)
        )
        results.append(collect_sorted_rows(assigned_df.drop("distance")))
    assert results[0] == results[1]


def test_box_plot_stats_match_stored_assignment(spark, data_dir, tmp_path):
    summaries = collect_sorted_rows(
        clustering.cluster_box_summary(spark, data_dir, str(tmp_path))
    )
    profiles = read_table(spark, str(tmp_path), "summarized_assignment").toPandas()
    _assert_converged(profiles, 8)
    assert len(summaries) == 24
    for cluster, measure, *stats in summaries:
        values = profiles[measure][profiles.cluster == cluster]
        expected = [
            len(values),
            *np.percentile(values, [0, 25, 50, 75, 100]),
            values.mean(),
        ]
        assert stats == pytest.approx(expected)


def test_municipality_clusters_converge(spark, data_dir):
    profiles = clustering.municipality_year_clusters(spark, data_dir).toPandas()
    assert profiles.distance.to_numpy() == pytest.approx(_assert_converged(profiles, 8))


def test_warm_start_matches_reference_lloyd_iterations(
    spark, data_dir, many_partitions
):
    profiles = clustering.warm_start_clusters(spark, data_dir).toPandas()
    points = _standardize_features(profiles)
    centroids = np.array(clustering.STANDING_CENTRES)
    for _ in range(300):
        labels = _pairwise_distances(points, centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    assert list(profiles.cluster) == list(labels)
    assert list(profiles.distance) == pytest.approx(
        _pairwise_distances(points, centroids).min(axis=1)
    )


def test_points_keep_last_assignment_at_max_iterations(spark):
    points_df = spark.createDataFrame([(0.0,), (2.0,), (10.0,)], "x double")
    [model] = kmeans.run_lloyd(
        count_distinct_sites(points_df, ["x"]), ["x"], [[[0], [3], [99]]], 1
    )
    assigned_df = kmeans.assign(points_df, ["x"], {3: model})
    assert collect_sorted_rows(assigned_df.drop("k")) == [
        (0, 0, 0),
        (2, 1, 4),
        (10, 1, 4),
    ]
    assert (model.cost, model.centres[2, 0]) == (32, 99)


def test_initial_centroids_are_sampled_from_all_sites_by_weight_and_distance(spark):
    points_df = spark.createDataFrame([(0.0,)] * 6 + [(1.0,), (100.0,)], "x double")
    sites_df = count_distinct_sites(points_df, ["x"])
    centroids = np.array(kmeans._draw_starts(sites_df, ["x"], [3], 80, 1))[:, :, 0]
    assert (np.sort(centroids) == [0, 1, 100]).all() and 100 not in centroids[:, 2]
    assert (centroids[:, 0] == 0).mean() == pytest.approx(0.75, abs=0.15)
    single_partition_centroids = kmeans._draw_starts(
        sites_df.coalesce(1), ["x"], [3], 80, 1
    )
    assert np.array_equal(np.array(single_partition_centroids)[:, :, 0], centroids)


def test_recovers_synthetic_clusters(spark, many_partitions):
    points_df = _make_blobs(spark, 100)
    assigned_df = kmeans.assign(
        points_df,
        FEATURE_COLUMNS,
        kmeans.fit(points_df, FEATURE_COLUMNS, [3, 4, 5], starts=4),
    )
    scored_df = silhouette.add_silhouettes(
        assigned_df, FEATURE_COLUMNS, "cluster", by=["k"]
    )
    assert collect_sorted_rows(
        silhouette.score_cluster_counts(scored_df).filter("best"), "k"
    ) == [(4,)]
    assert assigned_df.filter("k = 4 AND cluster = blob").count() == 400


def test_cost_does_not_increase_with_k_despite_poor_initialization(spark, monkeypatch):
    points_df = spark.createDataFrame(
        [(x,) for x in (0.0, 1.0, 2.0, 100.0, 200.0)], "x double"
    )
    poor_initial_centroids = [[[1], [100], [200]], [[0], [1], [2], [150]]]
    monkeypatch.setattr(kmeans, "_draw_starts", lambda *_: poor_initial_centroids)
    models = kmeans.fit(points_df, ["x"], [3, 4], starts=1)
    assert models[4].cost < models[3].cost


@pytest.mark.parametrize("distinct", [0, 1, 4])
def test_fewer_distinct_points_than_clusters(spark, tmp_path, distinct):
    rows = [
        make_incident(departamento=str(n), cantidad=n // 2) for n in range(2 * distinct)
    ]
    input_dir = write_inputs(tmp_path, incidents=rows)
    assert clustering.clustering_study(spark, input_dir).count() == 2 * distinct
    assert clustering.warm_start_clusters(spark, input_dir).count() == 2 * distinct
    assert clustering.cluster_box_summary(spark, input_dir).count() == 3 * distinct
    scores_df = clustering.cluster_count_scores(spark, input_dir)
    assert collect_sorted_rows(scores_df, "k") == [(k,) for k in range(3, distinct + 1)]


def test_site_summary_is_bounded_and_preserves_total_weight(spark):
    points_df = (
        _make_blobs(spark, 200)
        .select(*FEATURE_COLUMNS)
        .union(spark.createDataFrame([(1e5, 1e5)], FEATURE_COLUMNS))
    )
    cells = summarize_sites(
        count_distinct_sites(points_df, FEATURE_COLUMNS), FEATURE_COLUMNS, 100
    ).toPandas()
    assert 25 <= len(cells) <= 100 and cells.weight.sum() == 801
    assert cells.weight @ cells.x == pytest.approx(points_df.toPandas().x.sum())


def test_silhouettes_are_exact_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "BLOCK_SITES", 3)
    rng = np.random.default_rng(2)
    points = pd.DataFrame(
        rng.integers(0, 4, (80, 2)).astype(float), columns=FEATURE_COLUMNS
    )
    points["group"] = [*rng.choice(["a", "b", "c"], 79).tolist(), "alone"]
    scored = silhouette.add_silhouettes(
        spark.createDataFrame(points), FEATURE_COLUMNS, "group"
    ).toPandas()
    expected = _silhouette_scores(scored[FEATURE_COLUMNS].to_numpy(), scored.group)
    assert len(scored) == 80 and scored.silhouette.to_numpy() == pytest.approx(expected)


@pytest.mark.parametrize("cells", [4, 4096])
def test_approx_silhouettes_are_within_tolerance(spark, data_dir, monkeypatch, cells):
    monkeypatch.setattr(silhouette, "_FIRST_GRID_CELLS", cells)
    sql = f"WITH {FILE_ROWS} SELECT cod_muni, anio, {TOTAL} FROM file_rows GROUP BY ALL"
    profiles = run_sql(data_dir, sql).to_pandas()
    thresholds = np.quantile(profiles.total, [0.33, 0.66], method="inverted_cdf")
    bands = np.array(["Bajo", "Medio", "Alto"])[
        np.searchsorted(thresholds, profiles.total)
    ]
    exact_scores_by_band = pd.Series(
        _silhouette_scores(_standardize_features(profiles), bands)
    ).groupby(bands)
    expected = [
        (band, len(scores), pytest.approx(scores.mean(), abs=0.02))
        for band, scores in exact_scores_by_band
    ]
    assert (
        collect_sorted_rows(clustering.approx_silhouette(spark, data_dir)) == expected
    )
