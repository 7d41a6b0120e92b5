"""Jobs that cluster location-year pairs by case volume and evaluate the clusters."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atalaya.models import kmeans
from atalaya.models.points import PROFILE_AXES, count_distinct_sites, year_profiles
from atalaya.models.silhouette import (
    compute_box_plot_stats,
    estimate_silhouettes,
    score_cluster_counts,
    add_silhouettes,
)
from atalaya.operators.grouping import add_bands
from atalaya.operators.tallies import Tallies
from atalaya.plans.inputs import read_file_incidents
from atalaya.runtime import resolve_output_folder
from atalaya.sinks.tables import write_table, write_tables

# Default initial centroids as standardized (year, total): four periods at low and high volume.
STANDING_CENTRES = [
    (year, cases) for cases in (-0.5, 1.5) for year in (-1.2, -0.4, 0.4, 1.2)
]

_PROFILE = ("departamento", "anio", "total")
_BOX_MEASURES = ("anio", "total", "silhouette")


def department_year_profiles(
    spark: SparkSession, data_dir: str, *, tallies: Tallies | None = None
) -> DataFrame:
    """Aggregate reports into one standardized point per department and year."""
    return year_profiles(
        tallies or read_file_incidents(spark, data_dir), "departamento"
    )


def _fit_and_score_clusters(points: DataFrame, k_values: Iterable[int]) -> DataFrame:
    assignments = kmeans.assign(
        points, PROFILE_AXES, kmeans.fit(points, PROFILE_AXES, k_values)
    )
    return add_silhouettes(assignments, PROFILE_AXES, "cluster", by=["k"]).drop(
        *PROFILE_AXES
    )


def cluster_count_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute silhouette scores for three to eight department-year clusters and flag the best k.

    Writes ``assignments``, with every point's cluster for each k.
    """
    scored = _fit_and_score_clusters(
        department_year_profiles(spark, data_dir), kmeans.CLUSTER_COUNTS
    )
    assignments = scored.filter(col("k").isin(*kmeans.CLUSTER_COUNTS))
    return score_cluster_counts(
        write_table(assignments, resolve_output_folder(spark, output), "assignments")
    )


def clustering_study(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    tallies: Tallies | None = None
) -> DataFrame:
    """Assign each department-year to a cluster, using the k with the best silhouette score.

    Writes ``labelled_profiles``, ``cluster_scores`` for every k, and ``cluster_summaries``.
    """
    output_dir = resolve_output_folder(spark, output)
    points = department_year_profiles(spark, data_dir, tallies=tallies)
    scored = _fit_and_score_clusters(points, kmeans.CLUSTER_COUNTS)
    scores = write_table(score_cluster_counts(scored), output_dir, "cluster_scores")
    best_assignments = scored.filter(
        col("k") == scores.filter("best").select("k").scalar()
    )
    labelled = best_assignments.select(*_PROFILE, "k", "cluster", "silhouette")
    summaries = compute_box_plot_stats(labelled, "cluster", _BOX_MEASURES)
    tables = write_tables(
        output_dir, labelled_profiles=labelled, cluster_summaries=summaries
    )
    return tables["labelled_profiles"]


def cluster_box_summary(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 8
) -> DataFrame:
    """Compute box plot statistics of year, total and silhouette for each department-year cluster.

    Writes the underlying cluster assignments to ``summarized_assignment``.
    """
    scored = _fit_and_score_clusters(department_year_profiles(spark, data_dir), [k])
    assignments = write_table(
        scored, resolve_output_folder(spark, output), "summarized_assignment"
    )
    return compute_box_plot_stats(assignments, "cluster", _BOX_MEASURES)


def municipality_year_clusters(
    spark: SparkSession, data_dir: str, k: int = 8
) -> DataFrame:
    """Cluster municipality-years and compute each point's distance to its centroid."""
    points = year_profiles(read_file_incidents(spark, data_dir), "cod_muni")
    assignments = kmeans.assign(
        points, PROFILE_AXES, kmeans.fit(points, PROFILE_AXES, [k])
    )
    return assignments.select("cod_muni", "anio", "total", "cluster", "distance")


def warm_start_clusters(
    spark: SparkSession,
    data_dir: str,
    centres: Sequence[Sequence[float]] = STANDING_CENTRES,
) -> DataFrame:
    """Cluster department-years from given centroids to keep cluster IDs stable across runs."""
    points = department_year_profiles(spark, data_dir)
    [clustering] = kmeans.run_lloyd(
        count_distinct_sites(points, PROFILE_AXES), PROFILE_AXES, [centres]
    )
    assignments = kmeans.assign(points, PROFILE_AXES, {len(centres): clustering})
    return assignments.select(*_PROFILE, "cluster", "distance")


def band_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute department-year silhouettes using volume bands, as a baseline for fitted clusters."""
    banded = add_bands(department_year_profiles(spark, data_dir))
    return add_silhouettes(banded, PROFILE_AXES, "band").select(
        *_PROFILE, "band", "silhouette"
    )


def approx_silhouette(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Estimate the mean silhouette score for each volume band of municipality-years."""
    banded = add_bands(year_profiles(read_file_incidents(spark, data_dir), "cod_muni"))
    return estimate_silhouettes(banded, PROFILE_AXES, "band", tolerance)
