"""Cluster students by their rates of unexcused absence, other absence and tardiness."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tallywright.attendance.marts import IS_RATED
from tallywright.functions.literals import array, literal, literal_array
from tallywright.models.fitted import ModelOutput, create_parameter_table
from tallywright.operators.frames import descending, extend, project, summarize
from tallywright.sources.scratch import materialize

SHARE_FEATURES = {
    "unexcused_share": "days_unexcused / days_enrolled",
    "other_absence_share": "(days_absent - days_unexcused) / days_enrolled",
    "tardy_share": "days_tardy / days_enrolled",
}

_CONVERGENCE_TOLERANCE = 1e-6
_MAX_ROUNDS = 300

Point = Sequence[float]


def cluster_students(summary: DataFrame, n_clusters: int = 4) -> ModelOutput:
    """Cluster rated students with k-means, numbering clusters from lowest to highest total absence and tardiness.

    The ``centres`` detail table has each cluster's mean shares and size.
    """
    students = materialize(
        project(summary.filter(IS_RATED), "student_id", **SHARE_FEATURES),
        "attendance_points",
    )
    # Shares are ratios of day counts, so there are far fewer distinct points than students.
    points = materialize(
        summarize(students, list(SHARE_FEATURES), students="count(*)"),
        "distinct_points",
    )
    centroids = [tuple(point) for point in points.drop("students").take(n_clusters + 1)]
    if len(centroids) > n_clusters:
        centroids = _k_means(points, n_clusters)
    else:
        n_clusters = len(centroids)

    centroids, clusters = _settle(points, centroids, n_clusters)
    clusters.sort(key=lambda cluster: (sum(cluster.centre), cluster.centre))
    # Centroid indices are listed in sorted cluster order, so an index's position in the array gives its group_id.
    cluster_order_expr = (
        f"CAST({literal_array(cluster.seed for cluster in clusters)} AS ARRAY<BIGINT>)"
    )
    assignments_df = extend(
        students,
        group_id=f"CAST(array_position({cluster_order_expr}, {_build_nearest_centroid_expr(centroids)}) - 1 AS INT)",
        distance=f"{_build_distances_expr([cluster.centre for cluster in clusters])}[group_id]",
    )
    centres_df = create_parameter_table(
        summary.sparkSession,
        [
            (group_id, cluster.students, *cluster.centre)
            for group_id, cluster in enumerate(clusters)
        ],
        f"group_id INT, students BIGINT, {', '.join(f'{share} DOUBLE' for share in SHARE_FEATURES)}",
    )
    return ModelOutput(assignments_df, {"centres": centres_df})


def _k_means(points: DataFrame, n_clusters: int) -> list[Point]:
    features_df = points.select(
        array_to_vector(expr(array(SHARE_FEATURES))).alias("features"), "students"
    )
    model = KMeans(
        k=n_clusters,
        weightCol="students",
        maxIter=_MAX_ROUNDS,
        tol=_CONVERGENCE_TOLERANCE,
        seed=1,
    ).fit(features_df)
    return [centre.tolist() for centre in model.clusterCenters()]


def _settle(
    points: DataFrame, centroids: list[Point], n_clusters: int
) -> tuple[list[Point], list[Row]]:
    """Return converged centroids with no empty clusters, along with their :func:`_compute_cluster_stats`.

    The k-means output nearly always qualifies already. If a cluster is empty, it is reseeded with the point
    farthest from its nearest centroid, and the centroids are updated until they converge again.
    """
    for _ in range(_MAX_ROUNDS):
        clusters = _compute_cluster_stats(points, centroids)
        if len(clusters) == n_clusters and all(
            math.dist(centroids[cluster.seed], cluster.centre) <= _CONVERGENCE_TOLERANCE
            for cluster in clusters
        ):
            return centroids, clusters
        centroids = [cluster.centre for cluster in clusters]
        if len(centroids) < n_clusters:
            farthest_points = points.orderBy(
                *descending(f"array_min({_build_distances_expr(centroids)})")
            )
            centroids.append(tuple(farthest_points.selectExpr(*SHARE_FEATURES).first()))
    raise RuntimeError(f"The groups did not come to rest in {_MAX_ROUNDS} rounds.")


def _build_distances_expr(centres: Sequence[Point]) -> str:
    def build_distance_expr(centre: Point) -> str:
        squared_diffs = (
            f"pow({share} - {literal(value)}, 2)"
            for share, value in zip(SHARE_FEATURES, centre, strict=True)
        )
        return f"sqrt({' + '.join(squared_diffs)})"

    return f"CAST({array(map(build_distance_expr, centres))} AS ARRAY<DOUBLE>)"


def _build_nearest_centroid_expr(centroids: Sequence[Point]) -> str:
    return f"array_position({_build_distances_expr(centroids)}, array_min({_build_distances_expr(centroids)})) - 1"


def _compute_cluster_stats(points: DataFrame, centroids: Sequence[Point]) -> list[Row]:
    """Return the centroid index (``seed``), mean (``centre``) and size (``students``) of each non-empty cluster."""
    mean_expr = array(
        f"sum({share} * students) / sum(students)" for share in SHARE_FEATURES
    )
    return summarize(
        points,
        [f"{_build_nearest_centroid_expr(centroids)} AS seed"],
        centre=mean_expr,
        students="sum(students)",
    ).collect()
