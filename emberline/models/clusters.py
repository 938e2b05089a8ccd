"""K-means clustering of sensors by temperature mean and standard deviation.

Clusters are initialised from quantiles of mean temperature rather than random centroids, so the
result does not depend on input partitioning and can only improve on the quantile split. Each
iteration is one aggregation over the sensor profiles, which returns a row per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from emberline.functions.labels import PLAUSIBLE_RANGE
from emberline.functions.values import round_for_comparison, named
from emberline.plans.scratch import materialize

Centroid = tuple[float, float]
PROFILE_COLUMNS = ("sensor_id", "mean_temp", "stddev_temp")
COLDEST, HOTTEST = PLAUSIBLE_RANGE
GRID_DECIMALS = 3
MAX_ITERATIONS = 1_000


def cluster_profiles(
    profiles: DataFrame, k: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Add `cluster_no`, `centre_mean` and `centre_stddev` to `compute_sensor_profiles` output.

    There are `k` clusters, or one per distinct profile if there are fewer, numbered by ascending
    mean temperature. Iteration stops when at most a `tolerance` fraction of the sensors would be
    reassigned.
    """
    coordinates = named(
        x=round_for_comparison("mean_temp"), y=round_for_comparison("stddev_temp")
    )
    points = materialize(profiles.select(*PROFILE_COLUMNS, *coordinates), "profiles")
    label, clusters = _run_kmeans(points, k, tolerance)

    def lookup_by_cluster(values: list, dtype: str) -> Column:
        cluster_ids = F.lit([row.group for row in clusters]).cast("array<int>")
        return F.map_from_arrays(cluster_ids, F.lit(values).cast(f"array<{dtype}>"))[
            F.col("group")
        ]

    return points.withColumn("group", label).select(
        *PROFILE_COLUMNS,
        *named(
            cluster_no=lookup_by_cluster(list(range(1, len(clusters) + 1)), "int"),
            centre_mean=lookup_by_cluster(
                [row.mean_temp for row in clusters], "double"
            ),
            centre_stddev=lookup_by_cluster(
                [row.stddev_temp for row in clusters], "double"
            ),
        ),
    )


def _run_kmeans(
    points: DataFrame, k: int, tolerance: float
) -> tuple[Column, list[Row]]:
    """Return the final cluster label expression and cluster summaries in ascending mean order."""
    # Rounding bounds the cardinality for exact percentiles; a sketch would be non-deterministic.
    binned_mean = F.round(
        F.least(F.greatest("x", F.lit(COLDEST)), F.lit(HOTTEST)), GRID_DECIMALS
    )
    quantiles = points.agg(
        F.percentile(binned_mean, [i / k for i in range(k)])
    ).first()[0]
    splits = quantiles[1:] if quantiles else []
    label = sum(((F.col("x") > split).cast("int") for split in splits), F.lit(0))
    prev_label, prev_clusters = F.lit(-1), []
    for _ in range(MAX_ITERATIONS):
        clusters = _summarise_clusters(
            points.withColumns({"group": label, "previous": prev_label})
        )
        n_moved = sum(row.moved for row in clusters)
        n_points = sum(row.size for row in clusters)
        if n_moved <= tolerance * n_points and len(clusters) == len(prev_clusters) == k:
            return prev_label, prev_clusters
        centroids = [(row.x, row.y) for row in clusters]
        if len(clusters) < k:
            if not any(row.is_mixed for row in clusters):
                return label, clusters
            centroids.append(_find_farthest_point(points, centroids))
        prev_label = label
        prev_clusters = clusters
        label = _nearest_centroid_index(centroids)
    raise RuntimeError(
        f"the groups have not settled in {MAX_ITERATIONS} steps; raise the tolerance"
    )


def _summarise_clusters(labelled_points: DataFrame) -> list[Row]:
    clusters = labelled_points.groupBy("group").agg(
        *named(
            mean_temp=F.avg("mean_temp"),
            stddev_temp=F.avg("stddev_temp"),
            x=round_for_comparison(F.avg("x")),
            y=round_for_comparison(F.avg("y")),
            size=F.count("*"),
            moved=F.expr("count_if(group != previous)"),
            is_mixed=F.expr("min(x) < max(x) OR min(y) < max(y)"),
        )
    )
    return sorted(clusters.collect(), key=lambda row: (row.x, row.y))


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    distance_exprs = [f"pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2)" for x, y in centroids]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid_index(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _find_farthest_point(points: DataFrame, centroids: Sequence[Centroid]) -> Centroid:
    """Return the point farthest from its nearest centroid, used to reseed an empty cluster."""
    farthest_first = points.orderBy(
        F.array_min(_squared_distances(centroids)).desc(), "x", "y"
    )
    return tuple(farthest_first.select("x", "y").first())
