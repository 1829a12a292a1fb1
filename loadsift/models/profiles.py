"""Cluster requests by typical latency and tail weight, so that similar requests can share SLA rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loadsift.functions.sql import exprs
from loadsift.operators.ranking import number_rows
from loadsift.operators.summary import HAS_WHOLE_BUILD_NAME
from loadsift.schemas import TEST_KEYS

PROFILE_KEYS = [*TEST_KEYS, "request_name", "method"]

Point = tuple[float, float]

# Decimal sums are order-independent, so the clusters don't depend on partitioning.
_CENTROID_AGGS = [
    "count(*) AS n",
    *(f"sum(CAST({axis} AS DECIMAL(18, 15))) AS {axis}" for axis in ("speed", "tail")),
]


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Points are assigned to the nearest of `seeds`; `centers` are the cluster means, sorted ascending."""

    seeds: list[Point]
    centers: list[Point]

    @classmethod
    def from_rows(cls, centers: DataFrame) -> Clustering:
        """Build a clustering from saved centers, for assigning new requests to the nearest one."""
        points = [
            (row.center_speed, row.center_tail)
            for row in centers.orderBy("cluster").collect()
        ]
        return cls(points, points)

    def to_rows(self, spark: SparkSession) -> DataFrame:
        exploded = spark.range(1, numPartitions=1).selectExpr(
            f"posexplode({_points_literal(self.centers)}) AS (place, center)"
        )
        return exploded.selectExpr(
            "place + 1 AS cluster",
            "center.speed AS center_speed",
            "center.tail AS center_tail",
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add each profile's 1-based `cluster` ID and that cluster's center."""
        center = f"try_element_at({_points_literal(self.centers)}, cluster)"
        return profiles.selectExpr(
            "*",
            f"{_nearest_center(self.seeds)} AS cluster",
            f"{center}.speed AS center_speed",
            f"{center}.tail AS center_tail",
        )


def build_request_profiles(history: DataFrame) -> DataFrame:
    """Compute each request's `speed` (log of its mean p50) and `tail` (log ratio of its mean p99 to its mean p50)."""
    mean_latencies = (
        history.filter(f"NOT {HAS_WHOLE_BUILD_NAME}")
        .groupBy(*PROFILE_KEYS)
        .agg(
            *exprs(
                "greatest(avg(pct50), 0) AS typical", "greatest(avg(pct99), 0) AS worst"
            )
        )
    )
    return mean_latencies.selectExpr(
        *PROFILE_KEYS,
        "ln(1 + typical) AS speed",
        "ln((1 + worst) / (1 + typical)) AS tail",
    )


def fit_clusters(
    profiles: DataFrame,
    num_clusters: int = 5,
    tolerance: float = 0.015,
    max_iterations: int = 300,
) -> Clustering:
    """Run k-means until the fraction of profiles that would change cluster is at most `tolerance`.

    Clusters are initialized from equal-frequency `speed` bins, which later iterations can only improve on. Each
    iteration runs one aggregation and collects a few sums per cluster.
    `profiles` is read many times and should be materialized.
    """
    num_profiles = profiles.count()
    if num_profiles == 0:
        return Clustering([], [])
    ranked = number_rows(
        profiles.selectExpr("speed", "tail", "0 AS one_group"),
        ["one_group"],
        ["speed", "tail"],
        "k",
    )
    bin_sums = (
        ranked.groupBy(
            *exprs(f"(k - 1) * {num_clusters} DIV {num_profiles} AS cluster")
        )
        .agg(*exprs(*_CENTROID_AGGS))
        .collect()
    )
    seeds, centers = [], sorted(set(_compute_centroids(bin_sums).values()))
    for _ in range(max_iterations):
        assignments = exprs(
            f"{_nearest_center(seeds)} AS former",
            f"{_nearest_center(centers)} AS cluster",
        )
        transitions = (
            profiles.groupBy(*assignments).agg(*exprs(*_CENTROID_AGGS)).collect()
        )
        centroids = _compute_centroids(transitions)
        if len(centroids) < num_clusters and (
            outlier := _find_farthest_point(profiles, centers)
        ):
            seeds, centers = [], [
                *(centers[cluster - 1] for cluster in centroids),
                outlier,
            ]
        elif (
            sum(row.n for row in transitions if row.former != row.cluster)
            > tolerance * num_profiles
        ):
            seeds, centers = [centers[cluster - 1] for cluster in centroids], list(
                centroids.values()
            )
        else:
            sorted_pairs = sorted(zip(centers, seeds))
            return Clustering(
                [seed for _, seed in sorted_pairs],
                [center for center, _ in sorted_pairs],
            )
    raise RuntimeError(f"The clusters haven't settled after {max_iterations} steps")


def _compute_centroids(partial_sums: list) -> dict[int, Point]:
    centroids = {}
    for cluster in sorted({row.cluster for row in partial_sums}):
        rows = [row for row in partial_sums if row.cluster == cluster]
        size = sum(row.n for row in rows)
        centroids[cluster] = float(sum(row.speed for row in rows) / size), float(
            sum(row.tail for row in rows) / size
        )
    return centroids


def _find_farthest_point(profiles: DataFrame, centers: list[Point]) -> Point | None:
    """Return the point farthest from its nearest center, to reseed an empty cluster, or None if all lie on a center."""
    distances = profiles.selectExpr(
        f"array_min({_distances(centers)}) AS distance", "speed", "tail"
    )
    farthest = (
        distances.filter("distance > 1e-26")
        .orderBy(*distances.columns, ascending=False)
        .first()
    )
    return (farthest.speed, farthest.tail) if farthest else None


def _points_literal(points: list[Point]) -> str:
    structs = ", ".join(f"struct({speed!r}D, {tail!r}D)" for speed, tail in points)
    return f"CAST(array({structs}) AS ARRAY<STRUCT<speed: DOUBLE, tail: DOUBLE>>)"


def _distances(centers: list[Point]) -> str:
    """Return the SQL expression for the squared distance to each center.

    Keeping the centers in one constant array lets every iteration reuse the same generated code.
    """
    return f"transform({_points_literal(centers)}, center -> power(speed - center.speed, 2) + power(tail - center.tail, 2))"


def _nearest_center(centers: list[Point]) -> str:
    return f"CAST(array_position({_distances(centers)}, array_min({_distances(centers)})) AS INT)"
