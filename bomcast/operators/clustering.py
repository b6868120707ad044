"""Deterministic k-means that is independent of partitioning.

MLlib initializes k-means by sampling partitions, so its clusters depend on the file layout. Here
sampling is based on a hash of each point. Multiple restarts share each pass over the data, and
only their centers are collected to the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    transform,
    xxhash64,
    zip_with,
)

Centers = list[list[float]]

_NUM_RESTARTS = 4
# Convergence tolerance: stop once an iteration lowers the best cost by less than this fraction.
_MIN_IMPROVEMENT = 0.001


def assign_clusters(df: DataFrame, vector_col: str, num_clusters: int) -> DataFrame:
    """Add ``cluster_id`` and ``squared_distance`` to the centroid to a materialized DataFrame.

    No cluster is empty if there are at least ``num_clusters`` distinct vectors.
    """
    points = df.select(col(vector_col).alias("point"))
    restarts = _init_centers(points, num_clusters)
    best_cost, centers, means = float("inf"), [], []
    while any(restarts):
        previous_cost, updated_restarts = best_cost, []
        for current, (cost, updated) in zip(
            restarts, _update_centers(points, restarts)
        ):
            if len(updated) == len(current):
                updated_restarts.append(updated)
                if cost < best_cost * (1 - 1e-9):
                    best_cost, centers, means = cost, current, updated
        restarts = updated_restarts
        if best_cost >= previous_cost * (1 - _MIN_IMPROVEMENT):
            break
    df = df.withColumn(
        "cluster_id",
        _nearest_center_index(_distances(vector_col, _centers_literal([centers])[0])),
    )
    centroid_distances = _distances(vector_col, _centers_literal([means])[0])
    return df.withColumn("squared_distance", centroid_distances[col("cluster_id")])


def _centers_literal(restarts: list[Centers]) -> Column:
    return from_json(lit(json.dumps(restarts)), "array<array<array<double>>>")


def _distances(vector_col: str, centers: Column) -> Column:
    def squared_distance(center: Column) -> Column:
        squared_diffs = zip_with(vector_col, center, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(centers, squared_distance)


def _nearest_center_index(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _distances_per_restart(points: DataFrame, restarts: list[Centers]) -> DataFrame:
    exploded = points.select(
        "point", posexplode(_centers_literal(restarts)).alias("attempt", "centers")
    )
    return exploded.withColumn("distances", _distances("point", col("centers")))


def _init_centers(points: DataFrame, num_clusters: int) -> list[Centers]:
    """Sample centers with k-means++, weighted by squared distance to the nearest chosen center."""
    restarts: list[Centers] = [[] for _ in range(_NUM_RESTARTS)]
    for center_idx in range(num_clusters):
        uniform = (
            pmod(xxhash64("point", "attempt", lit(center_idx)), lit(2**40)) + 0.5
        ) / 2**40
        weight = coalesce(array_min("distances"), lit(1.0))
        candidates = _distances_per_restart(points, restarts).filter(weight > 0)
        sampled = candidates.groupBy("attempt").agg(
            max_by("point", log(uniform) / weight)
        )
        for restart_idx, point in sampled.collect():
            restarts[restart_idx].append(point)
    return restarts


def _update_centers(
    points: DataFrame, restarts: list[Centers]
) -> list[tuple[float, Centers]]:
    """Run one Lloyd iteration, returning each restart's current cost and updated centers."""
    num_dims = len(restarts[0][0])
    # Round away floating-point differences caused by nondeterministic summation order.
    mean = array(*[expr(f"round(avg(point[{dim}]), 13)") for dim in range(num_dims)])
    cluster_stats = sorted(
        _distances_per_restart(points, restarts)
        .groupBy("attempt", _nearest_center_index(col("distances")).alias("cluster"))
        .agg(F.sum(array_min("distances")).alias("cost"), mean.alias("mean"))
        .collect()
    )
    by_restart = [
        [row for row in cluster_stats if row.attempt == i] for i in range(len(restarts))
    ]
    return [
        (sum(row.cost for row in rows), [row.mean for row in rows])
        for rows in by_restart
    ]
