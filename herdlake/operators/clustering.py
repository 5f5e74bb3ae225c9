"""Deterministic k-means clustering for percentage features.

MLlib's k-means samples its initial centroids per partition, so its result depends on the input
partitioning. Here, initialisation depends only on the data and all sums are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.numbers import TOLERANCE, stable_mean
from herdlake.functions.text import quote_identifier

Centroid = tuple[float, ...]


def k_means(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.4
) -> DataFrame:
    """Cluster the points, adding ``segment`` and the ``distance`` to its centroid.

    Segments are numbered from 1 by ascending sum of centroid coordinates. There are ``k`` segments,
    or one per distinct point if that is fewer. A centroid is the mean of its members, and no other
    centroid is closer to a member by more than ``tolerance``. Each iteration runs one aggregation
    over ``points``, which should therefore be materialized.
    """
    seeds = _diagonal_seeds(points, features, k)
    if not seeds:
        return points.selectExpr(
            "*", "int(NULL) AS segment", "double(NULL) AS distance"
        )
    while True:
        centroids = _cluster_means(points, features, seeds)
        next_seeds = list(centroids.values())
        farthest = (
            _farthest_point(points, features, next_seeds)
            if len(centroids) < k
            else None
        )
        if farthest:
            next_seeds.append(farthest)
        elif all(
            math.dist(seeds[i], centroid) <= tolerance / 2
            for i, centroid in centroids.items()
        ):
            break
        seeds = next_seeds

    ranked = sorted(
        centroids, key=lambda index: (sum(centroids[index]), centroids[index])
    )
    when_clauses = " ".join(
        f"WHEN {index} THEN struct({segment} AS segment,"
        f" sqrt({_squared_distance(features, centroids[index])}) AS distance)"
        for segment, index in enumerate(ranked, start=1)
    )
    return (
        points.withColumn("_seed", _nearest_centroid(features, seeds))
        .withColumn("_outcome", F.expr(f"CASE _seed {when_clauses} END"))
        .select(*points.columns, "_outcome.*")
    )


def _squared_distance(features: Sequence[str], centroid: Centroid) -> str:
    return " + ".join(
        f"pow({quote_identifier(name)} - {value!r}D, 2)"
        for name, value in zip(features, centroid)
    )


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    return F.expr(
        f"array({', '.join(_squared_distance(features, centroid) for centroid in centroids)})"
    )


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(features, centroids)
    return F.array_position(distances, F.array_min(distances)) - 1


def _feature_means(features: Sequence[str]) -> Column:
    return F.array(*(stable_mean(F.col(name)) for name in features))


def _diagonal_seeds(
    points: DataFrame, features: Sequence[str], k: int
) -> list[Centroid]:
    """Return initial centroids evenly spaced along the diagonal of the data's bounding box."""
    mins, maxs = points.agg(
        F.array(*map(F.min, features)), F.array(*map(F.max, features))
    ).first()
    if None in mins:
        return []
    return [
        tuple(a + (b - a) * (i + 0.5) / k for a, b in zip(mins, maxs)) for i in range(k)
    ]


def _cluster_means(
    points: DataFrame, features: Sequence[str], seeds: Sequence[Centroid]
) -> dict[int, Centroid]:
    """Return the mean of the points nearest to each seed, omitting empty clusters."""
    means = points.groupBy(_nearest_centroid(features, seeds).alias("_seed")).agg(
        _feature_means(features)
    )
    return {index: tuple(centroid) for index, centroid in sorted(means.collect())}


def _farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    farthest = (
        points.select(
            *features,
            F.array_min(_squared_distances(features, centroids)).alias("_gap"),
        )
        .filter(F.col("_gap") > TOLERANCE**2)
        .orderBy(F.desc("_gap"), *features)
        .first()
    )
    return tuple(farthest[:-1]) if farthest else None
