"""Exact top-k inner product search using a Voronoi k-nearest-neighbour join (Lu et al., 2012).

An extra coordinate maps all vectors onto a sphere, where a higher inner product means a shorter
distance. Queries and data vectors are partitioned by nearest pivot. Each data cell is summarised by
its most central vectors, which give every query an upper bound on its k-th neighbour's distance.
By the triangle inequality, a vector too close to its own pivot is then too far from a whole query
group and is not replicated to it. The choice of pivots affects only pruning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlake.llm.support import arrays
from herdlake.llm.support.execution import (
    Batches,
    Columns,
    map_batches,
    map_group_tables,
    checkpoint_to_storage,
)

# Caps the size of the broadcast pivots, cell summaries and distance bounds.
MAX_PIVOTS = 1024
# Approximate number of queries and vectors compared in each task.
QUERIES_PER_TASK = 4096
VECTORS_PER_TASK = 16384

_SAMPLE_PER_PIVOT = 16
_KMEANS_ITERATIONS = 8
_MIN_GROUPS = 8
_BATCH_ROWS = 256
# Distances on the sphere are at most 2; bounds are relaxed by this much to absorb rounding error.
_TOLERANCE = 1e-6
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if non-finite or too large."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(embedding, quantise_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    queries_per_task: int = QUERIES_PER_TASK,
    vectors_per_task: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query.

    The result has columns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``. A query never matches its own id,
    and ties go to the smaller id. Shorter vectors are zero-padded. A row is dropped if its id, its
    vector or any component is null, or if its scores could overflow 64 bits. If ids are duplicated,
    each pair of ids appears once, with its highest score.

    Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    vectors = checkpoint_to_storage(_filter_valid_vectors(vectors))
    n_vectors, dimensions, max_squared_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max("square")
    ).first()
    if not n_vectors:
        return _global_top_k(
            vectors.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA), k
        )

    space = _MipsTransform(dimensions, max(math.sqrt(max_squared_norm), 1))
    pivots = _choose_pivots(vectors, space, min(math.isqrt(n_vectors), MAX_PIVOTS))
    cell_schema = "vec_id long, vector array<long>, cell int, distance double"
    assign_cells = partial(_place, space=space, pivots=pivots)
    vectors = checkpoint_to_storage(
        map_batches(vectors, partial(assign_cells, are_queries=False), cell_schema)
    )
    queries = checkpoint_to_storage(
        map_batches(queries, partial(assign_cells, are_queries=True), cell_schema)
    )

    queries_per_cell = _count_by(queries.select("cell"), len(pivots))
    group_of = _group_cells(pivots, queries_per_cell, queries_per_task)
    lower_bounds = _least_distances(
        queries, _nearest_vectors_per_pivot(vectors, k), space, pivots, group_of, k
    )

    candidate_schema = "vec_id long, vector array<long>, groups array<int>"
    candidates = checkpoint_to_storage(
        map_batches(
            vectors, partial(_replicate_to_groups, least=lower_bounds), candidate_schema
        )
    )
    candidates = candidates.withColumn("group", F.explode("groups"))
    grouped_queries = queries.withColumn(
        "group", F.get(F.lit(group_of.tolist()), F.col("cell"))
    )

    # Split large groups across tasks, on both the query side and the candidate side.
    n_splits = _partition_count(
        np.bincount(group_of, queries_per_cell), queries_per_task
    )
    n_stripes = _partition_count(
        _count_by(candidates.select("group"), len(lower_bounds)), vectors_per_task
    )
    grouped_queries = _assign_to_tasks(
        grouped_queries,
        _hash_partition(n_splits),
        _explode_partitions(n_stripes),
        is_query=True,
    )
    tasks = grouped_queries.union(
        _assign_to_tasks(
            candidates,
            _explode_partitions(n_splits),
            _hash_partition(n_stripes),
            is_query=False,
        )
    )
    search = partial(_local_top_k, space=space, k=k)
    return _global_top_k(
        map_group_tables(
            tasks, ["group", "split", "stripe"], search, _NEIGHBOURS_SCHEMA
        ),
        k,
    )


@dataclass(frozen=True)
class _MipsTransform:
    dimensions: int
    longest: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Build a matrix with one row per vector, zero-padded or truncated to ``dimensions``.

        Truncation is safe because components that no data vector has cannot affect a score.
        """
        values, offsets = arrays.list_view(vectors)
        lengths = np.minimum(np.diff(offsets), self.dimensions)
        matrix = np.zeros((len(lengths), self.dimensions), np.int64)
        mask = np.arange(self.dimensions) < lengths[:, None]
        matrix[mask] = values[arrays.concat_ranges(offsets[:-1], lengths)]
        return matrix

    def lift(self, vectors: pa.Array, are_queries: bool = False) -> np.ndarray:
        """Map vectors onto the unit sphere.

        Queries are normalised individually. Data vectors are scaled by a common factor and
        augmented with a coordinate that brings their norm to 1.
        """
        matrix = self.matrix(vectors).astype(float)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if are_queries:
            return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
        extra_coordinate = np.sqrt(np.maximum(1 - (norms / self.longest) ** 2, 0))
        return np.hstack([matrix / self.longest, extra_coordinate])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr("bigint(vec_id)", "cast(vector AS array<long>)")
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    return typed.withColumn("square", squared_norm).filter(
        "vec_id IS NOT NULL AND square < 9e18"
    )


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(offset, _BATCH_ROWS)
            for offset in range(0, len(batch), _BATCH_ROWS)
        )


def _choose_pivots(
    vectors: DataFrame, space: _MipsTransform, n_pivots: int
) -> np.ndarray:
    """Choose pivots by running a few k-means iterations on a bounded sample."""
    sample_table = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(n_pivots * _SAMPLE_PER_PIVOT)
        .toArrow()
    )
    sample = space.lift(sample_table["vector"].combine_chunks())
    pivots = sample[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        chunks = np.array_split(sample, _SAMPLE_PER_PIVOT)
        cells = np.concatenate(
            [_pairwise_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
        )
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _place(
    batches: Batches, space: _MipsTransform, pivots: np.ndarray, are_queries: bool
) -> Iterator[Columns]:
    for batch in _split_batches(batches):
        distances = _pairwise_distances(
            space.lift(batch["vector"], are_queries), pivots
        )
        yield batch["vec_id"], batch["vector"], distances.argmin(axis=1), distances.min(
            axis=1
        )


def _nearest_vectors_per_pivot(vectors: DataFrame, k: int) -> pa.Table:
    """Collect the ``k + 1`` vectors nearest each pivot, prefiltered per task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest = vectors.withColumn("place", rank).filter(F.col("place") <= k + 1)
    table = nearest.select("vec_id", "vector").toArrow()
    return table.take(np.unique(table["vec_id"].to_numpy(), return_index=True)[1])


def _group_cells(
    pivots: np.ndarray, queries: np.ndarray, queries_per_task: int
) -> np.ndarray:
    """Split a greedy nearest-neighbour tour of the pivots into groups with similar query counts."""
    distances = _pairwise_distances(pivots, pivots)
    tour = [0]
    while len(tour) < len(pivots):
        distances[:, tour[-1]] = np.inf
        tour.append(int(distances[tour[-1]].argmin()))
    group_size = min(queries.sum() // _MIN_GROUPS + 1, queries_per_task)
    group_of = np.empty(len(pivots), np.int64)
    group_of[tour] = (
        np.cumsum(
            arrays.is_run_start(
                arrays.lengths_to_offsets(queries[tour])[:-1] // group_size
            )
        )
        - 1
    )
    return group_of


def _least_distances(
    queries: DataFrame,
    summaries: pa.Table,
    space: _MipsTransform,
    pivots: np.ndarray,
    group_of: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute a lower bound on a candidate's distance to its pivot, per query group and cell."""
    summary_ids = summaries["vec_id"].to_numpy()
    summary_points = space.lift(summaries["vector"].combine_chunks())
    shape = (group_of.max() + 1, len(pivots))

    def compute_bounds(batches: Batches) -> Iterator[Columns]:
        bounds = np.full(shape, np.inf)
        for batch in _split_batches(batches):
            points = space.lift(batch["vector"], are_queries=True)
            distances = _pairwise_distances(points, summary_points)
            distances[batch["vec_id"].to_numpy()[:, None] == summary_ids] = np.inf
            radius = (
                np.partition(distances, k - 1)[:, [k - 1]]
                if k <= len(summary_points)
                else np.inf
            )
            np.minimum.at(
                bounds,
                group_of[batch["cell"]],
                _pairwise_distances(points, pivots) - radius - _TOLERANCE,
            )
        group, cell = np.nonzero(bounds < np.inf)
        yield group, cell, bounds[group, cell]

    partial_bounds = map_batches(
        queries, compute_bounds, "group int, cell int, least double"
    )
    group, cell, distance = (
        partial_bounds.groupBy("group", "cell").min("least").toArrow().columns
    )
    lower_bounds = np.full(shape, np.inf)
    lower_bounds[group.to_numpy(), cell.to_numpy()] = distance.to_numpy()
    return lower_bounds


def _replicate_to_groups(batches: Batches, least: np.ndarray) -> Iterator[Columns]:
    for batch in _split_batches(batches):
        is_candidate = least.T[batch["cell"]] <= batch["distance"].to_numpy()[:, None]
        groups = arrays.list_array(
            np.nonzero(is_candidate)[1],
            arrays.lengths_to_offsets(is_candidate.sum(axis=1)),
        )
        yield batch["vec_id"], batch["vector"], groups


def _count_by(indices: DataFrame, length: int) -> np.ndarray:
    counts = np.zeros(length, np.int64)
    for index, count in indices.groupBy(*indices.columns).count().collect():
        counts[index] = count
    return counts


def _partition_count(rows_per_group: np.ndarray, rows_per_task: int) -> Column:
    n_partitions = np.ceil(rows_per_group / rows_per_task).clip(1).astype(int)
    return F.get(F.lit(n_partitions.tolist()), F.col("group"))


def _hash_partition(parts: Column) -> Column:
    return F.pmod(F.hash("vec_id"), parts)


def _explode_partitions(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), parts - 1))


def _assign_to_tasks(
    df: DataFrame, split: Column, stripe: Column, is_query: bool
) -> DataFrame:
    query_flag = F.lit(is_query).alias("is_query")
    return df.select(
        "group",
        split.alias("split"),
        stripe.alias("stripe"),
        query_flag,
        "vec_id",
        "vector",
    )


def _local_top_k(task: pa.Table, space: _MipsTransform, k: int) -> Columns:
    """Return each query's top ``k`` matches among the vectors in this task."""
    task = task.sort_by("vec_id")
    is_query = task["is_query"].to_numpy()
    ids = task["vec_id"].to_numpy()
    matrix = space.matrix(task["vector"].combine_chunks())
    # Floating point is much faster, and exact while every sum stays below 2^53.
    if (matrix.astype(float) ** 2).sum(axis=1).max() < 2.0**52:
        matrix = matrix.astype(float)
    query_indices = np.flatnonzero(is_query)
    data = matrix[~is_query].T
    data_ids, first_indices = np.unique(ids[~is_query], return_index=True)

    results = [np.zeros((3, 0), np.int64)]
    # Keep k + 1 candidates, since one may be the query itself.
    cutoff_index = max(len(data_ids) - k - 1, 0)
    for offset in range(0, len(query_indices) if len(data_ids) else 0, _BATCH_ROWS):
        batch_indices = query_indices[offset : offset + _BATCH_ROWS]
        scores = matrix[batch_indices] @ data
        if len(data_ids) < data.shape[1]:
            scores = np.maximum.reduceat(scores, first_indices, axis=1)
        for query_id, query_scores, threshold in zip(
            ids[batch_indices],
            scores,
            np.partition(scores, cutoff_index)[:, cutoff_index],
            strict=True,
        ):
            top = np.flatnonzero((query_scores >= threshold) & (data_ids != query_id))
            top = top[np.argsort(-query_scores[top], kind="stable")[:k]]
            results.append(
                [
                    np.full(len(top), query_id),
                    data_ids[top],
                    query_scores[top].astype(np.int64),
                ]
            )
    return list(np.hstack(results))


def _global_top_k(neighbours: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    by_pair = neighbours.repartition("query_id").groupBy("query_id", "vec_id")
    ranked = by_pair.agg(F.max("score").alias("score")).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
