"""Balanced sharding that never splits a group, using a minimax contiguous partition.

Groups are ordered by their first document, and shard boundaries must fall on group boundaries.
A binary search finds the smallest capacity at which greedy packing fits within the requested number
of shards. All row-level processing uses Spark built-in functions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.llm.support.corpus import (
    select_with_id,
    sanitised_text,
    with_exclusive_prefix_sum,
)
from herdlake.llm.support.execution import checkpoint_to_storage
from herdlake.llm.support.salting import salted_join, salt_column, salt_bitmask

# The search starts with group end offsets summarised in 2^10 buckets, and refines a bucket into 2^6
# smaller ones. Buckets near a boundary are refined too, since the boundary will shift slightly.
_INITIAL_BUCKET_BITS = 10
_REFINEMENT_BITS = 6
_NEIGHBOURS = 4


class _Bucket(NamedTuple):
    """Summary of the group end offsets that are equal after a right shift by ``shift`` bits."""

    first: int
    last: int
    ends: int
    shift: int


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    group_key: Column | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``size``, the ``carry`` columns, ``shard`` and ``slot``.

    The ordered groups are partitioned to minimise the largest shard. ``slot`` is the zero-based row
    number within a shard, in id order. By default a row's size is its text length in bytes plus
    one, and rows are grouped by text. Sizes that are null or below 1 count as 1, and rows with a
    null group key form one group. Duplicate rows each get a slot. If there are fewer groups than
    shards, the trailing shards are empty.

    Null text is treated as empty, rows without an id are dropped, other columns are ignored, and
    empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.octet_length(sanitised_text()) + 1 if size is None else size
    group_key = sanitised_text() if group_key is None else group_key
    sized_docs = checkpoint_to_storage(
        select_with_id(
            docs,
            F.greatest(size.cast("long"), F.lit(1)).alias("size"),
            F.unhex(F.coalesce(F.sha2(group_key.cast("string"), 256), F.lit(""))).alias(
                "group"
            ),
            F.struct(F.lit(True), *carry).alias("carried"),
        )
    ).select("*", salt_column("doc_id"))

    groups = sized_docs.groupBy("group").agg(
        F.min("doc_id").alias("doc_id"), F.sum("size").alias("bytes"), salt_bitmask()
    )
    groups = with_exclusive_prefix_sum(groups, "start", F.col("bytes"), ties=["group"])
    groups = checkpoint_to_storage(
        groups.selectExpr("group", "salts", "start + bytes AS end")
    )

    boundaries = F.lit(find_minimax_boundaries(groups.select("end"), shards)).cast(
        "array<long>"
    )
    shard = F.size(F.filter(boundaries, lambda boundary: boundary < F.col("end")))
    sharded_docs = salted_join(
        sized_docs, groups.select("group", "salts", shard.alias("shard")), ["group"]
    )
    assignments = with_exclusive_prefix_sum(
        sharded_docs, "slot", F.lit(1), by=["shard"], ties=["group"]
    )
    carry_names = sized_docs.schema["carried"].dataType.names[1:]
    return assignments.select(
        "doc_id",
        "size",
        *(F.col("carried")[name].alias(name) for name in carry_names),
        "shard",
        "slot",
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ids and texts to a new Parquet directory, partitioned by shard and sorted by slot."""
    version = F.xxhash64("text").alias("version")
    assignments = assign_shards(docs, shards, carry=[version])
    texts = select_with_id(docs, version, "text").dropDuplicates(["doc_id", "version"])
    sharded_docs = assignments.join(texts, ["doc_id", "version"]).select(
        "shard", "slot", "doc_id", "text"
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(
    end_offsets: DataFrame, shards: int, cell_bits: int = _INITIAL_BUCKET_BITS
) -> list[int]:
    """Return each shard's end offset, given the cumulative size ``end`` after every group.

    Only bucket summaries are collected to the driver, and the search uses each bucket's first and
    last offset. If greedy packing at ``capacity - 1`` stops inside a bucket, that bucket is refined
    and the search repeats. Once no bucket needs refining, ``capacity - 1`` is proven infeasible.
    """
    total = end_offsets.agg(F.max("end")).first()[0]
    if total is None:
        return [0] * shards
    buckets = _summarise_buckets(
        end_offsets, F.lit(max(total.bit_length() - cell_bits, 0))
    )
    while True:
        known_offsets = sorted(
            {
                0,
                *(bucket.first for bucket in buckets),
                *(bucket.last for bucket in buckets),
            }
        )
        capacity = bisect_left(
            range(total + 1),
            True,
            key=lambda candidate: _greedy_boundaries(known_offsets, candidate, shards)[
                -1
            ]
            == total,
        )
        buckets_to_refine = set()
        for start in [0, *_greedy_boundaries(known_offsets, capacity - 1, shards - 1)]:
            max_end = start + capacity - 1
            idx = bisect_right(buckets, max_end, key=lambda bucket: bucket.first) - 1
            if idx >= 0 and max_end < buckets[idx].last and buckets[idx].ends > 2:
                neighbours = buckets[max(idx - _NEIGHBOURS, 0) : idx + _NEIGHBOURS + 1]
                buckets_to_refine.update(
                    bucket for bucket in neighbours if bucket.ends > 2
                )
        if not buckets_to_refine:
            return _balanced_boundaries(known_offsets, capacity, shards)
        buckets = sorted(
            {*buckets, *_refine_buckets(end_offsets, buckets_to_refine)}
            - buckets_to_refine
        )


def _greedy_boundaries(end_offsets: list[int], capacity: int, shards: int) -> list[int]:
    """Return the shard end offsets when each shard is packed with as many groups as fit."""
    boundaries = [0]
    for _ in range(shards):
        boundaries.append(
            end_offsets[bisect_right(end_offsets, boundaries[-1] + capacity) - 1]
        )
    return boundaries[1:]


def _balanced_boundaries(
    end_offsets: list[int], capacity: int, shards: int
) -> list[int]:
    """Return evenly spread boundaries within ``capacity``, to avoid underfilled trailing shards."""
    total = end_offsets[-1]
    suffix_capacity = [
        0,
        *_greedy_boundaries(
            [total - end for end in reversed(end_offsets)], capacity, shards - 1
        ),
    ]
    boundaries = [0]
    for remaining_shards in reversed(range(shards)):
        start = boundaries[-1]
        low = bisect_left(
            end_offsets,
            min(max(total - suffix_capacity[remaining_shards], start + 1), total),
        )
        feasible_ends = end_offsets[low : bisect_right(end_offsets, start + capacity)]
        target_end = start + (total - start) // (remaining_shards + 1)
        boundaries.append(min((abs(end - target_end), end) for end in feasible_ends)[1])
    return boundaries[1:]


def _refine_buckets(end_offsets: DataFrame, buckets: set[_Bucket]) -> list[_Bucket]:
    refined_shifts = []
    for shift in {bucket.shift for bucket in buckets}:
        bucket_ids = [
            bucket.first >> shift for bucket in buckets if bucket.shift == shift
        ]
        refined_shifts.append(
            F.when(
                F.shiftright("end", shift).isin(bucket_ids),
                max(shift - _REFINEMENT_BITS, 0),
            )
        )
    return _summarise_buckets(end_offsets, F.coalesce(*refined_shifts))


def _summarise_buckets(end_offsets: DataFrame, shift: Column) -> list[_Bucket]:
    buckets = (
        end_offsets.withColumn("shift", shift)
        .filter("shift IS NOT NULL")
        .groupBy("shift", F.expr("shiftright(end, shift)"))
        .agg(
            F.min("end").alias("first"),
            F.max("end").alias("last"),
            F.count("*").alias("ends"),
        )
    )
    return sorted(_Bucket(*row) for row in buckets.select(*_Bucket._fields).collect())
