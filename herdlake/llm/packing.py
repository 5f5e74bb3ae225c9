"""Pack documents into training sequences with minimal padding and splitting.

Only the histogram of chunk lengths is collected to the driver. ``packing_plan`` turns it into a
lookup table that maps the n-th chunk of each length to a sequence and an offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlake.llm.packing_plan import Configuration, plan_sequences
from herdlake.llm.support.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
)
from herdlake.llm.support.corpus import select_texts
from herdlake.llm.support.execution import (
    Batches,
    Columns,
    map_batches,
    get_shuffle_partitions,
    checkpoint_to_storage,
)
from herdlake.llm.support.tokenizer import load_encoder
from herdlake.session import report_frame

_SLICE_BYTES = 2 << 20
_PLACEMENTS_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, base long"


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise documents into chunks with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to every document, so an empty text is one token long. Only documents
    longer than ``capacity`` are split: the first chunk may be shorter and the rest are full.
    ``ids`` holds little-endian unsigned 32-bit integers. Duplicate rows produce duplicate chunks.

    Null text is treated as empty, rows with a null id are dropped, other columns are ignored, and
    empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    return map_batches(
        select_texts(docs),
        partial(
            _tokenise_and_chunk, path=tokenizer_path, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row, including
    duplicates, is assigned exactly once. Any existing ``sequence_id`` or ``offset`` is replaced and
    other columns are preserved. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``.
    """
    spark = chunks.sparkSession
    # Full-length chunks alone may be half of all rows, so salt the ranking window to avoid skew.
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(spark))
    ).alias("lane")
    checkpointed = checkpoint_to_storage(chunks.drop("sequence_id", "offset"))
    salted = checkpointed.select(F.struct("*").alias("row"), "length", salt)
    bucket_counts = checkpoint_to_storage(
        salted.groupBy("length", "lane").agg(F.count("*").alias("n"))
    )

    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in bucket_counts.groupBy(length_or_zero).sum("n").collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length between 1 and {capacity}")
    placements = report_frame(
        spark, _iter_placements(plan_sequences(demand)), _PLACEMENTS_SCHEMA
    )

    rank_offset = F.sum("n").over(Window.partitionBy("length").orderBy("lane")) - F.col(
        "n"
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = (
        salted.withColumn("in_lane", F.row_number().over(bucket_window))
        .join(
            bucket_counts.select("length", "lane", rank_offset.alias("before")),
            ["length", "lane"],
        )
        .selectExpr("row", "length", "before + in_lane - 1 AS rank")
    )
    # Safe to broadcast: configurations per length are bounded regardless of corpus size.
    return (
        ranked.join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "base + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        )
    )


def _iter_placements(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Assign a range of chunk ranks per length to the sequences of each configuration."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for configuration, num_sequences in sorted(plan.items()):
        base_offset = 0
        for length, copies in Counter(configuration).items():
            first_rank = next_rank[length]
            next_rank[length] += copies * num_sequences
            yield length, first_rank, next_rank[
                length
            ], copies, first_sequence, base_offset
            base_offset += copies * length
        first_sequence += num_sequences


def _tokenise_and_chunk(
    batches: Batches, path: str, capacity: int, end_id: int
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        ids, doc_offsets = load_encoder(path).encode(batch["text"], end_id)
        extra_chunks, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
        doc_indices = parent_indices(extra_chunks + 1)
        chunk_indices = concat_ranges(np.zeros_like(extra_chunks), extra_chunks + 1)
        lengths = np.where(chunk_indices == 0, remainders[doc_indices] + 1, capacity)
        chunk_offsets = lengths_to_offsets(lengths)
        starts = chunk_offsets[:-1] - doc_offsets[doc_indices]
        yield batch["doc_id"].take(
            doc_indices
        ), chunk_indices, starts, lengths, binary_array(ids, chunk_offsets)
