"""Sort-based exact deduplication of document text.

Spark samples range boundaries, range-partitions the normalised bytes and sorts each partition
externally, so equal texts become adjacent. Adjacent rows are compared byte for byte; equality never
relies on a hash. The id is the last part of the range key, so a large duplicate group can span
partitions instead of causing skew. Runs at partition boundaries are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlake.llm.support.arrays import parent_indices, slice_batches
from herdlake.llm.support.corpus import select_texts, exclude_ids
from herdlake.llm.support.execution import (
    Batches,
    Columns,
    map_batches,
    partition_by_range,
    checkpoint_to_storage,
)

Normaliser = Callable[[pa.Array], pa.Array]
KeepStrategy = Literal["smallest", "largest"]

# Range boundaries hold this many leading bytes followed by the digest of the full text. They stay
# small regardless of text length and still separate texts that share a header.
_RANGE_KEY_BYTES = 32
_SLICE_BYTES = 4 << 20


def ascii_lower(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters only. This is the default normaliser."""
    return pc.ascii_lower(texts)


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = ascii_lower,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Among texts that are equal after ``normalise``, ``keep`` selects the smallest or largest id.
    ``digest`` is the SHA-256 of the normalised text. Null and empty texts form one group. Repeated
    rows count as ordinary duplicates, so exactly one row per group is kept.

    Rows with a null id are dropped, other columns are ignored, and empty input produces no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    normalised_df = map_batches(
        select_texts(docs),
        partial(_normalise_and_hash, normalise=normalise),
        "doc_id long, digest binary, content binary",
    )
    range_key = [F.substring("content", 1, _RANGE_KEY_BYTES), F.col("digest")]
    id_order = F.asc("doc_id") if keep == "smallest" else F.desc("doc_id")
    partitioned_df = partition_by_range(normalised_df, *range_key, id_order)
    sorted_df = partitioned_df.sortWithinPartitions(*range_key, "content", id_order)
    runs_df = checkpoint_to_storage(
        map_batches(
            sorted_df,
            _find_duplicate_runs,
            "doc_id long, digest binary, run long, leads boolean, leader long, size long,"
            " edge binary",
        )
    )

    # At most two boundary rows per partition, so both the window and the broadcast are bounded.
    text_window = Window.partitionBy("edge")
    boundary_runs_df = runs_df.filter(F.col("edge").isNotNull()).select(
        "run",
        F.min("run").over(text_window).alias("first_run"),
        F.min_by("leader", "run").over(text_window).alias("first_leader"),
        F.sum("size").over(text_window).alias("total"),
    )
    return runs_df.join(
        F.broadcast(checkpoint_to_storage(boundary_runs_df)), "run", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(first_leader, leader) AS keep_id",
        "coalesce(total, size) AS group_size",
        "leads AND run = coalesce(first_run, run) AS kept",
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Normaliser = ascii_lower,
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all their columns.

    Rows that share an id are retained if any of them is kept, then deduplicated by id and text.
    """
    status_df = find_exact_duplicates(docs, keep, normalise).groupBy("doc_id")
    status_df = checkpoint_to_storage(
        status_df.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    )
    retained_df = exclude_ids(docs, status_df.filter("NOT kept"))
    if status_df.filter("kept AND rows > 1").isEmpty():
        return retained_df
    return retained_df.dropDuplicates(["doc_id", "text"])


def _normalise_and_hash(batches: Batches, normalise: Normaliser) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        contents = normalise(batch["text"]).cast(pa.binary())
        digests = [
            hashlib.sha256(content).digest() for content in contents.to_numpy(False)
        ]
        yield batch["doc_id"], digests, contents


def _find_duplicate_runs(batches: Batches) -> Iterator[Columns]:
    """Find runs of equal texts in a sorted partition, buffering ids and digests instead of text."""
    ids, digests, is_run_start = [], [], []
    first_text = last_text = None
    for batch in filter(len, batches):
        contents = batch["content"]
        batch_first = contents[0].as_py()
        is_run_start += [
            [batch_first != last_text],
            pc.not_equal(contents[1:], contents[:-1]).to_numpy(False),
        ]
        ids.append(batch["doc_id"].to_numpy().copy())
        digests.append(pa.concat_arrays([batch["digest"]]))
        first_text = batch_first if first_text is None else first_text
        last_text = contents[-1].as_py()
    if not ids:
        return
    ids = np.concatenate(ids)
    is_run_start = np.concatenate(is_run_start)
    starts = np.flatnonzero(is_run_start)
    sizes = np.diff(starts, append=len(ids))
    run_idx = parent_indices(sizes)
    boundary_texts = np.full(len(ids), None)
    boundary_texts[0], boundary_texts[starts[-1]] = first_text, last_text
    run_ids = (TaskContext.get().partitionId() << 32) + run_idx
    yield ids, pa.concat_arrays(digests), run_ids, is_run_start, ids[starts][
        run_idx
    ], sizes[run_idx], boundary_texts
