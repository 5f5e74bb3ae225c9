"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of a fixed number of bytes. Equal windows must land in the same suffix
array, so each is partitioned by its *anchor* (minimizer): its shorter substring with the lowest
hash. Adjacent windows usually share an anchor and are shuffled together as a *segment*. The
following optimisations never miss a duplicate:

- A segment whose anchor occurs only once has no duplicate windows, so it is filtered out.
- Identical segments are counted before the shuffle, and only one copy is shuffled.
- A skewed anchor, with too many distinct segments for one shard, is not sorted directly. Its
  segments are repartitioned by longer anchors, and finally by the whole window, which cannot skew.

``suffix_shard`` then finds the duplicate windows in each shard by induced sorting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.shared_passages import find_shared_passages
from herdlake.llm.suffix_shard import SuffixShard, symbol_bytes
from herdlake.llm.support import arrays
from herdlake.llm.support.corpus import select_with_id
from herdlake.llm.support.execution import (
    Batches,
    Columns,
    map_batches,
    get_shuffle_partitions,
    checkpoint_to_storage,
)
from herdlake.llm.support.salting import salted_join, salt_column, salt_bitmask
from herdlake.llm.support.spill import SpillAllocator, mounted_spill_folder

WINDOW_BYTES = 400
SHARD_BYTES = 4 << 20

# Hash windows in slices of this size so that the arrays fit in the CPU cache.
_POSITION_BITS = 18
_SLICE_BYTES = 1 << (_POSITION_BITS - 1)
_SPANS_TYPE = "array<struct<start long, end long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    spill: SpillAllocator | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, removed ``spans`` (``start``, ``end``) and ``kept`` bytes.

    A byte is removed if it lies in a window that also occurs elsewhere, including in the same
    document. Every occurrence is removed. Spans are maximal and use byte offsets, so ``kept`` may
    contain partial characters. Texts shorter than the window are unchanged. Duplicate rows are
    treated like any other duplicate text.

    A passage of many short words can be shorter than the window, in which case it is retained. If
    ``passage_words`` is set, a final ``passages`` column (``start``, ``end``, as word offsets)
    lists runs of at least that many words that also occur in another document, removed or not.

    By default the sort spills to the shared folder. If tasks cannot open it as a local path, shards
    are sorted in memory; pass a ``spill`` with a mounted folder before raising ``shard_bytes``.

    Null text is treated as empty, rows without an id are dropped, other columns are ignored, and
    empty input returns no rows.
    """
    if not 1 <= window <= _SLICE_BYTES:
        raise ValueError(f"window must be between 1 and {_SLICE_BYTES} bytes")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = select_with_id(docs, content.alias("content")).selectExpr(
        "struct(doc_id, xxhash64(content) AS version) AS key", "content"
    )
    annotated = texts
    schema = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    if passage_words is not None:
        annotated = _with_shared_passages(texts, passage_words)
        schema = f"{schema}, passages {_SPANS_TYPE}"

    spill = spill or SpillAllocator(mounted_spill_folder(docs.sparkSession))
    anchor_lengths = sorted({(window + 1) // 2, window - window // 8, window})
    duplicates = checkpoint_to_storage(
        _find_duplicate_windows(texts, window, anchor_lengths, shard_bytes, spill)
    )
    runs = F.sort_array(F.collect_list(F.array("first", "count")))
    runs_by_text = duplicates.groupBy("key").agg(F.flatten(runs).alias("runs"))
    annotated = (
        annotated.join(runs_by_text, "key", "left")
        .select("key.doc_id", "*")
        .drop("key")
    )
    return map_batches(annotated, partial(_remove_spans, window=window), schema)


def _with_shared_passages(texts: DataFrame, words: int) -> DataFrame:
    """Add the ``passages`` that each text (``key``, ``content``) shares with another text."""
    passages = find_shared_passages(texts.selectExpr("key.*", "content AS text"), words)
    passages = checkpoint_to_storage(
        passages.selectExpr("struct(doc_id, version) AS key", "passages")
    )
    return texts.join(passages, "key", "left").withColumn(
        "passages", F.coalesce("passages", F.array())
    )


def _find_duplicate_windows(
    texts: DataFrame,
    window: int,
    anchor_lengths: list[int],
    shard_bytes: int,
    spill: SpillAllocator,
) -> DataFrame:
    """Find duplicate windows in ``texts`` (``key``, ``content``).

    Each output row is a run of ``count`` windows starting at byte offset ``first``.
    """
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    segments = map_batches(
        texts,
        partial(_extract_segments, window=window, anchor_length=anchor_lengths[0]),
        f"{key_ddl}, first int, count int, anchor long, sightings int, phases byte, digest binary",
    )
    segments = checkpoint_to_storage(segments).select("*", salt_column("key", "first"))
    segments = checkpoint_to_storage(
        salted_join(segments, _find_repeated_anchors(segments), ["anchor"])
    )

    # Deduplicate segments. If a segment has several copies, all of its windows are duplicates.
    distinct_segments = checkpoint_to_storage(
        segments.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"),
            F.max("sightings").alias("sightings"),
            F.min(F.struct("key", "first", "count", "phases")).alias("place"),
            salt_bitmask(),
        )
    )
    duplicate_digests = distinct_segments.filter("copies > 1").select("digest", "salts")
    full_matches = salted_join(segments, duplicate_digests, ["digest"]).select(
        "key", "first", "count"
    )

    # Distinct segments with the same anchor may still share some windows, so suffix-sort them.
    distinct_segments = distinct_segments.select(
        "anchor", "sightings", "place.*", salt_column("digest")
    )
    candidates = salted_join(
        distinct_segments, _find_repeated_anchors(distinct_segments), ["anchor"]
    )
    is_skewed = (F.col("rivals") * window > shard_bytes) & F.lit(
        len(anchor_lengths) > 1
    )
    request = F.struct("first", "count", "anchor", "phases", is_skewed.alias("crowded"))
    requests_by_text = candidates.groupBy("key").agg(
        F.collect_list(request).alias("wanted")
    )
    source_key_ddl = f"key struct<{key_ddl}, first int>"
    candidates = checkpoint_to_storage(
        map_batches(
            texts.join(requests_by_text, "key"),
            partial(_fetch_segment_bytes, window=window),
            f"{source_key_ddl}, content binary, anchor long, phases byte, crowded boolean",
        )
    )

    num_partitions = get_shuffle_partitions(texts.sparkSession)
    shards = candidates.filter("NOT crowded").repartition(num_partitions, "anchor")
    partial_matches = map_batches(
        shards.sortWithinPartitions("anchor"),
        partial(
            _find_duplicates_in_shards,
            window=window,
            shard_bytes=shard_bytes,
            spill=spill,
        ),
        f"{source_key_ddl}, first int, count int",
    )
    skewed_segments = candidates.filter("crowded").select("key", "content")
    if not skewed_segments.isEmpty():
        partial_matches = partial_matches.union(
            _find_duplicate_windows(
                skewed_segments, window, anchor_lengths[1:], shard_bytes, spill
            )
        )
    return full_matches.union(
        partial_matches.selectExpr("key.key", "key.first + first", "count")
    )


def _find_repeated_anchors(segments: DataFrame) -> DataFrame:
    """Return the anchors that occur more than once, with their segment count in ``rivals``."""
    anchors = segments.groupBy("anchor").agg(
        F.sum("sightings").alias("seen"), F.count("*").alias("rivals"), salt_bitmask()
    )
    return anchors.filter("seen > 1").drop("seen")


def _extract_segments(
    batches: Batches, window: int, anchor_length: int
) -> Iterator[Columns]:
    for batch in arrays.slice_batches(batches, "content", _SLICE_BYTES):
        data, offsets = arrays.byte_view(batch["content"])
        for start in range(0, len(data) - window + 1, _SLICE_BYTES):
            chunk = data[start : start + _SLICE_BYTES + window - 1]
            text_idx, first, count, *anchor_columns = _split_by_anchor(
                chunk, offsets - start, window, anchor_length
            )
            content = chunk.data
            bounds = zip(
                first.tolist(), (first + count + window - 1).tolist(), strict=True
            )
            digests = [
                hashlib.sha256(content[begin:end]).digest()[:16]
                for begin, end in bounds
            ]
            yield batch["key"].take(text_idx), start + first - offsets[
                text_idx
            ], count, *anchor_columns, digests


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> Columns:
    """Split texts into segments of consecutive windows that share an anchor.

    Return each segment's text index, first window, window count, anchor, anchor occurrence count
    and phase bitmask.
    """
    anchors_per_window = window - anchor_length + 1
    hashes = _rolling_hashes(data, anchor_length)
    # Pack the position into the low bits so that ties on the hash resolve to the leftmost anchor.
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, anchors_per_window):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    # Windows that cross a text boundary form separate runs, which are dropped.
    is_start = arrays.is_run_start(minimizers)
    boundaries = np.concatenate([offsets, offsets - window + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    first = np.flatnonzero(is_start)
    count = np.diff(first, append=len(is_start))
    text_idx = offsets.searchsorted(first, "right") - 1
    in_bounds = first + window <= offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    first = first[in_bounds]
    count = count[in_bounds]
    anchor_pos = (minimizers[first] % (1 << _POSITION_BITS)).astype(np.int64)
    anchor = hashes[anchor_pos].view(np.int64)

    # Periodic text gives consecutive runs with the same anchor. Merge them, up to a bounded length.
    starts, lengths = arrays.find_runs(text_idx, anchor)
    starts, occurrences = arrays.find_runs(
        text_idx,
        anchor,
        (first - np.repeat(first[starts], lengths)) // anchors_per_window,
    )
    phase = (anchor_pos - np.repeat(first[starts], occurrences)) % symbol_bytes(window)
    count = np.add.reduceat(count, starts)
    phases = np.bitwise_or.reduceat(1 << phase, starts)
    return text_idx[starts], first[starts], count, anchor[starts], occurrences, phases


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of ``length`` bytes."""
    initial_length = min(length, 8)
    words = np.ndarray(
        len(data) - initial_length + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    hashes = arrays.splitmix64(words << (8 * (8 - initial_length)))
    steps = _doubling_steps(initial_length, length)
    for step, factor in zip(
        steps, arrays.splitmix64(np.arange(1, 64)) | 1, strict=False
    ):
        combined = hashes[:-step] * factor
        combined += hashes[step:]
        hashes = combined
    return hashes


def _doubling_steps(current_length: int, target_length: int) -> Iterator[int]:
    while current_length < target_length:
        yield min(current_length, target_length - current_length)
        current_length *= 2


def _fetch_segment_bytes(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the bytes of each requested segment, keyed by its source text and offset."""
    for batch in arrays.slice_batches(batches, "content", 8 * _SLICE_BYTES):
        data, offsets = arrays.byte_view(batch["content"])
        text_idx = arrays.parent_indices(batch["wanted"].value_lengths().to_numpy())
        first, count, *routing_columns = batch["wanted"].flatten().flatten()
        starts = offsets[text_idx] + first.to_numpy()
        ends = starts + count.to_numpy() + window - 1
        contents = [
            data[start:end].tobytes() for start, end in zip(starts, ends, strict=True)
        ]
        source_keys = pa.StructArray.from_arrays(
            [batch["key"].take(text_idx), first], ["key", "first"]
        )
        yield source_keys, contents, *routing_columns


def _find_duplicates_in_shards(
    batches: Batches, window: int, shard_bytes: int, spill: SpillAllocator
) -> Iterator[Columns]:
    """Pack segments into shards without splitting an anchor, and find each shard's duplicates."""
    shard = SuffixShard(window, spill)
    last_anchor = None
    for batch in arrays.slice_batches(batches, "content", spill.block):
        anchors = batch["anchor"].to_numpy()
        if shard.length >= shard_bytes and anchors[-1] != last_anchor:
            split_idx = int(anchors.searchsorted(last_anchor, "right"))
            shard.add(batch.slice(0, split_idx))
            yield from shard.repeats()
            shard = SuffixShard(window, spill)
            batch = batch.slice(split_idx)
        shard.add(batch)
        last_anchor = anchors[-1]
    yield from shard.repeats()


def _remove_spans(batches: Batches, window: int) -> Iterator[Columns]:
    """Merge each text's window runs, which must be sorted, into spans and remove those spans."""
    for batch in arrays.slice_batches(batches, "content", 32 * _SLICE_BYTES):
        data, offsets = arrays.byte_view(batch["content"])
        pairs, bounds = arrays.list_view(batch["runs"])
        text_idx = arrays.parent_indices(np.diff(bounds) // 2)
        starts = offsets[text_idx] + pairs[::2]
        max_ends = np.maximum.accumulate(starts + pairs[1::2] + window - 1)
        span_start_idx = np.flatnonzero(
            arrays.is_run_start(text_idx) | (starts > np.roll(max_ends, 1))
        )
        text_idx = text_idx[span_start_idx]
        starts = starts[span_start_idx]
        ends = np.maximum.reduceat(max_ends, span_start_idx)

        lengths = np.diff(
            np.stack([starts, ends], axis=1).reshape(-1), prepend=0, append=len(data)
        )
        retained_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        bounds = text_idx.searchsorted(np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
        )
        yield (
            batch["doc_id"],
            np.diff(offsets),
            arrays.list_array(spans, bounds),
            arrays.binary_array(
                retained_bytes,
                offsets - arrays.lengths_to_offsets(ends - starts)[bounds],
            ),
            *batch.drop_columns(["doc_id", "content", "runs"]).columns,
        )
