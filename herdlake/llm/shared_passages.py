"""Find passages shared between documents, measured in words regardless of byte length.

A *window* is a word n-gram, identified by a 64-bit hash. Each block of documents deduplicates its
windows before sending them to the shard that owns the hash, so even a passage found in every
document does not create a hot key. Shards respond only for windows received from multiple blocks;
each block detects the windows shared within it locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from herdlake.llm.support import arrays
from herdlake.llm.support.execution import (
    Columns,
    estimate_input_bytes,
    map_blocks,
    map_group_tables,
    get_shuffle_partitions,
)

_BLOCK_BYTES = 4 << 20
_BLOCK_ROWS = 1 << 14
_SHARDS_PER_PARTITION = 4
_INPUT_BYTES_PER_SHARD = 8 << 20
# A message holds the entries exchanged between one block and one shard. A request entry is a window
# hash and its first position, as a word offset in the block. A response entry is just the position.
_MESSAGES_SCHEMA = "shard long, block long, entries binary, documents binary"
_POSITION_DTYPE = np.dtype(np.int32)
_ENTRY_DTYPE = np.dtype([("window", np.uint64), ("place", _POSITION_DTYPE)])
_PASSAGES_SCHEMA = (
    "doc_id long, version long, passages array<struct<start long, end long>>"
)


def find_shared_passages(texts: DataFrame, words: int) -> DataFrame:
    """Return the shared ``passages`` of each text (``doc_id``, ``version``, ``text``) that has any.

    A word is shared if it lies in a window that also occurs in another row. Words are split on
    ASCII whitespace. Passages (``start``, ``end``) are maximal runs of shared words, as zero-based
    word offsets. ``version`` distinguishes texts with the same id. All columns must be non-null.
    """
    if words < 1:
        raise ValueError("a passage must have at least one word")
    min_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession)
    shard_width = -(
        -(1 << 64)
        // max(min_shards, estimate_input_bytes(texts) // _INPUT_BYTES_PER_SHARD)
    )
    build_requests = partial(
        _build_lookup_requests, words=words, shard_width=shard_width
    )
    requests = map_blocks(
        texts, build_requests, _MESSAGES_SCHEMA, _BLOCK_BYTES, _BLOCK_ROWS
    )
    responses = map_group_tables(
        requests, ["shard"], _find_shared_windows, _MESSAGES_SCHEMA
    )
    passages = map_group_tables(
        responses,
        ["block"],
        partial(_merge_windows_into_passages, words=words),
        _PASSAGES_SCHEMA,
    )
    return passages.distinct()


def _hash_windows(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every window's hash and position, sorted by hash, and each text's word count."""
    vocab, codes, offsets = arrays.split_words(texts.cast(pa.string(), safe=False))
    vocab_bytes = vocab.cast(pa.binary()).to_numpy(False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[codes]
    ngram_size = 1
    while step := min(ngram_size, words - ngram_size):
        hashes = arrays.splitmix64(hashes[:-step]) + hashes[step:]
        ngram_size += step

    lengths = np.diff(offsets)
    positions = arrays.concat_ranges(offsets[:-1], np.maximum(lengths - words + 1, 0))
    positions = positions[np.argsort(hashes[positions])]
    return hashes[positions], positions.astype(_POSITION_DTYPE), lengths


def _build_lookup_requests(
    block: int, batch: pa.RecordBatch, words: int, shard_width: int
) -> Iterator[Columns]:
    hashes, positions, lengths = _hash_windows(batch["text"], words)
    run_starts, occurrences = arrays.find_runs(hashes)
    entries = np.empty(len(run_starts), _ENTRY_DTYPE)
    entries["window"], entries["place"] = hashes[run_starts], np.minimum.reduceat(
        positions, run_starts
    )
    shards = (entries["window"] // shard_width).astype(np.int64)
    starts, counts = arrays.find_runs(shards)
    messages = arrays.binary_array(entries, arrays.lengths_to_offsets(counts))
    yield shards[starts], np.full(len(starts), block), messages, pa.nulls(len(starts))

    # Use a negative shard id to route the block's document metadata, and the duplicate positions
    # omitted from its requests, back to the same block.
    first_pos = np.repeat(entries["place"], occurrences)
    local_duplicates = arrays.compress(
        positions[positions != first_pos], first_pos[positions != first_pos]
    )
    doc_metadata = arrays.compress(
        batch["doc_id"].to_numpy(), batch["version"].to_numpy(), lengths
    )
    yield [~block], [block], [local_duplicates], [doc_metadata]


def _entries(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.byte_view(messages["entries"].combine_chunks())
    return data.view(dtype), offsets // dtype.itemsize


def _find_shared_windows(messages: pa.Table) -> Columns:
    """Return, for each block, the positions of its windows that also occur in another block."""
    if messages["shard"][0].as_py() < 0:
        return [column.combine_chunks() for column in messages.columns]
    entries, offsets = _entries(messages, _ENTRY_DTYPE)
    hashes = np.ascontiguousarray(entries["window"])
    order = np.argsort(hashes)
    _, block_counts = arrays.find_runs(hashes[order])
    shared_idx = np.sort(order[np.repeat(block_counts > 1, block_counts)])
    request_idx, counts = np.unique(
        offsets.searchsorted(shared_idx, "right") - 1, return_counts=True
    )
    responses = arrays.binary_array(
        entries["place"][shared_idx], arrays.lengths_to_offsets(counts)
    )
    shards, blocks = (
        messages[name].to_numpy()[request_idx] for name in ("shard", "block")
    )
    return shards, blocks, responses, pa.nulls(len(request_idx))


def _merge_windows_into_passages(messages: pa.Table, words: int) -> Columns:
    """Merge a block's shared windows into passages for each of its documents."""
    is_metadata = messages["shard"].to_numpy() < 0
    (metadata,) = messages.filter(is_metadata).to_pylist()
    doc_ids, versions, lengths = arrays.decompress(
        metadata["documents"], np.int64, np.int64, np.int64
    )
    duplicate_pos, first_pos = arrays.decompress(
        metadata["entries"], _POSITION_DTYPE, _POSITION_DTYPE
    )
    word_to_text = arrays.parent_indices(lengths)
    offsets = arrays.lengths_to_offsets(lengths)

    is_shared = np.zeros(len(word_to_text), bool)
    is_shared[_entries(messages.filter(~is_metadata), _POSITION_DTYPE)[0]] = True
    is_shared[first_pos[word_to_text[first_pos] != word_to_text[duplicate_pos]]] = True
    is_shared[duplicate_pos] = is_shared[first_pos]

    positions = np.flatnonzero(is_shared)
    text_idx = word_to_text[positions]
    span_start_idx = np.flatnonzero(
        arrays.is_run_start(text_idx) | (positions > np.roll(positions, 1) + words)
    )
    text_idx = text_idx[span_start_idx]
    starts = positions[span_start_idx]
    ends = np.maximum.reduceat(positions, span_start_idx) + words
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )
    matched_idx, counts = np.unique(text_idx, return_counts=True)
    return (
        doc_ids[matched_idx],
        versions[matched_idx],
        arrays.list_array(spans, arrays.lengths_to_offsets(counts)),
    )
