"""Build each document's word shingle set, sorted by ascending document frequency.

Document frequencies are computed in one request/response exchange. Each block of documents sends
each distinct shingle once to the shard that counts it, so even a shingle present in every document
does not become a hot key. Shards respond only for shingles that occur in multiple documents. The
rest cannot be in any intersection and only count towards the set size.

Shingles are identified by a 52-bit hash. About one in 20 million texts of 20,000 words contains a
collision.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from herdlake.llm.support import arrays
from herdlake.llm.support.corpus import select_texts
from herdlake.llm.support.execution import (
    Columns,
    estimate_input_bytes,
    map_blocks,
    map_group_tables,
    get_shuffle_partitions,
)

_BLOCK_BYTES = 4 << 20
# A shingle hash and its document's index within the block are packed into one 64-bit integer.
_DOC_INDEX_BITS = 12
_SHINGLE_BITS = 64 - _DOC_INDEX_BITS
_MAX_DOC_INDEX = (1 << _DOC_INDEX_BITS) - 1
_SHARDS_PER_PARTITION = 4
_INPUT_BYTES_PER_SHARD = 8 << 20
# A message carries the entries for one (block, shard) pair. An entry's high bits are the shingle's
# offset within its shard. Its low bits are a tag: the document index if only one document in the
# block contains the shingle, otherwise _MAX_DOC_INDEX plus the number of documents that do.
_MESSAGES_SCHEMA = "shard long, block long, entries binary, documents binary"
_TAG_BITS = _DOC_INDEX_BITS + 1
_TAG_MASK = (1 << _TAG_BITS) - 1
_RESPONSE_DTYPE = np.dtype([("entry", np.int64), ("frequency_class", np.uint8)])
_SETS_SCHEMA = "doc_id long, n_shingles long, shared array<long>, n_shared int, prefix int, anchor long"


def build_shingle_sets(docs: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Return one row per document with ``n_shingles`` and the inputs for a similarity join.

    ``shared`` lists the shingles that also occur in another document, sorted by frequency class and
    then by hash. Under any global ordering, two sets that meet the threshold overlap in their first
    ``prefix`` shingles. ``anchor`` is the prefix shingle that near-duplicates most likely share:
    the first one in the prefix's last frequency class. ``prefix`` is 0 for a set with too few
    shared shingles to match any other.
    """
    min_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    shard_width = -(
        -(1 << _SHINGLE_BITS)
        // max(min_shards, estimate_input_bytes(docs) // _INPUT_BYTES_PER_SHARD)
    )
    build_requests = partial(
        _build_lookup_requests, words=words, shard_width=shard_width
    )
    requests = map_blocks(
        select_texts(docs),
        build_requests,
        _MESSAGES_SCHEMA,
        _BLOCK_BYTES,
        _MAX_DOC_INDEX + 1,
    )
    responses = map_group_tables(
        requests, ["shard"], _compute_frequency_classes, _MESSAGES_SCHEMA
    )
    sort_shingles = partial(_order, threshold=threshold, shard_width=shard_width)
    return map_group_tables(responses, ["block"], sort_shingles, _SETS_SCHEMA)


def _extract_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, document index) pairs in sorted order."""
    vocabulary, word_indices, offsets = arrays.split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(False)
    lengths = np.diff(offsets)
    # Zero-pad each text so that one shorter than a shingle yields a single shingle of all its words.
    starts = arrays.lengths_to_offsets(lengths + words)
    padded = np.zeros(starts[-1], np.uint64)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    padded[arrays.concat_ranges(starts[:-1], lengths)] = word_hashes[word_indices]
    hashes = padded[: len(padded) - words + 1]
    for shift in range(1, words):
        hashes = arrays.splitmix64(hashes) + padded[shift : shift + len(hashes)]

    counts = np.maximum(lengths - words + 1, np.minimum(lengths, 1))
    pairs = (
        hashes[arrays.concat_ranges(starts[:-1], counts)]
        >> _DOC_INDEX_BITS
        << _DOC_INDEX_BITS
    )
    pairs |= arrays.parent_indices(counts).astype(np.uint64)
    pairs.sort()
    pairs = pairs[arrays.is_run_start(pairs)]
    return (pairs >> _DOC_INDEX_BITS).astype(np.int64), (pairs & _MAX_DOC_INDEX).astype(
        np.int16
    )


def _build_lookup_requests(
    block: int, batch: pa.RecordBatch, words: int, shard_width: int
) -> Iterator[Columns]:
    shingles, doc_indices = _extract_shingles(batch["text"], words)
    run_starts, doc_counts = arrays.find_runs(shingles)
    shards, shard_offsets = np.divmod(shingles[run_starts], shard_width)
    entries = shard_offsets << _TAG_BITS | np.where(
        doc_counts == 1, doc_indices[run_starts], _MAX_DOC_INDEX + doc_counts
    )
    starts, counts = arrays.find_runs(shards)
    messages = arrays.binary_array(entries, arrays.lengths_to_offsets(counts))
    yield shards[starts], np.full(len(starts), block), messages, pa.nulls(len(starts))

    # A negative shard id routes block metadata back to the same block: its documents, and the
    # document indices that the tags do not encode.
    is_multi_doc = np.repeat(doc_counts > 1, doc_counts)
    postings = arrays.compress(
        np.diff(shingles[is_multi_doc], prepend=0), doc_indices[is_multi_doc]
    )
    set_sizes = np.bincount(doc_indices, minlength=len(batch))
    yield [~block], [block], [postings], [
        arrays.compress(batch["doc_id"].to_numpy(), set_sizes)
    ]


def _entries(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.byte_view(messages["entries"].combine_chunks())
    return data.view(dtype), offsets // dtype.itemsize


def _compute_frequency_classes(messages: pa.Table) -> Columns:
    """Return, per block, the frequency class of each shingle that occurs in multiple documents."""
    shards = messages["shard"].to_numpy()
    blocks = messages["block"].to_numpy()
    if shards[0] < 0:
        return [column.combine_chunks() for column in messages.columns]
    entries, offsets = _entries(messages, np.dtype(np.int64))
    order = np.argsort(entries)
    run_starts, block_counts = arrays.find_runs(entries[order] >> _TAG_BITS)
    doc_counts = np.add.reduceat(
        np.maximum((entries[order] & _TAG_MASK) - _MAX_DOC_INDEX, 1), run_starts
    )
    classes = np.empty(len(entries), np.uint8)
    classes[order] = np.repeat(
        np.ceil(np.log2(doc_counts)).astype(np.uint8), block_counts
    )

    shared = np.flatnonzero(classes)
    records = np.rec.fromarrays([entries[shared], classes[shared]], _RESPONSE_DTYPE)
    counts = np.diff(shared.searchsorted(offsets))
    nonempty = np.flatnonzero(counts)
    responses = arrays.binary_array(
        records, arrays.lengths_to_offsets(counts[nonempty])
    )
    return shards[nonempty], blocks[nonempty], responses, pa.nulls(len(nonempty))


def _order(messages: pa.Table, threshold: Fraction, shard_width: int) -> Columns:
    (metadata,) = messages.filter(pc.less(messages["shard"], 0)).to_pylist()
    doc_ids, set_sizes = arrays.decompress(metadata["documents"], np.int64, np.int64)
    deltas, posting_doc_indices = arrays.decompress(
        metadata["entries"], np.int64, np.int16
    )
    responses = messages.filter(pc.greater_equal(messages["shard"], 0))
    records, offsets = _entries(responses, _RESPONSE_DTYPE)
    shard_starts = np.repeat(
        responses["shard"].to_numpy() * shard_width, np.diff(offsets)
    )
    shingles = shard_starts + (records["entry"] >> _TAG_BITS)
    tags = records["entry"] & _TAG_MASK

    # Pack the frequency class above the hash so that the rarest shingles sort first.
    sort_keys = records["frequency_class"].astype(np.int64) << _SHINGLE_BITS | shingles
    hash_order = np.argsort(shingles)
    posting_keys = sort_keys[
        hash_order[shingles[hash_order].searchsorted(np.cumsum(deltas))]
    ]
    sort_keys = np.concatenate([sort_keys[tags <= _MAX_DOC_INDEX], posting_keys])
    doc_indices = np.concatenate(
        [tags[tags <= _MAX_DOC_INDEX].astype(np.int16), posting_doc_indices]
    )

    n_shared = np.bincount(doc_indices, minlength=len(set_sizes))
    min_overlap = -(-set_sizes * threshold.numerator // threshold.denominator)
    prefix = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    is_candidate = prefix > 0
    sort_keys = sort_keys[is_candidate[doc_indices]]
    doc_indices = doc_indices[is_candidate[doc_indices]]
    order = np.lexsort((sort_keys, doc_indices))
    sort_keys = sort_keys[order]
    doc_indices = doc_indices[order]

    offsets = arrays.lengths_to_offsets(n_shared * is_candidate)
    class_starts, _ = arrays.find_runs(doc_indices, sort_keys >> _SHINGLE_BITS)
    anchors = np.zeros(len(set_sizes), np.int64)
    prefix_ends = (offsets[:-1] + prefix)[is_candidate]
    anchors[is_candidate] = sort_keys[
        class_starts[class_starts.searchsorted(prefix_ends) - 1]
    ]
    return (
        doc_ids,
        set_sizes,
        arrays.list_array(sort_keys, offsets),
        np.diff(offsets),
        prefix,
        anchors,
    )
