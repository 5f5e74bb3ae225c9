"""Task-local utilities for ragged arrays, stored as flat NumPy arrays plus offsets."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each value, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and those that differ from their predecessor in any key."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal elements."""
    starts = np.flatnonzero(is_run_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, absent: float
) -> np.ndarray:
    """Return the value for each query key, or ``absent`` if missing. ``keys`` must be sorted."""
    result = np.full(len(queries), absent, values.dtype)
    if len(keys):
        # Search in ascending order for cache locality.
        order = np.argsort(queries)
        indices = np.minimum(keys.searchsorted(queries[order]), len(keys) - 1)
        result[order] = np.where(
            keys[indices] == queries[order], values[indices], absent
        )
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of flat values, split at element offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return (word dictionary, dictionary indices, text offsets)."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    return (
        encoded.dictionary,
        indices[is_word],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in ``column``. Larger values get their own slice."""
    for batch in filter(len, batches):
        _, offsets = byte_view(batch[column])
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            count = min(max(int(rows_within_limit), 1), max_rows)
            yield batch.slice(start, count)
            start += count


def compress(*columns: np.ndarray) -> bytes:
    """Compress equal-length numeric columns into one shuffle payload, one byte plane at a time."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(c.nbytes for c in columns)
    )
    chunks = []
    for column in columns:
        for plane in (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize).T
        ):
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def decompress(payload: bytes, *dtypes: type) -> list[np.ndarray]:
    """Restore the columns from a payload produced by ``compress``."""
    plane_offsets = lengths_to_offsets([np.dtype(dtype).itemsize for dtype in dtypes])
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        plane_offsets[-1], -1
    )
    return [
        planes[start:end].T.flatten().view(dtype)
        for dtype, start, end in zip(
            dtypes, plane_offsets, plane_offsets[1:], strict=False
        )
    ]


def serialize(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch into one Arrow IPC payload for shuffling."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def release_memory() -> None:
    """Release freed memory to the OS, since neither Arrow nor glibc does so promptly."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
