"""Arrays and a priority queue that spill to disk when a task's data does not fit in memory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark.sql import SparkSession

from herdlake.sources import files
from herdlake.sources.workspace import intermediate_folder

_HEAD_ROWS = 8192
_SAMPLE_INTERVAL = 64
_MAX_RUNS = 48


def mounted_spill_folder(spark: SparkSession) -> str | None:
    """Return a new folder in shared storage, or None if tasks cannot open it as a local path."""
    uri = urlparse(files.qualify_path(spark, intermediate_folder(spark)))
    return unquote(uri.path) if uri.scheme == "file" else None


@dataclass(frozen=True)
class SpillAllocator:
    """Allocator that memory-maps arrays larger than ``memory_bytes`` in ``folder``, if set.

    The backing files are anonymous and deleted with their arrays, so a failed task leaks no files.
    """

    folder: str | None
    memory_bytes: int = 16 << 20

    @property
    def block(self) -> int:
        """The number of elements to process at a time."""
        return max(self.memory_bytes // 128, 16)

    def zeros(self, shape: int | tuple[int, ...], dtype: type) -> np.ndarray:
        if (
            self.folder is None
            or np.prod(shape) * np.dtype(dtype).itemsize <= self.memory_bytes
        ):
            return np.zeros(shape, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as backing_file:
            return np.asarray(np.memmap(backing_file, dtype, "w+", shape=shape))

    def blocks(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )


class SpillingPriorityQueue:
    """A priority queue of integer tuples with bulk push and pop. First fields must be unique.

    The smallest tuples are kept in a small sorted head buffer. The rest are stored in sorted runs,
    which spill to disk as they grow and are only read sequentially.
    """

    def __init__(self, n_fields: int, spill: SpillAllocator) -> None:
        self._spill = spill
        self._head = np.zeros((0, n_fields), np.int64)
        self._bound = -1
        self._unsorted: list[np.ndarray] = []
        self._small_runs: list[np.ndarray] = []
        self._large_runs: list[np.ndarray] = []
        self._held_bytes = 0

    def push(self, tuples: np.ndarray) -> None:
        in_head_range = tuples[:, 0] <= self._bound
        if in_head_range.any():
            self._head = _concat_and_sort(
                [self._head, tuples.compress(in_head_range, axis=0)], "stable"
            )
            tuples = tuples.compress(~in_head_range, axis=0)
        self._unsorted.append(tuples)
        self._held_bytes += tuples.nbytes
        if (
            self._held_bytes > self._spill.memory_bytes
            or len(self._small_runs) > _MAX_RUNS
        ):
            self._consolidate()

    def smallest(self, count: int) -> np.ndarray:
        """Peek at up to ``count`` smallest tuples, in order. Empty only if the queue is empty."""
        if not len(self._head):
            self._refill()
        return self._head[:count]

    def pop(self, count: int) -> None:
        """Remove the first ``count`` tuples returned by ``smallest``."""
        self._head = self._head[count:]

    def _consolidate(self) -> None:
        merged = _concat_and_sort([*self._small_runs, *self._unsorted])
        self._unsorted, self._small_runs, self._held_bytes = [], [merged], merged.nbytes
        if merged.nbytes > self._spill.memory_bytes // 2:
            run = SpillAllocator(self._spill.folder, memory_bytes=0).zeros(
                merged.shape, np.int64
            )
            run[:] = merged
            self._large_runs.append(run)
            self._small_runs, self._held_bytes = [], 0

    def _refill(self) -> None:
        if self._unsorted:
            self._small_runs.append(_concat_and_sort(self._unsorted))
            self._unsorted = []
        runs = [self._head, *self._small_runs, *self._large_runs]
        sampled_keys = np.concatenate(
            [run[:_HEAD_ROWS, 0][::-_SAMPLE_INTERVAL] for run in runs]
        )
        if not len(sampled_keys):
            return
        self._bound = np.sort(sampled_keys)[: _HEAD_ROWS // _SAMPLE_INTERVAL][-1]
        prefixes = []
        for runs in (self._small_runs, self._large_runs):
            splits = [
                run[:_HEAD_ROWS, 0].searchsorted(self._bound, "right") for run in runs
            ]
            prefixes += [run[:split] for run, split in zip(runs, splits, strict=True)]
            runs[:] = [
                run[split:]
                for run, split in zip(runs, splits, strict=True)
                if split < len(run)
            ]
        self._head = _concat_and_sort(prefixes, "stable")


def _concat_and_sort(chunks: list[np.ndarray], kind: str | None = None) -> np.ndarray:
    tuples = np.concatenate(chunks)
    return tuples.take(tuples[:, 0].argsort(kind=kind), axis=0)
