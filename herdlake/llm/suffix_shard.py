"""Find the repeated windows in one shard using a sparse suffix array.

Identical windows have their anchor at the same offset. Text segments are therefore padded to align
the anchor to a four-byte boundary, and only the aligned suffixes are sorted, treating the text as
four-byte symbols. A window then consists of a *core* of whole symbols plus a few unaligned bytes on
either side. Longest common prefix (LCP) lengths identify equal cores, and the unaligned bytes are
compared directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from herdlake.llm.induced_sort import SortedBlock, sort_suffixes
from herdlake.llm.support import arrays
from herdlake.llm.support.execution import Columns
from herdlake.llm.support.spill import SpillAllocator, SpillingPriorityQueue

# A symbol's bytes and position are packed into one key of the priority queue that ranks symbols.
_SYMBOL_BYTES = 4
_POSITION_BITS = 31


def symbol_bytes(window: int) -> int:
    """Return a symbol width such that a window at any offset contains at least one whole symbol."""
    return min(_SYMBOL_BYTES, (window + 1) // 2)


class SuffixShard:
    """A buffer of concatenated text segments. ``length`` is the number of bytes in use."""

    def __init__(self, window: int, spill: SpillAllocator) -> None:
        self._window, self._spill = window, spill
        self._width = symbol_bytes(window)
        self._core = (window + 1) // self._width - 1
        self._bytes = np.zeros(0, np.uint8)
        self._keys: list[pa.Array] = []
        self._bounds: list[np.ndarray] = []
        self.length = 0

    def add(self, batch: pa.RecordBatch) -> None:
        """Append a batch of segments with ``key``, ``content`` and ``phases`` columns.

        Bit ``n`` of ``phases`` is set if an anchor starts ``n`` bytes into a symbol. Only periodic
        text has multiple phases, and it is stored once per phase.
        """
        width = self._width
        data, offsets = arrays.byte_view(batch["content"])
        segments, phases = np.nonzero(
            (batch["phases"].to_numpy()[:, None] >> np.arange(width)) & 1
        )
        lengths = np.diff(offsets)[segments]
        padding = -phases % width
        slots = self.length + arrays.lengths_to_offsets(
            (padding + lengths + width - 1) // width * width
        )
        if slots[-1] > len(self._bytes):
            resized = self._spill.zeros(2 * int(slots[-1]), np.uint8)
            resized[: self.length] = self._bytes[: self.length]
            self._bytes = resized
        starts = slots[:-1] + padding
        self._bytes[arrays.concat_ranges(starts, lengths)] = data[
            arrays.concat_ranges(offsets[segments], lengths)
        ]
        self._keys.append(batch["key"].take(segments))
        self._bounds.append(np.stack([starts, starts + lengths]))
        self.length = int(slots[-1])

    def repeats(self) -> Iterator[Columns]:
        """Yield runs of repeated windows as (segment key, first window offset, window count)."""
        if not self.length:
            return
        segment_starts, segment_ends = np.concatenate(self._bounds, axis=1)
        is_repeated = self._spill.zeros(self.length, bool)
        suffixes = sort_suffixes(self._symbols(), self._core, self._spill)
        for positions, core_ids in _iter_prefix_groups(
            suffixes, self._core, self._spill.block
        ):
            positions = positions * self._width
            segments = segment_starts.searchsorted(positions, "right") - 1
            min_start = segment_starts[segments]
            max_start = segment_ends[segments] - self._window
            for core_offset in range(self._width):
                starts = positions - core_offset
                in_bounds = (min_start <= starts) & (starts <= max_start)
                is_repeated[
                    self._equal_windows(
                        starts[in_bounds], core_ids[in_bounds], core_offset
                    )
                ] = True

        keys = pa.concat_arrays(self._keys)
        for block in self._spill.blocks(self.length):
            starts = block.start + np.flatnonzero(is_repeated[block])
            segments = segment_starts.searchsorted(starts, "right") - 1
            run_starts, counts = arrays.find_runs(
                segments, starts - np.arange(len(starts))
            )
            yield keys.take(segments[run_starts]), starts[run_starts] - segment_starts[
                segments[run_starts]
            ], counts

    def _symbols(self) -> np.ndarray:
        """Return the 1-based dense rank of each symbol, followed by a 0 sentinel."""
        words = self._bytes[: self.length].reshape(-1, self._width)
        queue = SpillingPriorityQueue(1, self._spill)
        for block in self._spill.blocks(len(words)):
            keys = (_pack_big_endian(words[block]) << _POSITION_BITS) | np.arange(
                block.start, block.stop
            )
            queue.push(keys[:, None])

        symbols = self._spill.zeros(len(words) + 1, np.int32)
        last_rank, last_value = 0, -1
        while len(keys := queue.smallest(self._spill.block)[:, 0]):
            queue.pop(len(keys))
            values, positions = np.divmod(keys, 1 << _POSITION_BITS)
            symbols[positions] = ranks = last_rank + np.cumsum(
                np.diff(values, prepend=last_value) > 0
            )
            last_rank, last_value = ranks[-1], values[-1]
        return symbols

    def _equal_windows(
        self, starts: np.ndarray, core_ids: np.ndarray, core_offset: int
    ) -> np.ndarray:
        """Return the starts of duplicates among windows whose core is at byte ``core_offset``."""
        unaligned_offsets = np.r_[
            0:core_offset, core_offset + self._core * self._width : self._window
        ]
        unaligned = _pack_big_endian(self._bytes[starts[:, None] + unaligned_offsets])
        order = np.lexsort((unaligned, core_ids))
        _, counts = arrays.find_runs(core_ids[order], unaligned[order])
        return starts[order[np.repeat(counts > 1, counts)]]


def _pack_big_endian(rows: np.ndarray) -> np.ndarray:
    """Pack each row of up to seven bytes into one big-endian integer."""
    return rows @ (256 ** np.arange(rows.shape[1]))[::-1]


def _iter_prefix_groups(
    suffixes: Iterable[SortedBlock], prefix_length: int, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (positions, group ids), never splitting a group across blocks.

    Suffixes are in the same group if their first ``prefix_length`` symbols match.
    """

    def assign_group_ids(chunks: list[SortedBlock]) -> tuple[np.ndarray, np.ndarray]:
        positions, lcp = map(np.concatenate, zip(*chunks, strict=True))
        return positions, np.cumsum(lcp < prefix_length)

    chunks, n_buffered = [], 0
    for positions, lcp in suffixes:
        if n_buffered >= block_size and lcp.min() < prefix_length:
            boundary = np.argmax(lcp < prefix_length)
            yield assign_group_ids([*chunks, (positions[:boundary], lcp[:boundary])])
            chunks, n_buffered, positions, lcp = (
                [],
                0,
                positions[boundary:],
                lcp[boundary:],
            )
        chunks.append((positions, lcp))
        n_buffered += len(positions)
    yield assign_group_ids(chunks)
