"""Build the suffix array and LCP array of one shard by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with priority queues in place of buckets as described
by Bingmann, Fischer and Osipov (2013). A suffix is S-type if it is smaller than the next one and
L-type otherwise. An S-type suffix preceded by an L-type suffix is *leftmost S-type* (LMS). Once the
LMS suffixes are sorted, an ascending pass induces the order of the L-type suffixes and a descending
pass that of the S-type suffixes. Each queue entry stores its longest common prefix (LCP) length
with the previous entry. LMS suffixes are sorted recursively on a text of at most half the length.

Every array is allocated by a ``SpillAllocator`` and processed in blocks, so memory use does not
grow with the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from herdlake.llm.support.arrays import is_run_start, lengths_to_offsets, concat_ranges
from herdlake.llm.support.spill import SpillAllocator, SpillingPriorityQueue

# Suffix positions in sorted order, and the LCP length of each suffix with its predecessor.
SortedBlock = tuple[np.ndarray, np.ndarray]

_INDEX_DTYPE = np.int32
_RANK_BITS = 32
_INDEX_MAX = np.iinfo(_INDEX_DTYPE).max


def sort_suffixes(
    symbols: np.ndarray, cap: int, spill: SpillAllocator
) -> Iterator[SortedBlock]:
    """Return all suffixes in descending order, in blocks, with LCP lengths limited to ``cap``.

    ``symbols`` must be positive integers followed by a single 0 sentinel.
    """
    if len(symbols) >= _INDEX_MAX:
        raise ValueError("a shard must be shorter than 2^31 symbols")
    if len(symbols) == 1:
        return iter([(np.zeros(1, np.int64), np.zeros(1, np.int64))])
    text = _TypedText(symbols, spill)
    return text.induce(_sort_lms_suffixes(text, cap), cap)


def _sort_lms_suffixes(text: _TypedText, cap: int) -> Iterator[SortedBlock]:
    """Yield the LMS suffixes in ascending order."""
    spill, lms_pos = text.spill, text.valleys
    order, reduced_text, n_distinct = _rank_lms_substrings(text)
    reduced_lcp = spill.zeros(len(lms_pos) + 1, _INDEX_DTYPE)
    if n_distinct < len(lms_pos):
        end = len(lms_pos)
        for lms_idx, lcp in sort_suffixes(reduced_text, cap, spill):
            start = end - len(lms_idx)
            order[start:end], reduced_lcp[start + 1 : end + 1] = (
                lms_idx[::-1],
                lcp[::-1],
            )
            end = start

    # Equal ranks mean equal LMS substrings. The first unequal pair may still share a prefix.
    for block in spill.blocks(len(lms_pos)):
        curr, prev = _with_previous(order, block)
        curr_end = lms_pos[curr + reduced_lcp[block]]
        prev_end = lms_pos[prev + reduced_lcp[block]]
        base_lcp = np.minimum(curr_end - lms_pos[curr], cap)
        yield lms_pos[curr], base_lcp + _common_prefix_lengths(
            text.symbols, curr_end, prev_end, cap - base_lcp
        )


def _rank_lms_substrings(text: _TypedText) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort the LMS substrings and return their order, ranks and number of distinct ranks."""
    spill, lms_pos = text.spill, text.valleys
    order = spill.zeros(len(lms_pos), _INDEX_DTYPE)
    ranks = spill.zeros(len(lms_pos), _INDEX_DTYPE)
    unsorted = (
        (lms_pos[block], np.zeros_like(lms_pos[block]))
        for block in spill.blocks(len(lms_pos))
    )
    end = len(lms_pos)
    for positions, _ in text.induce(unsorted, cap=0):
        lms_idx = text.valley_number[positions]
        lms_idx = lms_idx[lms_idx >= 0]
        order[end - len(lms_idx) : end] = lms_idx[::-1]
        end -= len(lms_idx)

    last_rank = 0
    for block in spill.blocks(len(lms_pos)):
        curr, prev = _with_previous(order, block)
        lengths = lms_pos.take(curr + 1, mode="clip") - lms_pos[curr] + 1
        is_new = (
            _common_prefix_lengths(text.bucket, lms_pos[curr], lms_pos[prev], lengths)
            < lengths
        )
        ranks[curr] = block_ranks = last_rank + np.cumsum(is_new & (curr != prev))
        last_rank = int(block_ranks[-1])
    return order, ranks, last_rank + 1


def _with_previous(values: np.ndarray, block: slice) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's values and their predecessors. ``values[0]`` is its own predecessor."""
    curr = values[block]
    return curr, np.concatenate([[values[max(block.start - 1, 0)]], curr[:-1]])


def _common_prefix_lengths(
    values: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions, up to ``limit``."""
    lcp = np.zeros(len(a), _INDEX_DTYPE)
    active = np.flatnonzero((limit > 0) & (a != b))
    offset = 0
    while len(active):
        active = active[values[a[active] + offset] == values[b[active] + offset]]
        offset += 1
        lcp[active] = offset
        active = active[limit[active] > offset]
    return lcp


class _TypedText:
    """A text annotated with each suffix's type and ``bucket``, and the LMS positions (``valleys``).

    ``run`` counts the consecutive equal symbols starting at each position. Suffixes with the same
    first symbol, type and run form a bucket, and buckets are numbered in suffix order. This allows
    a whole run to be induced in one step instead of one step per symbol.
    """

    def __init__(self, symbols: np.ndarray, spill: SpillAllocator) -> None:
        self.symbols, self.spill = symbols, spill
        self.is_s = spill.zeros(len(symbols), bool)
        self.run = spill.zeros(len(symbols), _INDEX_DTYPE)
        # Total length of each run, stored at its last position.
        self.run_length = spill.zeros(len(symbols), _INDEX_DTYPE)
        self.bucket = spill.zeros(len(symbols), _INDEX_DTYPE)
        self.valley_number = spill.zeros(len(symbols), _INDEX_DTYPE)
        self._find_types()
        self._number_buckets()
        self.valleys = self._find_valleys()

    def induce(
        self, lms_blocks: Iterable[SortedBlock], cap: int
    ) -> Iterator[SortedBlock]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        positions = self.spill.zeros(len(self.symbols), _INDEX_DTYPE)
        lcp = self.spill.zeros(len(self.symbols) + 1, _INDEX_DTYPE)
        count = 0
        for block_pos, block_lcp in self._sweep(lms_blocks, cap, falling=False):
            is_l = ~self.is_s[block_pos]
            block = slice(count, count + np.count_nonzero(is_l))
            positions[block], lcp[block], count = (
                block_pos[is_l],
                block_lcp[is_l],
                block.stop,
            )
        positions, lcp = positions[:count][::-1], lcp[count:0:-1]
        seeds = ((positions[block], lcp[block]) for block in self.spill.blocks(count))
        return self._sweep(seeds, cap, falling=True)

    def _sweep(
        self, seeds: Iterable[SortedBlock], cap: int, falling: bool
    ) -> Iterator[SortedBlock]:
        """Pop suffixes in order, pushing each one's preceding run if it has the type being induced.

        Queue entries are (key, position, LCP length). The key packs the bucket followed by the rank
        of the inducing suffix.
        """

        def get_buckets(positions: np.ndarray) -> np.ndarray:
            buckets = self.bucket.take(positions).astype(np.int64)
            return len(self.symbols) - buckets if falling else buckets

        queue = SpillingPriorityQueue(3, self.spill)
        rank = 0
        for positions, lcp in seeds:
            keys = get_buckets(positions) << _RANK_BITS | np.arange(
                rank, rank + len(positions)
            )
            queue.push(np.stack([keys, positions, lcp], axis=1))
            rank += len(positions)

        lcp_tracker = _LcpTracker(self, cap) if cap else None
        rank, count = 0, 0
        while len(head := queue.smallest(2 * count + 256)):
            buckets, positions = head[:, 0] >> _RANK_BITS, head[:, 1]
            prev_pos = np.where(positions, positions, len(self.symbols)) - 1
            run_lengths = self.run_length.take(prev_pos) * (
                self.is_s.take(prev_pos) == falling
            )
            # Pop only the entries that no newly induced suffix would precede.
            targets = get_buckets(prev_pos)
            min_target = np.minimum.accumulate(
                np.where(run_lengths, targets, _INDEX_MAX)
            )
            count = 1 + np.count_nonzero(buckets[1:] <= min_target[:-1])
            queue.pop(count)
            positions, lcp = positions[:count], head[:count, 2]

            inducers = np.flatnonzero(run_lengths[:count])
            run_lengths = run_lengths[inducers]
            induced = prev_pos[inducers]
            targets = targets[inducers]
            if run_lengths.sum() > len(run_lengths):
                induced = concat_ranges(induced + 1 - run_lengths, run_lengths)
                inducers = np.repeat(inducers, run_lengths)
                targets = get_buckets(induced)
            entries = np.zeros((len(induced), 3), np.int64)
            entries[:, 0], entries[:, 1] = (
                targets << _RANK_BITS | (rank + inducers),
                induced,
            )
            if lcp_tracker:
                lcp = lcp_tracker.of_popped(buckets[:count], positions, lcp)
                inducer_lcp = lcp_tracker.between_inducers(lcp, rank, inducers, targets)
                entries[:, 2] = np.minimum(self.run.take(induced) + inducer_lcp, cap)
            queue.push(entries)
            rank += count
            yield positions, lcp

    def _find_types(self) -> None:
        last = len(self.symbols) - 1
        self.is_s[last] = self.run[last] = 1
        for block in reversed(list(self.spill.blocks(last))):
            curr = self.symbols[block]
            following = self.symbols[block.start + 1 : block.stop + 1]
            # A run that crosses the block boundary takes its end position from the next block.
            is_end = curr != following
            ends = np.append(
                np.flatnonzero(is_end), len(curr) + self.run[block.stop] - 1
            )
            run_is_s = np.append((curr < following)[is_end], self.is_s[block.stop])
            run_idx = lengths_to_offsets(is_end)[:-1]
            self.is_s[block], self.run[block] = (
                run_is_s[run_idx],
                ends[run_idx] + 1 - np.arange(len(curr)),
            )

    def _number_buckets(self) -> None:
        """Number each symbol's buckets: L-type by ascending run, then S-type by descending run."""
        length = len(self.symbols)
        offsets = self.spill.zeros(2 * int(self.symbols.max()) + 3, _INDEX_DTYPE)
        for block in self.spill.blocks(length):
            typed_symbols = 2 * self.symbols[block].astype(np.int64) + self.is_s[block]
            run = self.run[block]
            np.maximum.at(offsets, typed_symbols + 1, run)
            np.maximum.at(
                self.run_length, np.arange(block.start, block.stop) + run - 1, run
            )
        for block in self.spill.blocks(len(offsets)):
            offsets[block] = (
                np.cumsum(offsets[block]) + offsets[max(block.start - 1, 0)]
            )
        for block in self.spill.blocks(length):
            is_s, run = self.is_s[block], self.run[block]
            offset = offsets[2 * (self.symbols[block].astype(np.int64) + is_s)]
            self.bucket[block] = offset + np.where(is_s, -run, run - 1)

    def _find_valleys(self) -> np.ndarray:
        lms_pos = self.spill.zeros(len(self.symbols) // 2, _INDEX_DTYPE)
        count = 0
        for block in self.spill.blocks(len(self.symbols)):
            is_s, prev_is_s = _with_previous(self.is_s, block)
            block_lms = block.start + np.flatnonzero(is_s & ~prev_is_s)
            self.valley_number[block] = -1
            self.valley_number[block_lms] = np.arange(count, count + len(block_lms))
            lms_pos[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        return lms_pos[:count]


class _LcpTracker:
    """Track LCP lengths during one induction pass.

    The LCP of adjacent suffixes in a bucket is their run length plus the LCP of their two inducing
    suffixes. The latter is the range minimum of the LCP lengths popped between those two.
    """

    def __init__(self, text: _TypedText, cap: int) -> None:
        self._text, self._cap = text, cap
        self._last_inducer = text.spill.zeros(len(text.symbols) + 1, _INDEX_DTYPE)
        self._last_rank_of_length = np.full(cap + 1, -1)
        self._last_bucket = -1
        self._last_position = len(text.symbols) - 1

    def of_popped(
        self, buckets: np.ndarray, positions: np.ndarray, queued_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the LCP lengths of popped suffixes, recomputed at bucket boundaries.

        The first suffix of a bucket shares at most one run with the last of the previous bucket.
        """
        symbols, run = self._text.symbols, self._text.run
        bucket_starts = np.flatnonzero(
            buckets != np.concatenate([[self._last_bucket], buckets[:-1]])
        )
        curr = positions[bucket_starts]
        prev = np.where(
            bucket_starts, positions[bucket_starts - 1], self._last_position
        )
        lcp = queued_lcp.copy()
        same_symbol = (symbols[curr] == symbols[prev]) & (curr != prev)
        lcp[bucket_starts] = (
            np.minimum(np.minimum(run[curr], run[prev]), self._cap) * same_symbol
        )
        self._last_bucket, self._last_position = buckets[-1], positions[-1]
        return lcp

    def between_inducers(
        self, lcp: np.ndarray, rank: int, inducers: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each inducer's LCP length with the previous inducer for the same target bucket."""
        order = np.argsort(targets << _RANK_BITS | inducers)
        inducers = inducers[order]
        targets = targets[order]
        range_min = np.empty(len(order), np.int64)
        range_min[1:] = np.minimum.reduceat(
            np.append(lcp, 0).astype(_INDEX_DTYPE), inducers + 1
        )[:-1]

        # For the first push into each bucket, the range extends back into earlier batches.
        bucket_starts = np.flatnonzero(is_run_start(targets))
        last_rank_up_to = np.maximum.accumulate(self._last_rank_of_length)
        prior_min = last_rank_up_to.searchsorted(
            self._last_inducer[targets[bucket_starts]], "right"
        )
        range_min[bucket_starts] = np.minimum(
            prior_min, np.minimum.accumulate(lcp)[inducers[bucket_starts]]
        )

        self._last_inducer[targets] = rank + inducers
        self._last_rank_of_length[lcp] = np.arange(rank, rank + len(lcp))
        inducer_lcp = np.empty_like(range_min)
        inducer_lcp[order] = range_min
        return inducer_lcp
