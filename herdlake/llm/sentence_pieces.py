"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

A BPE model merges adjacent pieces from a priority queue, highest score first and leftmost on a tie.
With dropout, a candidate popped from the queue is skipped when a hash of the seed, document,
position and piece falls below the dropout rate. Each seed therefore gives a different segmentation,
and the result for a given seed is deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from herdlake.llm.support import arrays
from herdlake.llm.support.corpus import select_texts
from herdlake.llm.support.execution import Batches, Columns, map_batches

DROPOUT = 0.1

_SPACE_MARK = "▁"
# A string that any common normalisation rule would change.
_NORMALISATION_PROBE = " ﬁ  A\n"
_SLICE_BYTES = 1 << 19
# Words are bucketed by these maximum lengths for vectorised merging. Longer words each use a heap.
_HEIGHTS = (2, 3, 4, 6, 8, 11, 16, 32, 128)
# A queue entry is one packed integer. From high to low bits: score rank, position, merged piece id.
_PIECE_BITS, _POSITION_BITS = 18, 26
_PIECE_MASK = (1 << _PIECE_BITS) - 1
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_MERGE = 1 << 62
_MERGED_SENTINEL = -1
_SLOT_BITS = 21


def encode_documents(
    docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, piece ``ids`` and ``lossless`` (whether they decode to the original text).

    With a dropout of 0 the ids match the SentencePiece library, except that a literal U+2581 uses
    byte fallback, because it would otherwise decode to a space. Empty text has no ids. Duplicate
    rows get identical ids.

    Null text is treated as empty, rows without an id are dropped, other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    return map_batches(
        select_texts(docs).withColumn(
            "key", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
        ),
        partial(_encode_batches, path=model_path, dropout=dropout),
        "doc_id long, ids array<int>, lossless boolean",
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``. Null ids and control pieces are skipped.

    Out-of-vocabulary ids and invalid UTF-8 are replaced with U+FFFD.
    """
    compacted = encoded.selectExpr(
        "bigint(doc_id)", "cast(array_compact(ids) AS array<long>) AS ids"
    )
    return map_batches(
        compacted, partial(_decode_batches, path=model_path), "doc_id long, text string"
    )


def _encode_batches(batches: Batches, path: str, dropout: float) -> Iterator[Columns]:
    for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
        model = load_model(path)
        ids = model.encode(batch["text"], batch["key"].to_numpy(), dropout)
        yield batch["doc_id"], ids, pc.equal(
            model.decode(ids), batch["text"].cast(pa.binary())
        )


def _decode_batches(batches: Batches, path: str) -> Iterator[Columns]:
    for batch in batches:
        decoded_bytes = load_model(path).decode(batch["ids"]).to_pylist()
        yield batch["doc_id"], [text.decode(errors="replace") for text in decoded_bytes]


@lru_cache(maxsize=1)
def load_model(path: str) -> SentencePieceModel:
    return SentencePieceModel(path)


class SentencePieceModel:
    """A BPE model with byte fallback and no text normalisation, stored as lookup tables."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        vocab = model.id_to_piece(list(range(len(model))))
        self._unknown = model.unk_id()
        byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
        self._byte_ids = np.array(model.piece_to_id(byte_pieces), np.int32)
        if (
            self._unknown in self._byte_ids
            or model.decode(model.encode(_NORMALISATION_PROBE)) != _NORMALISATION_PROBE
        ):
            raise ValueError(f"{path} is not a lossless model with byte fallback")
        if len(vocab) > _PIECE_MASK:
            raise ValueError(f"{path} has more than {_PIECE_MASK} pieces")
        self._prefix = "".join(model.encode("a", out_type=str))[:-1].replace(
            _SPACE_MARK, " "
        )

        piece_to_id = {
            piece.replace(_SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(vocab)
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            )
        }
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes[self._unknown] = "�".encode()
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(vocab))]
        )
        self._char_ids = np.full(0x110000, self._unknown, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, piece_to_id):
            self._char_ids[ord(piece)] = piece_to_id[piece]

        scores = np.array(model.get_score(list(range(len(vocab)))))
        self._merges = _MergeTable(
            piece_to_id, ranks=np.unique(-scores, return_inverse=True)[1]
        )
        char_bigrams = {
            pair for piece in piece_to_id for pair in pairwise(map(ord, piece))
        }
        self._joinable = np.zeros(1 << _SLOT_BITS, bool)
        self._joinable[
            _hash_to_slots(_pairs(*self._char_ids[list(char_bigrams)].T))
        ] = True

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as a list of ids. ``keys`` holds one integer dropout seed per text."""
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        texts = pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")
        data, byte_offsets = arrays.byte_view(texts)
        symbols = self._char_ids[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())

        # Split words at character bigrams that occur in no piece, since no merge can cross them.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[
            _hash_to_slots(_pairs(symbols[:-1], symbols[1:]))
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        word_keys = starts + np.repeat(
            keys - offsets[:-1], np.diff(boundaries.searchsorted(offsets))
        )
        for lower_bound, upper_bound in zip((1, *_HEIGHTS), _HEIGHTS, strict=False):
            if len(
                words := np.flatnonzero(
                    (lengths > lower_bound) & (lengths <= upper_bound)
                )
            ):
                self._merge_words(
                    symbols, starts[words], lengths[words], word_keys[words], dropout
                )
        for word in np.flatnonzero(lengths > _HEIGHTS[-1]):
            self._merge_long_word(
                symbols[boundaries[word] : boundaries[word + 1]],
                word_keys[word],
                dropout,
            )

        # Use byte fallback for out-of-vocabulary characters.
        is_lead_byte = data & 0xC0 != 0x80
        ids = np.full(len(data), _MERGED_SENTINEL, np.int32)
        ids[is_lead_byte] = symbols
        fallback_idx = np.flatnonzero(ids == self._unknown)
        fallback_idx = arrays.concat_ranges(
            fallback_idx,
            np.searchsorted([0, 0xC0, 0xE0, 0xF0], data[fallback_idx], "right"),
        )
        ids[fallback_idx] = self._byte_ids[data[fallback_idx]]
        output_idx = np.flatnonzero(ids != _MERGED_SENTINEL)
        return arrays.list_array(ids[output_idx], output_idx.searchsorted(byte_offsets))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes."""
        piece_ids, offsets = arrays.list_view(ids)
        piece_ids = np.where(
            (piece_ids >= 0) & (piece_ids < len(self._spellings)),
            piece_ids,
            self._unknown,
        )
        data, byte_offsets = arrays.byte_view(self._spellings.take(piece_ids))
        texts = arrays.binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.removeprefix(self._prefix.encode()) for text in texts], pa.binary()
        )

    def _merge_words(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        """Apply BPE merges to many words in place, using a padded matrix with a column per word."""
        num_words = len(starts)
        rows = np.arange(lengths.max() + 2)[:, None]
        is_char = (rows > 0) & (rows <= lengths)
        positions = (starts + rows - 1)[is_char]
        grid = np.full(is_char.shape, self._unknown, np.int32)
        grid[is_char] = symbols[positions]
        queues = np.full(grid.shape, _NO_MERGE)
        queues[1:-2] = (
            self._merges.find(grid[1:-2], grid[2:-1]) | rows[1:-2] << _PIECE_BITS
        )

        flat_grid = grid.reshape(-1)
        flat_queues = queues.reshape(-1)
        prev_pos = np.arange(-num_words, grid.size - num_words)
        next_pos = np.arange(num_words, grid.size + num_words)
        while len(word_idx := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            row, piece_id = _unpack_entry(best[word_idx])
            pos = row * num_words + word_idx
            flat_queues[pos] = _NO_MERGE
            accepted = np.flatnonzero(
                ~_is_merge_dropped(keys[word_idx] + row - 1, piece_id, dropout)
            )
            pos = pos[accepted]
            piece_id = piece_id[accepted]
            row = row[accepted]
            left, removed_pos = prev_pos[pos], next_pos[pos]
            right = next_pos[removed_pos]
            flat_grid[pos], flat_grid[removed_pos], flat_queues[removed_pos] = (
                piece_id,
                _MERGED_SENTINEL,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[right] = right, pos
            flat_queues[pos] = (
                self._merges.find(piece_id, flat_grid[right]) | row << _PIECE_BITS
            )
            flat_queues[left] = (
                self._merges.find(flat_grid[left], piece_id)
                | left // num_words << _PIECE_BITS
            )
        symbols[positions] = grid[is_char]

    def _merge_long_word(
        self, symbols: np.ndarray, key: np.int64, dropout: float
    ) -> None:
        piece_ids = [*symbols.tolist(), self._unknown]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(piece_ids) + 1))

        def build_entry(left_pos: int) -> int:
            return (
                self._merges.find_one(
                    piece_ids[left_pos], piece_ids[next_pos[left_pos]]
                )
                | left_pos << _PIECE_BITS
            )

        heap = sorted(map(build_entry, range(len(symbols))))
        while heap and heap[0] < _NO_MERGE:
            best = heapq.heappop(heap)
            pos, piece_id = _unpack_entry(best)
            if best != build_entry(pos) or _is_merge_dropped(
                key + np.array([pos]), piece_id, dropout
            ):
                continue
            piece_ids[pos], piece_ids[next_pos[pos]] = piece_id, _MERGED_SENTINEL
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in {pos, max(prev_pos[pos], 0)}:
                heapq.heappush(heap, build_entry(changed_pos))
        symbols[:] = piece_ids[:-1]


class _MergeTable:
    """Maps piece id pairs to queue entries. Hash collisions are resolved by binary search."""

    def __init__(self, piece_to_id: dict[str, int], ranks: np.ndarray) -> None:
        self._merges = merges = {}
        for piece, piece_id in piece_to_id.items():
            entry = int(ranks[piece_id]) << (_POSITION_BITS + _PIECE_BITS) | piece_id
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    merges[
                        piece_to_id[piece[:split]] << _PIECE_BITS
                        | piece_to_id[piece[split:]]
                    ] = entry
        self._pairs = np.array([*sorted(merges), _NO_MERGE])
        self._entries = np.array(
            [*map(merges.get, self._pairs[:-1].tolist()), _NO_MERGE]
        )
        slots, first_idx, slot_counts = np.unique(
            _hash_to_slots(self._pairs), return_index=True, return_counts=True
        )
        self._index = np.zeros(1 << _SLOT_BITS, np.int32)
        self._index[slots] = np.where(slot_counts > 1, -1, first_idx)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pairs(left, right).reshape(-1)
        entry_idx = self._index.take(_hash_to_slots(pairs)).astype(np.intp)
        collisions = np.flatnonzero(entry_idx < 0)
        entry_idx[collisions] = self._pairs.searchsorted(pairs[collisions])
        missing = (self._pairs.take(entry_idx) != pairs) * _NO_MERGE
        return (self._entries.take(entry_idx) | missing).reshape(left.shape)

    def find_one(self, left: int, right: int) -> int:
        return self._merges.get(left << _PIECE_BITS | right, _NO_MERGE)


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64, copy=False) << _PIECE_BITS | right


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    """Map packed pairs to hash table slots using Fibonacci hashing."""
    hashes = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _unpack_entry(entry: np.ndarray | int) -> tuple:
    return (entry >> _PIECE_BITS) & _POSITION_MASK, entry & _PIECE_MASK


def _is_merge_dropped(
    keyed_positions: np.ndarray, piece_ids: np.ndarray | int, dropout: float
) -> np.ndarray:
    hashes = arrays.splitmix64(keyed_positions ^ (piece_ids << (63 - _PIECE_BITS)))
    return hashes >> 32 < round(dropout * 2**32)
