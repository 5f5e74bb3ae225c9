"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
from threading import Timer

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer, pre_tokenizers

from herdlake.llm.support.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    release_memory,
)

ID_DTYPE = np.dtype("<u4")
# About 70 MB per Python worker.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 1000
_IDLE_TIMEOUT_SECONDS = 10

_encoder_cache: dict[str, tuple[Encoder, Timer]] = {}


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the vocabulary path in ``folder`` (default ``$TOKENIZER_DIR``), used on every node."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_encoder(path: str) -> Encoder:
    """Return this worker's encoder, cached across tasks and evicted after an idle timeout."""
    encoder, eviction_timer = _encoder_cache.get(path) or (Encoder(path), None)
    if eviction_timer:
        eviction_timer.cancel()
    eviction_timer = Timer(_IDLE_TIMEOUT_SECONDS, _evict_encoder, [path])
    eviction_timer.daemon = True
    _encoder_cache[path] = encoder, eviction_timer
    eviction_timer.start()
    return encoder


def _evict_encoder(path: str) -> None:
    _encoder_cache.pop(path, None)
    release_memory()


class Encoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a word with its trailing whitespace. For such tokenizers,
    texts are split at that boundary and word encodings are cached, which is several times faster.
    """

    def __init__(self, path: str) -> None:
        # Disable parallelism because each task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._by_word = _encodes_words_independently(self._tokenizer)
        self._token_bytes = np.zeros(self.size, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``end_id`` appended to each text, and the text offsets."""
        if self._by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = _flatten_ids(encodings)
            offsets = lengths_to_offsets([len(encoding) for encoding in encodings])
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        # Match visible ASCII or the last byte of a two-byte letter, as neither can be whitespace.
        is_non_space = (data > 0x20) & (data < 0x7F)
        is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        is_boundary[1:-1] = is_non_space[:-1] & (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._look_up(words.dictionary.to_numpy(False).tolist()), pa.binary()
        )
        ids, offsets = byte_view(encoded.take(words.indices))
        return (
            ids.view(ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_DTYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        # Evict the newest entries first, since frequent words tend to be cached early.
        if len(self._known) > _MAX_CACHED_WORDS:
            while len(self._known) > _MAX_CACHED_WORDS * 3 // 4:
                self._known.popitem()
        cache_misses = list(itertools.filterfalse(self._known.__contains__, words))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(cache_misses[start : start + _WORDS_PER_CALL])
        encoded = list(map(self._known.__getitem__, words))
        for word in cache_misses:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del self._known[word]
        return encoded

    def _learn(self, words: list[bytes]) -> None:
        ids = _flatten_ids(
            self._tokenizer.encode_batch_fast(
                [list(map(bytes.decode, words))],
                is_pretokenized=True,
                add_special_tokens=False,
            )
        )
        word_offsets = lengths_to_offsets(list(map(len, words)))
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        self._known.update(
            zip(words, binary_array(ids, offsets).to_numpy(False), strict=True)
        )


def _flatten_ids(encodings: list[Encoding]) -> np.ndarray:
    return np.fromiter(
        itertools.chain.from_iterable(encoding.ids for encoding in encodings), ID_DTYPE
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            all(" " < char <= "~" for char in token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
