"""Language model vocabulary, with word shape classes for out-of-vocabulary words.

Words seen at least twice in training get their own token; all others map to a shape token. Words
seen once are a proxy for unseen words and supply the shape counts. The vocabulary grows with the
corpus, so it is sharded by 64-bit word hash. Each block of documents looks up its distinct words in
the shards to get their tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlake.llm.support import arrays
from herdlake.llm.support.execution import (
    Batches,
    Columns,
    map_batches,
    map_blocks,
    map_groups,
    map_group_tables,
    get_shuffle_partitions,
    checkpoint_to_storage,
)

# Four classes each of case, punctuation and length, with or without a digit.
_NUM_SHAPES = 128
# Token id layout: text boundary, shapes, repeat shapes (third or later word in a run), words.
BOUNDARY_TOKEN = 0
SHAPE_TOKEN_OFFSET = 1
REPEAT_TOKEN_OFFSET = SHAPE_TOKEN_OFFSET + _NUM_SHAPES
WORD_TOKEN_OFFSET = REPEAT_TOKEN_OFFSET + _NUM_SHAPES
_SLICE_BYTES = 8 << 20
_BLOCK_BYTES = 4 << 20
_BLOCK_ROWS = 4096
_MESSAGE_DDL = "shard long, block long, payloads array<binary>"


class TokenBlock(NamedTuple):
    """A block of ``rows`` with text replaced by ``n_words``, plus each word's token and weight."""

    number: int
    rows: pa.RecordBatch
    tokens: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary of ``size`` tokens and their ``frequency``.

    Each shape is shared by ``members`` words. ``words`` has one row per word, and ``packed`` holds
    the same entries with their weights, in one row per shard.
    """

    words: DataFrame
    packed: DataFrame
    frequency: DataFrame
    shards: int
    size: int
    members: int
    shape_weights: np.ndarray

    def weighted(self, weights: DataFrame) -> Vocabulary:
        """Return a copy with a ``weight`` for each ``token``, defaulting to 0 if not listed."""
        shape_weights = np.zeros(WORD_TOKEN_OFFSET, np.int64)
        for row in weights.filter(F.col("token") < WORD_TOKEN_OFFSET).collect():
            shape_weights[row.token] = row.weight
        words = self.words.join(weights.hint("merge"), "token", "left").fillna(
            {"weight": 0}
        )
        return replace(
            self, packed=_pack_vocabulary(words), shape_weights=shape_weights
        )

    def map_tokens(
        self,
        docs: DataFrame,
        func: Callable[[TokenBlock], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Tokenise the ``text`` column and apply ``func`` to each resulting block."""
        build_requests = partial(_build_lookup_requests, shards=self.shards)
        requests = map_blocks(
            docs, build_requests, _MESSAGE_DDL, _BLOCK_BYTES, _BLOCK_ROWS
        )
        responses = map_groups(
            self.packed.union(requests),
            ["shard"],
            _lookup_in_shard,
            _MESSAGE_DDL,
            ["block"],
        )
        encode = partial(_encode_block, shape_weights=self.shape_weights)
        return map_groups(
            responses,
            ["block"],
            lambda key, rows: func(encode(*key, rows)),
            schema,
            ["shard"],
        )


def fit_vocabulary(texts: DataFrame, words_per_shard: int) -> Vocabulary:
    """Build a vocabulary of all words that occur more than once."""
    partial_counts = map_batches(
        texts.select("text"), _count_words, "hash long, shape int, n long"
    )
    counts = checkpoint_to_storage(
        partial_counts.groupBy("hash").agg(
            F.min("shape").alias("shape"), F.sum("n").alias("n")
        )
    )
    n_words, n_singletons = counts.selectExpr(
        "count_if(n > 1)", "count_if(n = 1)"
    ).first()
    shards = max(
        get_shuffle_partitions(texts.sparkSession), n_words // words_per_shard + 1
    )

    # Interleave token ids across shards. Frequent words get small ids, which compress well.
    rank = (
        F.row_number().over(Window.partitionBy("shard").orderBy(F.desc("n"), "hash"))
        - 1
    )
    words = checkpoint_to_storage(
        counts.filter("n > 1")
        .select("hash", "n", F.pmod("hash", F.lit(shards)).alias("shard"))
        .withColumn(
            "token", WORD_TOKEN_OFFSET + rank.cast("long") * shards + F.col("shard")
        )
    )
    shapes = counts.filter("n = 1").select(F.col("shape") + SHAPE_TOKEN_OFFSET, "n")
    return Vocabulary(
        words=words,
        packed=_pack_vocabulary(words.withColumn("weight", F.lit(0).cast("long"))),
        frequency=words.select("token", "n").union(shapes),
        shards=shards,
        size=WORD_TOKEN_OFFSET + n_words,
        members=n_singletons + 1,
        shape_weights=np.zeros(WORD_TOKEN_OFFSET, np.int64),
    )


def get_shape_ids(words: pa.Array) -> np.ndarray:
    """Return the shape id of each word."""

    def first_true(*masks: pa.Array) -> np.ndarray:
        return np.select(
            [mask.to_numpy(False) for mask in masks], range(len(masks)), len(masks)
        )

    case = first_true(
        pc.utf8_is_lower(words), pc.utf8_is_title(words), pc.utf8_is_upper(words)
    )
    punctuation = first_true(
        pc.utf8_is_alnum(words),
        pc.utf8_is_alnum(pc.ascii_rtrim(words, ".")),
        pc.utf8_is_alnum(pc.ascii_trim(words, ",;:?()'\"")),
    )
    length = np.searchsorted([3, 6, 12], pc.utf8_length(words).to_numpy())
    digit = first_true(pc.match_substring_regex(words, "[0-9]"))
    return ((case * 4 + punctuation) * 4 + length) * 2 + digit


def _hash_words(words: pa.Array) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False))
    return np.fromiter(digests, np.uint64, len(words)).view(np.int64)


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
        distinct_words, codes, _ = arrays.split_words(batch["text"])
        counts = np.bincount(codes, minlength=len(distinct_words))
        words = distinct_words.filter(counts > 0)
        yield _hash_words(words), get_shape_ids(words), counts[counts > 0]


def _pack_vocabulary(words: DataFrame) -> DataFrame:
    def pack_shard(shard: pa.Table) -> Columns:
        columns = shard.sort_by("hash").select(["hash", "token", "weight"]).columns
        payload = arrays.compress(*(column.to_numpy() for column in columns))
        return [shard["shard"][0].as_py()], [-1], [[payload]]

    return checkpoint_to_storage(
        map_group_tables(words.drop("n"), ["shard"], pack_shard, _MESSAGE_DDL)
    )


def _build_lookup_requests(
    block: int, batch: pa.RecordBatch, shards: int
) -> Iterator[Columns]:
    distinct_words, codes, offsets = arrays.split_words(batch["text"])
    hashes = _hash_words(distinct_words)
    order = np.argsort(hashes % shards, kind="stable")
    hashes = hashes[order]
    codes = np.argsort(order).astype(np.int32)[codes]
    block_payloads = [
        arrays.serialize(
            batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(offsets))
            )
        ),
        arrays.compress(codes),
        arrays.compress(get_shape_ids(distinct_words)[order].astype(np.int16)),
    ]
    rows = [(~block, block, block_payloads)]
    for start, count in zip(*arrays.find_runs(hashes % shards), strict=True):
        rows.append(
            (
                hashes[start] % shards,
                block,
                [arrays.compress(hashes[start : start + count])],
            )
        )
    yield list(zip(*rows, strict=True))


def _lookup_in_shard(key: tuple[int], rows: Iterator[dict]) -> Iterator[Columns]:
    """Resolve one shard's lookups. Its vocabulary row comes first, then each block's request."""
    hashes = tokens = weights = np.zeros(0, np.int64)
    for row in rows:
        payloads = row["payloads"]
        if row["block"] < 0:
            hashes, tokens, weights = arrays.decompress(
                *payloads, np.int64, np.int64, np.int64
            )
            continue
        # A negative shard id marks a block's own data, which passes through unchanged.
        if key[0] >= 0:
            (lookup_keys,) = arrays.decompress(*payloads, np.int64)
            results = (
                arrays.lookup_sorted(hashes, values, lookup_keys, 0)
                for values in (tokens, weights)
            )
            payloads = [arrays.compress(*results)]
        yield [[value] for value in (*key, row["block"], payloads)]


def _encode_block(
    block: int, rows: Iterator[dict], shape_weights: np.ndarray
) -> TokenBlock:
    batch, codes, shapes = next(rows)["payloads"]
    (codes,), (shapes,) = arrays.decompress(codes, np.int32), arrays.decompress(
        shapes, np.int16
    )
    batch = arrays.deserialize(batch)
    responses = (
        arrays.decompress(*row["payloads"], np.int64, np.int64) for row in rows
    )
    word_tokens, weights = np.hstack([np.zeros((2, 0), np.int64), *responses])
    tokens = np.where(word_tokens > 0, word_tokens, SHAPE_TOKEN_OFFSET + shapes)[codes]
    weights = weights[codes]
    # Flag repeated words: a word model cannot detect "of of of of" as junk, as each "of" is likely.
    is_repeat = np.zeros(len(codes) + 1, bool)
    is_repeat[1:-1] = codes[1:] == codes[:-1]
    is_repeat[arrays.lengths_to_offsets(batch["n_words"].to_numpy())] = False
    repeat_indices = np.flatnonzero(is_repeat[1:] & is_repeat[:-1]) + 1
    tokens[repeat_indices] = REPEAT_TOKEN_OFFSET + shapes[codes[repeat_indices]]
    is_shape_token = tokens < WORD_TOKEN_OFFSET
    weights[is_shape_token] = shape_weights[tokens[is_shape_token]]
    return TokenBlock(block, batch, tokens, weights)
