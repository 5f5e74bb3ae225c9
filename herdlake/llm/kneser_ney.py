"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

N-grams are partitioned into shard families by the last word of their context. A family is a single
shard unless a frequent word skews it, in which case it is sub-partitioned by the preceding word. A
shard and its family's bigrams contain every count needed for an n-gram's probability except the
unigram count, which is looked up with the word in the vocabulary shards. Only the discounts and a
few totals are global.

To score a corpus, the n-grams of each document block are shuffled to their shards and joined with
the counts. Each shard returns one partial sum per document. Hot shards are replicated in proportion
to their share of the load.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.support import arrays
from herdlake.llm.support.execution import (
    Batches,
    Columns,
    estimate_input_bytes,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    checkpoint_to_storage,
)
from herdlake.llm.word_classes import (
    BOUNDARY_TOKEN,
    WORD_TOKEN_OFFSET,
    TokenBlock,
    Vocabulary,
    fit_vocabulary,
)
from herdlake.session import report_frame

NGRAM_ORDER = 3
TOKENS_PER_SHARD = 1 << 19
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Larger corpora are scored in multiple passes to limit the n-gram data on disk at any one time.
BYTES_PER_PASS = 64 << 20

# Each pass reads the whole model, so cap the number of passes and let their size grow instead.
_MAX_PASSES = 6
# Splitting a family duplicates its bigrams, so allow its shards this multiple of the target size.
_SHARD_SLACK = 4
_MERGE_INTERVAL = 1 << 19
# Negative log probabilities are summed in fixed point so totals do not depend on summation order.
_NATS_PER_UNIT = 2.0**-10
# Sentinel block ids for model rows. They sort before all real blocks.
_BIGRAMS, _COUNTS = -2, -1

# N-grams are stored one per matrix column. The first row is the predicted word, followed by the
# context words from nearest to farthest.
NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _ShardLayout:
    """Builds n-grams from tokens and assigns them to shards.

    ``parts`` is the number of shards per family, and ``replicas`` the number of replicas per shard.
    """

    order: int
    parts: np.ndarray
    replicas: np.ndarray

    def routes(
        self, block: TokenBlock
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (shard, replica, n-grams, indices), with one n-gram per word and per end of text.

        The nearest context word is encoded as its index within the family, which takes fewer bits.
        """
        lengths = block.rows["n_words"].to_numpy()
        starts = arrays.lengths_to_offsets(lengths + self.order)
        padded = np.full(starts[-1], BOUNDARY_TOKEN, np.int64)
        padded[arrays.concat_ranges(starts[:-1] + self.order - 1, lengths)] = (
            block.tokens
        )
        positions = arrays.concat_ranges(starts[:-1] + self.order - 1, lengths + 1)
        families = padded[positions - 1] % len(self.parts)
        shards = arrays.lengths_to_offsets(self.parts)[families]
        if self.order > 2:
            shards += padded[positions - 2] % self.parts[families]
        shards = shards.astype(np.min_scalar_type(len(self.replicas)))

        by_shard = np.argsort(shards, kind="stable")
        block_hash = int(arrays.splitmix64(np.array([block.number]))[0])
        for indices in np.split(by_shard, arrays.find_runs(shards[by_shard])[0][1:]):
            shard = int(shards[indices[0]])
            ngrams = padded[positions[indices] - np.arange(self.order)[:, None]]
            ngrams[1] //= len(self.parts)
            yield shard, block_hash % int(self.replicas[shard]), ngrams, indices

    def servers(self) -> Iterator[tuple[int, int, int]]:
        """Yield (family, shard, replica) for every replica."""
        for shard, family in enumerate(arrays.parent_indices(self.parts).tolist()):
            yield from (
                (family, shard, replica) for replica in range(self.replicas[shard])
            )


@dataclass(frozen=True)
class _SmoothingParams:
    """Global smoothing parameters. ``discounts`` has one row per order, starting with unigrams.

    ``total`` is the sum of the unigram counts, and ``share`` is the discounted mass redistributed
    to each token.
    """

    discounts: np.ndarray
    share: float
    total: int

    def unigrams(self, counts: np.ndarray) -> np.ndarray:
        return (
            counts - self.discounts[0][np.minimum(counts, 3)] + self.share
        ) / self.total


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with one ``counts`` row per shard and one ``bigrams`` row per family.

    Unigram counts are stored as the vocabulary's word weights.
    """

    vocabulary: Vocabulary
    layout: _ShardLayout
    counts: DataFrame
    bigrams: DataFrame
    smoothing: _SmoothingParams

    def score(self, docs: DataFrame, bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
        """Score documents, replacing the ``text`` column with ``n_words`` and ``log_perplexity``.

        ``log_perplexity`` is the mean negative log probability, in nats, of the words and the
        end-of-text token. The result is checkpointed, so it is cheap to reuse.
        """
        num_passes = min(estimate_input_bytes(docs) // bytes_per_pass + 1, _MAX_PASSES)
        pass_id = F.pmod(F.hash(*docs.drop("text").columns), F.lit(num_passes))
        scores = [
            checkpoint_to_storage(self._score(docs.filter(pass_id == i)))
            for i in range(num_passes)
        ]
        return reduce(lambda acc, df: acc.union(df), scores)

    def _score(self, docs: DataFrame) -> DataFrame:
        schema = "shard long, replica int, block long, payload binary"
        build_requests = partial(
            _build_lookup_requests,
            layout=self.layout,
            members=self.vocabulary.members,
            edge_weight=self.vocabulary.shape_weights[BOUNDARY_TOKEN],
        )
        rows = self.vocabulary.map_tokens(docs, build_requests, schema)
        replicas = report_frame(
            docs.sparkSession,
            self.layout.servers(),
            "family long, shard long, replica int",
        )
        model_tables = (self.bigrams, "family", _BIGRAMS), (
            self.counts,
            "shard",
            _COUNTS,
        )
        for table, join_key, block_id in model_tables:
            replicated = table.join(F.broadcast(replicas), join_key)
            rows = rows.union(
                replicated.select("shard", "replica", F.lit(block_id), "payload")
            )
        score_requests = partial(_score_lookup_requests, smoothing=self.smoothing)
        partial_scores = map_groups(
            rows, ["shard", "replica"], score_requests, schema, ["block"]
        )
        output_schema = (
            f"{docs.drop('text').schema.toDDL()}, n_words long, log_perplexity double"
        )
        return map_groups(
            partial_scores,
            ["block"],
            _aggregate_document_scores,
            output_schema,
            ["shard"],
        )


def train_model(
    texts: DataFrame, order: int = NGRAM_ORDER, tokens_per_shard: int = TOKENS_PER_SHARD
) -> LanguageModel:
    """Train on every n-gram of a non-null ``text`` column, without sampling or pruning."""
    if order < 2:
        raise ValueError("order must be at least 2")
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    vocabulary = fit_vocabulary(texts, tokens_per_shard)
    layout = _plan_layout(vocabulary.frequency, order, tokens_per_shard, num_partitions)

    schema = "shard long, replica int, payload binary"
    block_counts = vocabulary.map_tokens(
        texts.select("text"), partial(_count_ngrams, layout=layout), schema
    )
    merge = partial(_merge_replica, order=order)
    counts = _merge_counts_by_key(
        "shard", map_groups(block_counts, ["shard", "replica"], merge, schema), order
    )
    count_bigrams = partial(_count_bigrams, layout=layout)
    bigrams = _merge_counts_by_key(
        "family", map_batches(counts, count_bigrams, "family long, payload binary"), 2
    )
    continuations = map_batches(
        bigrams, _count_continuations, "token long, weight long"
    )
    unigrams = checkpoint_to_storage(
        continuations.groupBy("token").agg(F.sum("weight").alias("weight"))
    )

    shard_loads = _sum_by_position(
        counts.select("shard", "total"), len(layout.replicas)
    )
    layout = replace(
        layout, replicas=_compute_replica_counts(shard_loads, num_partitions)
    )
    smoothing = _fit_smoothing(unigrams, bigrams, counts, order, vocabulary.size)
    return LanguageModel(
        vocabulary.weighted(unigrams), layout, counts, bigrams, smoothing
    )


def estimate_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts for 1 to 4."""
    if count_freqs.all():
        count = np.arange(1, 4)
        discounts = (
            count
            - (count + 1)
            * count_freqs[0]
            / (count_freqs[0] + 2 * count_freqs[1])
            * count_freqs[1:]
            / count_freqs[:-1]
        )
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _plan_layout(
    token_counts: DataFrame, order: int, tokens_per_shard: int, num_partitions: int
) -> _ShardLayout:
    num_families = (
        token_counts.agg(F.sum("n")).first()[0] or 0
    ) // tokens_per_shard + 1
    family_loads = _sum_by_position(
        token_counts.select(F.col("token") % num_families, "n"), num_families
    )
    shards_per_family = (
        family_loads // (_SHARD_SLACK * tokens_per_shard) + 1
        if order > 2
        else np.ones(num_families, int)
    )
    return _ShardLayout(
        order,
        shards_per_family,
        np.repeat(
            _compute_replica_counts(family_loads, num_partitions), shards_per_family
        ),
    )


def _compute_replica_counts(loads: np.ndarray, num_partitions: int) -> np.ndarray:
    return np.ceil(loads / max(loads.sum(), 1) * num_partitions).clip(1).astype(int)


def _fit_smoothing(
    unigrams: DataFrame,
    bigrams: DataFrame,
    counts: DataFrame,
    order: int,
    vocab_size: int,
) -> _SmoothingParams:
    unigram_histogram = _sum_by_position(
        unigrams.selectExpr("least(weight, 5)", "1"), 6
    )
    count_freqs = [
        unigram_histogram[1:5],
        _sum_by_position(bigrams.select(F.posexplode("rare")), 4),
        *_sum_by_position(counts.select(F.posexplode("rare")), 4 * (order - 1)).reshape(
            -1, 4
        )[1:],
    ]
    discounts = np.array([estimate_discounts(row) for row in count_freqs])
    if not unigram_histogram.any():
        return _SmoothingParams(discounts, share=1, total=vocab_size)
    discounted_mass = unigram_histogram @ discounts[0][np.minimum(np.arange(6), 3)]
    return _SmoothingParams(
        discounts,
        discounted_mass / vocab_size,
        unigrams.agg(F.sum("weight")).first()[0],
    )


class _BackoffLevel:
    """Discounted n-gram probabilities and context backoff weights for one order in one shard."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray
    ) -> None:
        starts, lengths = arrays.find_runs(*ngrams[1:])
        ngram_discounts = discounts[len(ngrams) - 1][np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        self._order = len(ngrams)
        context_hashes, ngram_hashes = _hash_ngrams(ngrams)
        self._kept = _sort_by_key(
            ngram_hashes, (counts - ngram_discounts) / np.repeat(totals, lengths)
        )
        self._passed = _sort_by_key(
            context_hashes[starts], np.add.reduceat(ngram_discounts, starts) / totals
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        context_hashes, ngram_hashes = _hash_ngrams(ngrams[: self._order])
        backoff_weights = arrays.lookup_sorted(*self._passed, context_hashes, absent=1)
        return (
            arrays.lookup_sorted(*self._kept, ngram_hashes, absent=0)
            + backoff_weights * lower_order_probs
        )


def _hash_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the contexts and of the full n-grams."""
    words, *context = ngrams.view(np.uint64)
    hashes = np.zeros(len(words), np.uint64)
    for tokens in context:
        hashes = arrays.splitmix64(hashes + tokens)
    return hashes, arrays.splitmix64(hashes + words)


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.argsort(keys)
    return keys[sort_indices], values[sort_indices]


def _aggregate_ngrams(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> NgramCounts:
    """Return distinct n-grams sorted by context, with summed ``counts`` or occurrence counts."""
    sort_indices = np.lexsort(ngrams)
    starts, lengths = arrays.find_runs(*ngrams.take(sort_indices, axis=1))
    totals = (
        lengths if counts is None else np.add.reduceat(counts[sort_indices], starts)
    )
    return ngrams.take(sort_indices[starts], axis=1), totals


def _counts_by_order(
    min_order: int, top_order_counts: NgramCounts
) -> list[NgramCounts]:
    """Return counts from ``min_order`` upwards. Lower orders count distinct preceding words."""
    counts_by_order = [top_order_counts]
    for _ in range(len(top_order_counts[0]) - min_order):
        counts_by_order.insert(0, _aggregate_ngrams(counts_by_order[0][0][:-1]))
    return counts_by_order


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5]


def _sum_by_position(df: DataFrame, length: int) -> np.ndarray:
    """Sum (position, value) rows by position and collect them into a dense array."""
    totals = np.zeros(length, np.int64)
    for position, total in df.toDF("at", "n").groupBy("at").sum("n").collect():
        totals[position] = total
    return totals


def _serialize_counts(ngrams: np.ndarray, counts: np.ndarray) -> bytes:
    return arrays.compress(*ngrams[:-1], np.diff(ngrams[-1], prepend=0), counts)


def _deserialize_counts(payload: bytes, order: int) -> NgramCounts:
    *leading_rows, deltas, counts = arrays.decompress(
        payload, *[np.int64] * (order + 1)
    )
    return np.stack([*leading_rows, np.cumsum(deltas)]), counts


def _count_ngrams(block: TokenBlock, layout: _ShardLayout) -> Iterator[Columns]:
    routes = layout.routes(block)
    rows = [
        (shard, replica, _serialize_counts(*_aggregate_ngrams(ngrams)))
        for shard, replica, ngrams, _ in routes
    ]
    yield list(zip(*rows, strict=True))


def _merged(rows: Iterator[dict], order: int) -> NgramCounts:
    """Merge serialized counts incrementally, keeping memory proportional to distinct n-grams."""

    def merge_chunks(chunks: list[NgramCounts]) -> NgramCounts:
        return (
            _aggregate_ngrams(*map(np.hstack, zip(*chunks, strict=True)))
            if chunks[1:]
            else chunks[0]
        )

    chunks, num_pending = [], 0
    for row in rows:
        chunks.append(_deserialize_counts(row["payload"], order))
        num_pending += len(chunks[-1][1])
        if num_pending > max(_MERGE_INTERVAL, len(chunks[0][1])):
            chunks, num_pending = [merge_chunks(chunks)], 0
    return merge_chunks(chunks)


def _merge_replica(
    key: tuple[int, int], rows: Iterator[dict], order: int
) -> Iterator[Columns]:
    yield [[value] for value in (*key, _serialize_counts(*_merged(rows, order)))]


def _merge_counts_by_key(
    key_column: str, partial_counts: DataFrame, order: int
) -> DataFrame:
    """Merge partial counts into one row per key.

    ``total`` is their sum, and ``rare`` holds the counts of counts for each order from bigrams up.
    """

    def merge(key: tuple[int], rows: Iterator[dict]) -> Iterator[Columns]:
        top_order_counts = _merged(rows, order)
        count_freqs = np.concatenate(
            [
                _counts_of_counts(counts)
                for _, counts in _counts_by_order(2, top_order_counts)
            ]
        )
        yield [
            [value]
            for value in (
                *key,
                _serialize_counts(*top_order_counts),
                top_order_counts[1].sum(),
                count_freqs,
            )
        ]

    schema = f"{key_column} long, payload binary, total long, rare array<long>"
    return checkpoint_to_storage(
        map_groups(partial_counts, [key_column], merge, schema)
    )


def _count_bigrams(batches: Batches, layout: _ShardLayout) -> Iterator[Columns]:
    """Yield each shard's bigram counts, keyed by family.

    Shards in a family have disjoint preceding words, so their counts can be summed.
    """
    families = arrays.parent_indices(layout.parts)
    for batch in batches:
        for shard, payload in zip(
            batch["shard"].to_pylist(), batch["payload"], strict=True
        ):
            bigrams = _counts_by_order(
                2, _deserialize_counts(payload.as_py(), layout.order)
            )[0]
            yield [families[shard]], [_serialize_counts(*bigrams)]


def _count_continuations(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for payload in batch["payload"]:
            bigrams, _ = _deserialize_counts(payload.as_py(), 2)
            yield np.unique(bigrams[0], return_counts=True)


def _build_lookup_requests(
    block: TokenBlock, layout: _ShardLayout, members: int, edge_weight: int
) -> Iterator[Columns]:
    lengths = block.rows["n_words"].to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    # An out-of-vocabulary word maps to a shape class, so add a log(members) penalty for each one.
    oov_counts = np.diff(
        arrays.lengths_to_offsets(block.tokens < WORD_TOKEN_OFFSET)[offsets]
    )
    doc_metadata = block.rows.append_column(
        "cost", pa.array(oov_counts * _quantise_neg_log_probs(1 / members))
    )
    rows = [(~block.number, 0, block.number, arrays.serialize(doc_metadata))]

    doc_indices = arrays.parent_indices(lengths + 1).astype(np.uint16)
    weights = np.insert(block.weights, offsets[1:], edge_weight)
    for shard, replica, ngrams, indices in layout.routes(block):
        doc_deltas = np.diff(doc_indices[indices], prepend=np.uint16(0))
        payload = arrays.compress(*ngrams, weights[indices], doc_deltas)
        rows.append((shard, replica, block.number, payload))
    yield list(zip(*rows, strict=True))


def _score_lookup_requests(
    key: tuple[int, int], rows: Iterator[dict], smoothing: _SmoothingParams
) -> Iterator[Columns]:
    """Score each block's n-grams against one replica's counts. Model rows must arrive first."""
    order = len(smoothing.discounts)
    levels: list[_BackoffLevel] = []
    for row in rows:
        block_id, payload = row["block"], row["payload"]
        if block_id == _BIGRAMS:
            levels.append(
                _BackoffLevel(*_deserialize_counts(payload, 2), smoothing.discounts)
            )
        elif block_id == _COUNTS and order > 2:
            levels += [
                _BackoffLevel(*counts, smoothing.discounts)
                for counts in _counts_by_order(3, _deserialize_counts(payload, order))
            ]
        if block_id < 0:
            continue
        # A negative shard id marks a block's document metadata, which passes through unchanged.
        if key[0] >= 0:
            *words, weights, doc_deltas = arrays.decompress(
                payload, *[np.int64] * (order + 1), np.uint16
            )
            ngrams = np.stack(words)
            probabilities = smoothing.unigrams(weights)
            for level in levels:
                probabilities = level.interpolate(ngrams, probabilities)
            doc_indices = np.cumsum(doc_deltas, dtype=np.uint16)
            payload = arrays.compress(
                np.bincount(doc_indices, _quantise_neg_log_probs(probabilities)).astype(
                    np.int64
                )
            )
        yield [[value] for value in (*key, block_id, payload)]


def _aggregate_document_scores(
    _: tuple[int], rows: Iterator[dict]
) -> Iterator[Columns]:
    doc_metadata = arrays.deserialize(next(rows)["payload"])
    *passthrough_columns, n_words, oov_cost = doc_metadata.columns
    total_cost = oov_cost.to_numpy().copy()
    for row in rows:
        (shard_costs,) = arrays.decompress(row["payload"], np.int64)
        total_cost[: len(shard_costs)] += shard_costs
    yield *passthrough_columns, n_words, total_cost * _NATS_PER_UNIT / (
        n_words.to_numpy() + 1
    )


def _quantise_neg_log_probs(probabilities: np.ndarray | float) -> np.ndarray:
    return np.rint(-np.log(probabilities) / _NATS_PER_UNIT).astype(np.int64)
