"""Bloom filter pre-filtering, which avoids shuffling rows that cannot have a match.

Hashes are only used to exclude rows. The remaining candidates are compared by value, so a hash
collision adds a little work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.operators.sizing import tasks_needed
from herdlake.sources.workspace import materialize

# Each hash sets three bits in one of 2^21 words, which bounds the broadcast size for any input.
# Beyond roughly ten million hashes, the filter saturates and the false positive rate rises.
SLOT_BITS = 21
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (0, 6, 12)
)
# At this fraction, a row with tens of thousands of duplicates is almost certainly sampled twice.
HOT_KEY_SAMPLE_FRACTION = 0.001
# At most this many hot keys bypass the hash shuffle. Less frequent ones are counted with the rest.
MAX_HOT_KEYS = 10_000


def split_match_candidates(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely not in ``lookup_df`` and match candidates."""
    # Cast the keys first, because equal numbers of different types hash differently.
    lookup_keys_df = lookup_df.select(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    return _split_by_bloom_filter(
        _with_hash(df, keys), _with_hash(lookup_keys_df.toDF(*keys), keys)
    )


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that are definitely unique on ``columns`` and duplicate candidates.

    The candidates include every occurrence of a duplicate. Only hashes are shuffled, into
    partitions of bounded size. ``df`` is read several times and should be materialized.
    """
    hashed_df = _with_hash(df, columns)
    hashes_df = hashed_df.select("_hash")
    # A hot key would skew one task. A hash sampled twice is a known duplicate and needs no count.
    sampled_duplicates_df = _duplicate_hashes(
        hashes_df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    )
    hot_keys_df = materialize(
        sampled_duplicates_df.orderBy(F.desc("count"), "_hash").limit(MAX_HOT_KEYS)
    )
    num_partitions = max(
        tasks_needed(df), df.sparkSession.sparkContext.defaultParallelism
    )
    remaining_df = hashes_df.join(
        F.broadcast(hot_keys_df), "_hash", "left_anti"
    ).repartition(num_partitions, "_hash")
    return _split_by_bloom_filter(
        hashed_df, hot_keys_df.unionByName(_duplicate_hashes(remaining_df))
    )


def _duplicate_hashes(hashes_df: DataFrame) -> DataFrame:
    return hashes_df.groupBy("_hash").count().filter("count > 1")


def _with_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn("_hash", F.xxhash64(*columns))


def _split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    slot = F.expr(f"shiftrightunsigned(_hash, {64 - SLOT_BITS}) AS _slot")
    bloom_filter_df = materialize(
        build_df.groupBy(slot).agg(F.expr(f"bit_or({_BLOOM_MASK_EXPR}) AS _word"))
    )
    joined_df = probe_df.select("*", slot).join(
        F.broadcast(bloom_filter_df), "_slot", "left"
    )
    may_match = F.expr(f"(({_BLOOM_MASK_EXPR}) & ~coalesce(_word, 0)) = 0")
    temp_cols = ["_hash", "_slot", "_word"]
    return joined_df.filter(~may_match).drop(*temp_cols), joined_df.filter(
        may_match
    ).drop(*temp_cols)
