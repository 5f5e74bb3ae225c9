"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Follows Rong et al. (2013): sufficiently similar sets share a prefix token under every token
ordering. Candidates come from an inverted index on the rarest-first ordering, and must pass the
same filter under additional hash-based orderings before they are verified.

Document pairs are never materialised as rows. Documents are grouped by anchor shingle (the
``family`` column), the index generates candidate group pairs, and each pair is split into *tiles*
of bounded size that a single task compares as matrices. Members of an oversized group are first
compared with a sample of that group. Those in the same connected component form a group marked
``settled``, which needs no further intra-group comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.llm.shingle_sets import build_shingle_sets
from herdlake.llm.support import arrays
from herdlake.llm.support.components import (
    connected_components,
    local_connected_components,
)
from herdlake.llm.support.corpus import exclude_ids
from herdlake.llm.support.execution import (
    Columns,
    map_group_tables,
    checkpoint_to_storage,
)
from herdlake.llm.support.salting import salted_join, salt_column, salt_bitmask

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
NUM_ORDERINGS = 3
# Approximate number of shingles on each side of a tile. Each document counts as at least
# _MIN_WEIGHT shingles, which also bounds the size of the pairwise matrix.
TILE_SHINGLES = 1 << 17
_MIN_WEIGHT = 256
_MATRIX_CELLS = 1 << 22

# Summarises a tile's edges, given the tile and each edge's host-side and guest-side row indices.
_TileSummariser = Callable[[pa.Table, np.ndarray, np.ndarray], Columns]


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    num_orderings: int = NUM_ORDERINGS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the cluster.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``words`` words forms a single shingle; a text with no words matches nothing. Two documents
    share an edge if their similarity is at least ``threshold``, and clusters are the connected
    components. Rows that share an id are one node.

    Null text is treated as empty, rows with a null id are dropped, other columns are ignored, and
    empty input produces no rows.
    """
    tiled_join = _TiledJoin(words, threshold, num_orderings, tile_shingles)
    sets_df = tiled_join.sets_of(docs)
    members = tiled_join.sized(
        _select_candidates(sets_df, F.col("anchor"), settled=F.lit(False))
    )
    known_edges_df = sets_df.selectExpr("doc_id AS a", "doc_id AS b").limit(0)
    if not members.filter("slices > 1").isEmpty():
        components_df = connected_components(
            tiled_join.links_to_samples(members.filter("slices > 1"))
        )
        members = tiled_join.sized(tiled_join.regrouped(sets_df, components_df))
        known_edges_df = components_df.toDF("a", "b")
    components_df = connected_components(
        tiled_join.compare_all(members, _spanning_edges).union(known_edges_df)
    )
    return sets_df.join(components_df, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def count_similar_documents(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    num_orderings: int = NUM_ORDERINGS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_links``, the number of other documents similar to it.

    Pairs are counted within tiles, but intra-group comparisons cannot be skipped, so runtime is
    quadratic in the size of a near-duplicate cluster. For rows that share an id, edges to other ids
    are summed.
    """
    tiled_join = _TiledJoin(words, threshold, num_orderings, tile_shingles)
    sets_df = tiled_join.sets_of(docs)
    members = tiled_join.sized(
        _select_candidates(sets_df, F.col("anchor"), settled=F.lit(False))
    )
    counts_df = sets_df.selectExpr("doc_id", "0L AS n").union(
        tiled_join.compare_all(members, _count_tile_edges)
    )
    return counts_df.groupBy("doc_id").agg(F.sum("n").alias("n_links"))


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return the document with the smallest id in each cluster, with all its columns."""
    clusters_df = cluster_near_duplicates(docs, words, threshold)
    return exclude_ids(docs, clusters_df.filter("component_id != doc_id"))


def _select_candidates(
    sets_df: DataFrame, group_key: Column, settled: Column
) -> DataFrame:
    """Select the shingle sets that could have a match and assign each to its group."""
    return sets_df.filter("prefix > 0").select(
        F.struct(settled.alias("settled"), group_key.alias("name")).alias("family"),
        F.greatest("n_shared", F.lit(_MIN_WEIGHT)).alias("weight"),
        salt_column("doc_id"),
        "doc_id",
        "n_shingles",
        "prefix",
        "shared",
    )


def _hash_slice_id(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("slice")), F.col(slice_count_col))


def _explode_slice_ids(slice_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(slice_count_col) - 1))


@dataclass(frozen=True)
class _TiledJoin:
    words: int
    threshold: float
    orders: int
    tile_shingles: int

    def __post_init__(self) -> None:
        if (
            min(self.words, self.orders, self.tile_shingles) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be at least 1, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def sets_of(self, docs: DataFrame) -> DataFrame:
        return checkpoint_to_storage(build_shingle_sets(docs, self.words, self.ratio))

    def sized(self, members: DataFrame) -> DataFrame:
        """Add the total weight (``mass``) and slice count (``slices``) of each member's group."""
        group_weights_df = members.groupBy("family").agg(
            F.sum("weight").alias("mass"), salt_bitmask()
        )
        sized_df = salted_join(members, group_weights_df, ["family"])
        return checkpoint_to_storage(
            sized_df.withColumn("slices", self._slices(F.col("mass")))
        )

    def links_to_samples(self, oversized_df: DataFrame) -> DataFrame:
        """Return spanning edges from comparing each slice of a group with its first slice."""
        host_key = F.col("family")
        host_df = _assign_tiles(
            oversized_df, host_key, _hash_slice_id("slices"), F.lit(0), is_host=True
        )
        sample_df = oversized_df.filter(_hash_slice_id("slices") == 0)
        guest_df = _assign_tiles(
            sample_df, host_key, _explode_slice_ids("slices"), F.lit(0), is_host=False
        )
        return self._compare(host_df.union(guest_df), _spanning_edges)

    def regrouped(self, sets_df: DataFrame, components_df: DataFrame) -> DataFrame:
        """Regroup the candidates so each large component becomes a group marked ``settled``."""
        salted_df = components_df.select("*", salt_column("doc_id"))
        component_sizes_df = salted_df.groupBy("component_id").agg(
            F.count("*").alias("size"), salt_bitmask()
        )
        sized_df = salted_join(salted_df, component_sizes_df, ["component_id"]).drop(
            "salt"
        )
        sets_df = sets_df.join(sized_df, "doc_id", "left")
        estimated_weight = F.col("size") * F.greatest("n_shared", F.lit(_MIN_WEIGHT))
        settled = F.coalesce(estimated_weight > self.tile_shingles // 2, F.lit(False))
        group_key = F.when(settled, F.col("component_id")).otherwise(F.col("anchor"))
        return _select_candidates(sets_df, group_key, settled)

    def compare_all(self, members: DataFrame, summarise: _TileSummariser) -> DataFrame:
        """Compare groups that share a prefix shingle, and each non-``settled`` group with itself.

        In each pair, the group with the larger weight is the ``host`` side and the other is the
        ``guest`` side. All groups paired with one host share tiles, which avoids replicating a
        large group once per small group.
        """
        index_df = members.select(
            F.explode(F.slice("shared", 1, F.col("prefix"))).alias("shingle"),
            F.struct("mass", "family").alias("entry"),
        ).distinct()
        prefix_matches_df = index_df.toDF("shingle", "host").join(
            index_df.toDF("shingle", "guest"), "shingle"
        )
        group_pairs_df = (
            prefix_matches_df.filter(
                "guest < host OR guest = host AND NOT host.family.settled"
            )
            .select("host", "guest")
            .distinct()
            .select("*", salt_column("guest"))
        )
        slice_counts_df = group_pairs_df.groupBy("host").agg(
            self._slices(F.sum("guest.mass")).alias("guest_slices"), salt_bitmask()
        )
        tile_plan_df = salted_join(group_pairs_df, slice_counts_df, ["host"]).select(
            F.col("host.family").alias("host"),
            F.col("guest.family").alias("family"),
            self._slices(F.col("host.mass")).alias("host_slices"),
            "guest_slices",
        )
        tile_plan_df = checkpoint_to_storage(tile_plan_df)

        host_groups_df = tile_plan_df.selectExpr(
            "host AS family", "guest_slices"
        ).distinct()
        host_df = members.join(checkpoint_to_storage(host_groups_df), "family")
        guest_df = members.join(tile_plan_df, "family")
        host_df = _assign_tiles(
            host_df,
            F.col("family"),
            _hash_slice_id("slices"),
            _explode_slice_ids("guest_slices"),
            True,
        )
        guest_df = _assign_tiles(
            guest_df,
            F.col("host"),
            _explode_slice_ids("host_slices"),
            _hash_slice_id("guest_slices"),
            False,
        )
        return self._compare(host_df.union(guest_df), summarise)

    def _slices(self, total_weight: Column) -> Column:
        return F.ceil(total_weight / self.tile_shingles)

    def _compare(self, tiled_df: DataFrame, summarise: _TileSummariser) -> DataFrame:
        def compare_tile(tile: pa.Table) -> Columns:
            return summarise(tile, *_find_tile_edges(tile, self.ratio, self.orders))

        return map_group_tables(
            tiled_df, ["host", "row", "column"], compare_tile, "a long, b long"
        )


def _assign_tiles(
    members: DataFrame,
    host_key: Column,
    tile_row: Column,
    tile_column: Column,
    is_host: bool,
) -> DataFrame:
    """Tag each member with its tile key and join side."""
    tile_key = [
        host_key.alias("host"),
        tile_row.alias("row"),
        tile_column.alias("column"),
    ]
    side_flags = [
        F.lit(is_host).alias("is_host"),
        (F.col("family") != host_key).alias("is_visitor"),
    ]
    return members.select(
        *tile_key, *side_flags, "doc_id", "n_shingles", "prefix", "shared"
    )


def _spanning_edges(tile: pa.Table, hosts: np.ndarray, guests: np.ndarray) -> Columns:
    """Reduce a tile's edges to at most one per document while preserving connectivity."""
    ids = tile["doc_id"].to_numpy()
    return local_connected_components(ids[hosts], ids[guests])


def _count_tile_edges(tile: pa.Table, hosts: np.ndarray, guests: np.ndarray) -> Columns:
    """Count edges per document. Intra-group pairs appear twice, so only their host side counts."""
    endpoints = np.concatenate([hosts, guests[tile["is_visitor"].to_numpy()[guests]]])
    return np.unique(tile["doc_id"].to_numpy()[endpoints], return_counts=True)


def _find_tile_edges(
    tile: pa.Table, threshold: Fraction, num_orderings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the host-side and guest-side row indices of every pair that meets ``threshold``."""
    is_host, ids, sizes, prefix_lengths = (
        tile[name].to_numpy() for name in ("is_host", "doc_id", "n_shingles", "prefix")
    )
    shingles, offsets = arrays.list_view(tile["shared"].combine_chunks())
    lengths = np.diff(offsets)
    doc_idx = arrays.parent_indices(lengths)
    hosts, guests = np.ix_(is_host, ~is_host)
    min_size = np.minimum(sizes[hosts], sizes[guests])
    max_size = np.maximum(sizes[hosts], sizes[guests])
    candidates = min_size * threshold.denominator >= max_size * threshold.numerator
    candidates &= ids[hosts] != ids[guests]

    prefix_idx = arrays.concat_ranges(offsets[:-1], prefix_lengths)
    for ordered in _iter_global_orderings(shingles, doc_idx, num_orderings):
        candidates &= (
            _count_overlaps(ordered[prefix_idx], doc_idx[prefix_idx], is_host) > 0
        )
        if not candidates.any():
            return ids[:0], ids[:0]

    has_candidate = np.empty(len(ids), bool)
    has_candidate[is_host], has_candidate[~is_host] = candidates.any(
        axis=1
    ), candidates.any(axis=0)
    overlaps = _count_overlaps(
        shingles[has_candidate[doc_idx]], doc_idx[has_candidate[doc_idx]], is_host
    )
    is_similar = (
        overlaps * threshold.denominator
        >= (min_size + max_size - overlaps) * threshold.numerator
    )
    host_idx, guest_idx = np.nonzero(candidates & is_similar)
    return hosts[host_idx, 0], guests[0, guest_idx]


def _iter_global_orderings(
    shingles: np.ndarray, doc_idx: np.ndarray, num_orderings: int
) -> Iterator[np.ndarray]:
    """Yield the sets in their input order (rarest first), then sorted by each seeded hash."""
    yield shingles
    for seed in range(1, num_orderings):
        hash_order = np.argsort(arrays.splitmix64(shingles + seed))
        yield shingles[
            hash_order[
                np.argsort(doc_idx[hash_order] * len(doc_idx) + np.arange(len(doc_idx)))
            ]
        ]


def _count_overlaps(
    shingles: np.ndarray, doc_idx: np.ndarray, is_host: np.ndarray
) -> np.ndarray:
    """Return the intersection size over the given shingles for each host-guest document pair."""
    order = np.argsort(shingles)
    starts, doc_freq = arrays.find_runs(shingles[order])
    doc_idx = doc_idx[order]
    host_freq = np.add.reduceat(is_host[doc_idx], starts, dtype=np.int64)
    on_both_sides = (host_freq > 0) & (host_freq < doc_freq)
    doc_idx = doc_idx[np.repeat(on_both_sides, doc_freq)]
    col_idx = arrays.parent_indices(doc_freq[on_both_sides])

    overlaps = np.zeros((is_host.sum(), (~is_host).sum()), np.int64)
    n_cols = int(on_both_sides.sum())
    block_width = max(_MATRIX_CELLS // len(is_host), 1)
    for first_col in range(0, n_cols, block_width):
        block = slice(*col_idx.searchsorted([first_col, first_col + block_width]))
        incidence = np.zeros(
            (len(is_host), min(block_width, n_cols - first_col)), np.float32
        )
        incidence[doc_idx[block], col_idx[block] - first_col] = 1
        overlaps += (incidence[is_host] @ incidence[~is_host].T).astype(np.int64)
    return overlaps
