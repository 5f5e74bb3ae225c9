"""Consecutive row numbering in file order, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.schemas import ROW_NO
from herdlake.sources.workspace import materialize

# Positions are unique, so a block holds at most 2^14 rows. The other 50 bits form a three-level
# tree with at most 2^17 children per node. This bounds every window partition for any input.
BLOCK_BITS = 14
_PARENT_BLOCK_EXPRS = ("shiftright(block, 17)", "shiftright(block, 34)", "0L")
_ROW_NUMBER_IN_BLOCK = f"row_number() OVER (PARTITION BY block ORDER BY {ROW_NO})"

# Each bitmap records which of 2^10 positions are occupied, stored as 64-bit words.
_BITMAP_BITS = 10
_BITMAP_WORD_COLUMNS = [f"_word_{n}" for n in range(1 << (_BITMAP_BITS - 6))]
_WORD_INDEX_EXPR = f"(shiftright({ROW_NO}, 6) & {len(_BITMAP_WORD_COLUMNS) - 1})"
_BIT_INDEX_EXPR = f"int({ROW_NO} & 63)"
# Maximum number of bitmaps to broadcast: about 200 MB, covering a billion positions.
MAX_BITMAPS = 1 << 20


def row_block_id(bits: int = BLOCK_BITS) -> Column:
    """Return each row's block id, where a block spans 2^bits consecutive positions."""
    return F.expr(f"shiftright({ROW_NO}, {bits}) AS block")


def with_offsets(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a prefix sum of ``size`` within each ``by`` group, given one row per ``block``.

    Adds ``offset``, the combined size of all preceding blocks, and ``total``, that of all blocks.
    In the up-sweep, the first block under each tree node represents the node and holds its size,
    while the other blocks are isolated in single-row window partitions. In the down-sweep, that
    block propagates the node's offset to its children.
    """
    df = blocks.withColumn("total", F.col("size"))
    for level, parent in enumerate(_PARENT_BLOCK_EXPRS):
        window = f"PARTITION BY node_{level}"
        node = f"struct({', '.join([*by, parent])}, IF(total IS NULL, block, NULL))"
        prefix_sum = f"sum(total) OVER ({window} ORDER BY block) - total"
        node_total = (
            f"IF(block = min(block) OVER ({window}), sum(total) OVER ({window}), NULL)"
        )
        df = df.withColumn(f"node_{level}", F.expr(node))
        df = df.withColumns(
            {f"before_{level}": F.expr(prefix_sum), "total": F.expr(node_total)}
        )

    df = df.withColumn("offset", F.lit(0))
    for level in reversed(range(len(_PARENT_BLOCK_EXPRS))):
        window = f"PARTITION BY node_{level}"
        offset = f"max(offset) OVER ({window}) + before_{level}"
        total = f"max(total) OVER ({window})"
        df = df.withColumns({"offset": F.expr(offset), "total": F.expr(total)})
    return df.select(*blocks.columns, "offset", "total")


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Prepend a column that numbers the rows 1..N by ascending position.

    The rows are shuffled once, by block. No sampling is used, so ids are stable across retries.
    """
    with_block = rows.select("*", row_block_id())
    offsets = _block_offsets(with_block).select("block", "offset")
    # Every block has an offset, but a left join with a default lets Catalyst prune the whole
    # numbering step from plans that never read the id.
    return (
        with_block.withColumn("in_block", F.expr(_ROW_NUMBER_IN_BLOCK))
        .join(offsets.hint("merge"), "block", "left")
        .select(F.expr("coalesce(offset, 0) + in_block").alias(name), *rows.columns)
    )


def number_stored_rows(rows: DataFrame, name: str) -> DataFrame:
    """Like ``number_rows``, but without shuffling the rows.

    The input is read twice and should be materialized. A row's number is its block's offset plus
    the count of set bits up to and including its own in the block's bitmap. Falls back to
    ``number_rows`` if there are too many bitmaps or any positions are duplicated.
    """
    with_block = rows.select("*", row_block_id(_BITMAP_BITS))
    word_aggs = [
        F.expr(
            f"bit_or(IF({_WORD_INDEX_EXPR} = {n}, shiftleft(1L, {_BIT_INDEX_EXPR}), 0L)) AS {word}"
        )
        for n, word in enumerate(_BITMAP_WORD_COLUMNS)
    ]
    bitmaps = materialize(
        with_block.groupBy("block").agg(F.count("*").alias("size"), *word_aggs)
    )
    popcount = " + ".join(f"bit_count({word})" for word in _BITMAP_WORD_COLUMNS)
    n_bitmaps, n_with_duplicates = bitmaps.selectExpr(
        "count(*)", f"count_if(size > {popcount})"
    ).first()
    if n_bitmaps > MAX_BITMAPS or n_with_duplicates:
        return number_rows(rows, name)

    rank_in_block = " + ".join(
        f"bit_count(CASE WHEN {_WORD_INDEX_EXPR} > {n} THEN {word}"
        f" WHEN {_WORD_INDEX_EXPR} = {n} THEN shiftleft({word}, 63 - {_BIT_INDEX_EXPR}) ELSE 0L END)"
        for n, word in enumerate(_BITMAP_WORD_COLUMNS)
    )
    joined = with_block.join(
        F.broadcast(with_offsets(bitmaps).drop("size", "total")), "block", "left"
    )
    return joined.select(
        F.expr(f"coalesce(offset + {rank_in_block}, 0)").alias(name), *rows.columns
    )


def band_starts(rows: DataFrame, n_bands: int) -> DataFrame:
    """Split the rows into equal bands and return each ``band`` (0-based) and its first ``row_no``.

    Row numbers are computed only for blocks in which a band starts, at most ``n_bands`` of them.
    """

    def band_expr(position: str) -> str:
        return f"int({n_bands} * ({position}) DIV total)"

    has_band_start = (
        f"offset = 0 OR {band_expr('offset - 1')} < {band_expr('offset + size - 1')}"
    )
    with_block = rows.select(ROW_NO, row_block_id(bits=10))
    return (
        with_block.join(
            F.broadcast(_block_offsets(with_block).filter(has_band_start)), "block"
        )
        .withColumn("band", F.expr(band_expr(f"offset + {_ROW_NUMBER_IN_BLOCK} - 1")))
        .groupBy("band")
        .agg(F.min(ROW_NO).alias(ROW_NO))
    )


def _block_offsets(df: DataFrame) -> DataFrame:
    return with_offsets(df.groupBy("block").agg(F.count("*").alias("size")))
