"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlake.operators.numbering import row_block_id
from herdlake.operators.rows import SALT_COLUMN, union_by_name, position_salt
from herdlake.operators.sizing import fits_broadcast
from herdlake.schemas import ROW_NO

# Maximum number of hot keys salted per join, which bounds the broadcast size. Remaining keys are
# joined unsalted, and adaptive query execution (AQE) splits them if needed.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 4096
COPIES_PER_ROW = 1000
# Number of rows sampled per slice to detect hot keys.
_SAMPLES_PER_SLICE = 100


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (ROW_NO,),
    salts: int = 16,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per key.

    The lookup table is broadcast if it is small enough. Otherwise each key's rows are salted into
    ``salts`` buckets by a hash of ``spread_by``, and the table is replicated once per salt. Both
    sides then go through a plain shuffle, which AQE can split further.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(salts)))
    replicated = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salts - 1}))")
    )
    # Force a sort-merge join: size estimates ignore replication and could trigger a broadcast.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def lookup_join_large(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    slice_rows: int = 1_000_000,
) -> DataFrame:
    """Like ``lookup_join``, for a table too large to replicate in full. Reads ``rows`` twice.

    Hot keys are detected by sampling. Only those are replicated, in proportion to their row counts.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    sample_modulus = max(slice_rows // _SAMPLES_PER_SLICE, 1)
    hot_keys = (
        rows.filter(F.xxhash64(*spread_by) % sample_modulus == 0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") * sample_modulus / slice_rows).alias("_slices"))
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), list(keys), "left")
        return joined.withColumn("_salt", salt).drop("_slices")

    # Null join keys never match, so their rows can go to any partition.
    n_slices = F.coalesce("_slices", F.lit(1))
    row_hash = F.hash(*spread_by)
    has_null_key = reduce(or_, map(F.isnull, keys))
    rows = add_salt(
        rows, F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, n_slices))
    )
    lookup_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_slices - 1)))
    return rows.join(lookup_df, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int = 2000
) -> DataFrame:
    """Inner join two DataFrames that may both contain duplicate join keys.

    A key with more than ``slice_rows`` rows on either side is salted into slices, and each pair of
    left and right slices is joined separately. AQE alone would miss this skew because it measures
    join input size, not output size. The output ``row_no`` is a hash of both input row numbers, so
    downstream joins and sorts can use it to distribute the rows of a hot key.
    """
    keys = list(keys)
    for key in keys:
        left, right = left.filter(F.isnotnull(key)), right.filter(F.isnotnull(key))

    def count_slices(side: str) -> Column:
        count_expr = f"ceil(count({side}_row) / {slice_rows})"
        return F.expr(
            f"int(least(greatest({count_expr}, 1), {MAX_SLICES})) AS {side}_slices"
        )

    # Counting row_no prevents it from being pruned, so these branches can reuse the join's shuffles.
    sides = [
        rows.selectExpr(*keys, f"{ROW_NO} AS {side}_row")
        for side, rows in (("left", left), ("right", right))
    ]
    hot_keys = (
        union_by_name(sides)
        .groupBy(keys)
        .agg(count_slices("left"), count_slices("right"))
        .filter("left_slices * right_slices > 1")
        .orderBy(F.expr("left_slices * right_slices").desc(), *keys)
        .limit(MAX_HOT_KEYS)
    )

    def add_salts(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            rows.join(F.broadcast(hot_keys), keys, "left")
            .selectExpr(
                "*",
                f"coalesce(pmod(hash({ROW_NO}), {side}_slices), 0) AS {side}_slice",
                f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice",
            )
            .drop("left_slices", "right_slices")
        )

    salt_cols = ["left_slice", "right_slice"]
    salted_right = add_salts(right, "right", "left").withColumnRenamed(
        ROW_NO, "right_row"
    )
    return (
        add_salts(left, "left", "right")
        .join(salted_right.hint("merge"), keys + salt_cols)
        .withColumn(ROW_NO, F.xxhash64(ROW_NO, "right_row"))
        .drop(*salt_cols, "right_row")
    )


def count_on_or_before(
    rows: DataFrame, events: DataFrame, key: str, period: str
) -> DataFrame:
    """Add ``copies``, the number of events with the same key at or before the row's period.

    This counts the matches of an inequality join, dropping rows that have none. It uses a running
    sum over each key's periods instead of comparing rows with events.
    """
    not_null = F.isnotnull(key) & F.isnotnull(period)
    salted = rows.filter(not_null).select("*", position_salt())
    timeline = union_by_name(
        [
            salted.select(key, period, SALT_COLUMN),
            events.filter(not_null).select(key, period),
        ]
    )
    running_total = F.sum("events").over(Window.partitionBy(key).orderBy(period))
    counts = (
        timeline.groupBy(key, period, SALT_COLUMN)
        .agg(F.count_if(F.isnull(SALT_COLUMN)).alias("events"))
        .select(key, period, SALT_COLUMN, running_total.alias("copies"))
        .filter("copies > 0")
    )
    return salted.join(counts, [key, period, SALT_COLUMN])


def repeat_rows(rows: DataFrame, order: Sequence[Column | str] = ()) -> DataFrame:
    """Repeat each row ``copies`` times, optionally sorting by ``order`` before exploding."""
    chunks = _split_copy_counts(rows)
    if order:
        chunks = chunks.orderBy(*order, "_portion")
    return _explode_copies(chunks).drop("_portion")


def _split_copy_counts(rows: DataFrame) -> DataFrame:
    """Split large ``copies`` counts into several rows so a sort can spread them across tasks."""
    return (
        rows.filter("copies > 0")
        .withColumn(
            "_portion", F.expr(f"explode(sequence(0L, copies - 1, {COPIES_PER_ROW}))")
        )
        .withColumn(
            "copies", F.expr(f"int(least(copies - _portion, {COPIES_PER_ROW}))")
        )
    )


def _explode_copies(portions: DataFrame) -> DataFrame:
    explode_expr = F.expr("explode(array_repeat(0, copies))")
    return portions.withColumn("_copy", explode_expr).drop("copies", "_copy")


def band_join(
    anchors: DataFrame,
    rows: DataFrame,
    key: str,
    anchor_period: str,
    period: str,
    reach: int,
) -> DataFrame:
    """Join each anchor to the rows with the same key and a period at most ``reach`` away.

    The result is sorted by key, the other anchor columns and ``period``. It is much larger than
    the input, so both sides are collected into arrays, joined and sorted, and exploded last. Each
    array holds either the anchors in range of one period (at most 2 * reach + 1, with their
    counts), or the rows for one key and period within a block of 1,024 positions. The join inputs
    use plain shuffles, so AQE can split a hot key, and the sort spreads the explode across tasks.
    """
    series_cols = [
        key,
        *(name for name in anchors.columns if name not in (key, anchor_period)),
    ]
    value_cols = [name for name in rows.columns if name not in (key, period, ROW_NO)]

    def get_periods_in_range(anchor: Column) -> Column:
        centre = anchor[anchor_period].cast("bigint")
        return F.sequence(centre - reach, centre + reach)

    def is_in_range(anchor: Column) -> Column:
        return F.abs(anchor[anchor_period] - F.col(period)) <= reach

    covered_periods = F.array_distinct(
        F.flatten(F.transform("_anchors", get_periods_in_range))
    )
    grouped_anchors = (
        anchors.filter(F.isnotnull(key) & F.isnotnull(anchor_period))
        .groupBy(*series_cols, anchor_period)
        .agg(F.count("*").alias("copies"))
        .transform(_split_copy_counts)
        .groupBy(*series_cols, "_portion")
        .agg(F.collect_list(F.struct(anchor_period, "copies")).alias("_anchors"))
        .withColumn(period, F.explode(covered_periods))
        .withColumn("_anchors", F.filter("_anchors", is_in_range))
    )
    grouped_rows = rows.groupBy(key, period, row_block_id(bits=10)).agg(
        F.collect_list(F.struct(*value_cols)).alias("_rows")
    )
    return (
        grouped_rows.join(grouped_anchors.hint("merge"), [key, period])
        .orderBy(*series_cols, period, "block", "_portion")
        .select(*series_cols, period, "_rows", F.inline("_anchors"))
        .transform(_explode_copies)
        .select(*series_cols, anchor_period, period, F.inline("_rows"))
    )
