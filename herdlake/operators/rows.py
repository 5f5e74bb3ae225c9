"""Operators for unions, deduplication and null filling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlake.operators.screening import split_duplicate_candidates
from herdlake.schemas import ROW_NO
from herdlake.sources.workspace import intermediate_folder, stage_compressed

SALT_COLUMN = "stripe"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Like ``union_by_name``, with each DataFrame's key (name or priority) as the first column."""
    return union_by_name(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def move_columns_to_front(rows: DataFrame, first: Sequence[str]) -> DataFrame:
    """Move the columns listed in ``first`` to the front."""
    return rows.select(*first, *(name for name in rows.columns if name not in first))


def drop_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``ROW_NO``, keeping the earliest row. Nulls compare equal.

    Partial aggregation reduces heavily duplicated rows to one per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name != ROW_NO]
    return rows.groupBy(value_cols).agg(F.min(ROW_NO).alias(ROW_NO))


def drop_copies_large(rows: DataFrame) -> DataFrame:
    """Deduplicate a large table like ``drop_copies``, shuffling only the duplicate candidates.

    Runs eagerly and stages its data, so the result is cheap to read again.
    """
    value_cols = [name for name in rows.columns if name != ROW_NO]
    # Grouping normalizes -0 to 0. Adding 0 does the same for rows that skip the aggregation.
    normalized_doubles = {
        name: F.col(name) + 0 for name, dtype in rows.dtypes if dtype == "double"
    }
    staging_dir = intermediate_folder(rows.sparkSession)
    staged_df = stage_compressed(
        rows.withColumns(normalized_doubles).select(*value_cols, ROW_NO),
        staging_dir,
        "rows",
    )
    unique_df, candidates_df = split_duplicate_candidates(staged_df, value_cols)
    return unique_df.unionByName(
        stage_compressed(drop_copies(candidates_df), staging_dir, "earliest")
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row for each key, including any null values.

    Spark keeps one row per key in each task before the shuffle, so hot keys do not cause
    skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def position_salt() -> Column:
    """Return a salt that hashes each block of 4,096 consecutive rows into one of 64 buckets.

    A typical key is clustered in the file and falls into one or two buckets, while a hot key spans
    all of them. A table aggregated by key and salt therefore joins back to the rows evenly, and
    only hot keys are replicated in it. Adaptive query execution splits any bucket still too large.
    """
    return F.expr(f"hash(shiftright({ROW_NO}, 12)) & 63 AS {SALT_COLUMN}")


def earliest_values(salted_df: DataFrame, key: str, column: str) -> DataFrame:
    """Return each key's earliest non-null value, replicated for every salt the key occurs with."""
    non_null_position = F.when(F.col(column).isNotNull(), F.col(ROW_NO))
    return (
        salted_df.groupBy(key)
        .agg(
            F.collect_set(SALT_COLUMN).alias(SALT_COLUMN),
            F.min_by(column, non_null_position).alias(column),
        )
        .withColumn(SALT_COLUMN, F.explode(SALT_COLUMN))
    )


def fill_nulls_by_key(
    rows: DataFrame, fill_values_df: DataFrame, key: str, column: str
) -> DataFrame:
    """Fill nulls in a column from the output of ``earliest_values``, using a null-safe join."""
    lookup_df = fill_values_df.select(key, SALT_COLUMN, column).toDF(
        "_key", "_stripe", "_fill"
    )
    join_condition = F.col(key).eqNullSafe(F.col("_key")) & (
        F.col(SALT_COLUMN) == F.col("_stripe")
    )
    return (
        rows.select("*", position_salt())
        .join(lookup_df, join_condition, "left")
        .withColumn(column, F.coalesce(column, "_fill"))
        .drop(SALT_COLUMN, *lookup_df.columns)
    )
