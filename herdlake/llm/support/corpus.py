"""Helpers for reading, projecting and filtering document tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdlake.llm.support.execution import checkpoint_to_storage
from herdlake.operators.numbering import with_offsets
from herdlake.sources import files

# Maximum number of ids to broadcast (about 64 MB).
MAX_BROADCAST_IDS = 2_000_000
_IDS_PER_WINDOW_BITS = 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.child(folder, f"{name}.parquet"))


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_with_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id`` and the given columns, dropping rows with a null id."""
    doc_id = F.col("doc_id").cast("long")
    return docs.filter(doc_id.isNotNull()).select(doc_id.alias("doc_id"), *columns)


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and the given columns."""
    return select_with_id(docs, sanitised_text().alias("text"), *columns)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``, keeping all columns.

    If the join requires a shuffle, the result is checkpointed so that later reads do not repeat it.
    """
    filtered, needs_shuffle = _join_on_ids(docs, ids, "left_semi")
    return checkpoint_to_storage(filtered) if needs_shuffle else filtered


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents with a non-null ``doc_id`` that is not in ``ids``."""
    return _join_on_ids(docs.filter(F.col("doc_id").isNotNull()), ids, "left_anti")[0]


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> tuple[DataFrame, bool]:
    """Join on ``doc_id``, broadcasting ``ids`` if its count is small to avoid shuffling the texts."""
    checkpointed_ids = checkpoint_to_storage(select_with_id(ids))
    needs_shuffle = checkpointed_ids.count() > MAX_BROADCAST_IDS
    joined = docs.join(
        checkpointed_ids if needs_shuffle else F.broadcast(checkpointed_ids),
        "doc_id",
        how,
    )
    return joined.select(docs["*"]), needs_shuffle


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    weight: Column,
    by: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows of each ``by`` group, in ``doc_id`` order.

    Each window partition covers a small range of ids, regardless of the group's size.
    """
    keys = [*by, "block"]
    blocked = df.withColumn("block", F.shiftright("doc_id", _IDS_PER_WINDOW_BITS))
    block_offsets = with_offsets(
        blocked.groupBy(*keys).agg(F.sum(weight).alias("size")), by
    )
    window = Window.partitionBy(*keys).orderBy("doc_id", *ties)
    local_prefix_sum = (
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight
    )
    return (
        blocked.withColumn(name, local_prefix_sum)
        .join(block_offsets.select(*keys, "offset").hint("merge"), keys)
        .select(*df.columns, (F.col("offset") + F.col(name)).alias(name))
    )
