"""Size estimates for choosing broadcast joins and shuffle partition counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from herdlake.session import MAX_TASKS_PER_STAGE, ROWS_PER_TASK
from herdlake.sources.workspace import materialize


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is derived from the input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Return the plan's total input size. Unlike ``estimated_bytes``, joins do not inflate it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(table) <= _broadcast_limit(table)


def is_costly_to_shuffle(df: DataFrame) -> bool:
    """Return whether the input is so large that extra scans and a broadcast outperform a shuffle.

    Always false if broadcast joins are disabled in the session.
    """
    return 0 <= _broadcast_limit(df) < scanned_bytes(df)


def tasks_needed(df: DataFrame) -> int:
    """Return the task count needed to fit ``df`` in memory. Runs a count, so materialize first."""
    return min(math.ceil(df.count() / ROWS_PER_TASK), MAX_TASKS_PER_STAGE)


def with_known_size(table: DataFrame) -> DataFrame:
    """Materialize a lookup table aggregated from large inputs so its size estimate is accurate.

    Catalyst estimates such a table to be nearly as large as its inputs. Adaptive query execution
    corrects this, but only after the other side of the join has been shuffled. So unless the inputs
    are already small, the table is written eagerly and joins are planned from its file sizes. A
    table that is already materialized is never rewritten.
    """
    if _broadcast_limit(table) < 0 or fits_broadcast(table) or _is_plain_scan(table):
        return table
    return materialize(table)


def _is_plain_scan(table: DataFrame) -> bool:
    node = table._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.children().isEmpty()


def _broadcast_limit(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()
