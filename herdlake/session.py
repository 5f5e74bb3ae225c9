"""Spark session setup and session-wide helpers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static settings that cannot be changed after Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Sketches per antigen and methodology span a few hundred groups; avoid the sort-based fallback.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"}
# Defaults, applied only if neither the cluster nor the caller sets them.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **SKETCH_SETTINGS,
    # Most plans begin with the same cleaning stages; this lets them share the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Sheet rows are about 20x larger in memory than in Parquet, and a deduplication task keeps all of
# its rows in memory. This input size limits a task to roughly 700 MB.
INPUT_BYTES_PER_TASK = 32 << 20
# For steps with a known row count: a task can sort or aggregate this many rows without spilling.
ROWS_PER_TASK = 2_000_000
# Above this limit, tracking shuffle blocks costs more than letting larger tasks spill.
MAX_TASKS_PER_STAGE = 200_000
CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "herdlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning does not affect results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_default_settings(spark, SQL_SETTINGS)
    return spark


def partition_settings(spark: SparkSession, input_bytes: int = 0) -> dict[str, str]:
    """Return shuffle partition and file split settings for the given input size."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up, so its current core count is not a safe lower bound.
    min_partitions = cores if is_local(spark) else max(cores, 200)
    partitions = min(
        max(input_bytes // INPUT_BYTES_PER_TASK, min_partitions), MAX_TASKS_PER_STAGE
    )
    split_bytes = max(input_bytes // MAX_TASKS_PER_STAGE, INPUT_BYTES_PER_TASK)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap per item so each gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def report_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
