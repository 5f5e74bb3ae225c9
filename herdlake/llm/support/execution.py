"""Helpers for running Arrow functions on executors and checkpointing their results."""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import herdlake
from herdlake.llm.support.arrays import release_memory, slice_batches
from herdlake.operators.sizing import scanned_bytes
from herdlake.session import (
    INPUT_BYTES_PER_TASK,
    MAX_TASKS_PER_STAGE,
    fallback_settings,
)
from herdlake.sources import files
from herdlake.sources.workspace import intermediate_folder, materialize

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | Sequence]

_LOW_RESOURCE_CONF = {
    # Shuffle files are never reused once a step has finished.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}
_UNKNOWN_SIZE_BYTES = 1 << 60
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in schema order."""
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_group_tables(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns plain columns in schema order.

    Each group is loaded fully into memory, so group sizes must be bounded.
    """
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    groups = df.groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)),
        spark_schema,
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(pa.array, columns, arrow_schema.types)), schema=arrow_schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[dict]], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each group through ``func`` row by row. Intended for one packed block per row."""

    def process_groups(batches: Batches) -> Iterator[Columns]:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        records = itertools.chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for key, group in itertools.groupby(
            records, lambda row: tuple(row[k] for k in keys)
        ):
            yield from func(key, group)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def map_blocks(
    docs: DataFrame,
    func: Callable[[int, pa.RecordBatch], Iterable[Columns]],
    schema: str,
    block_bytes: int,
    block_rows: int,
) -> DataFrame:
    """Apply ``func`` to document blocks, each with an id that later steps can route results to.

    Partitions are sorted first because a retried task must produce identical blocks.
    """

    def process_blocks(batches: Batches) -> Iterator[Columns]:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            slice_batches(batches, "text", block_bytes, block_rows), first_id
        ):
            yield from func(block_id, batch)

    return map_batches(docs.sortWithinPartitions(*docs.columns), process_blocks, schema)


def low_resource_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply low-resource defaults to an eagerly executed step, unless set in the session."""
    return fallback_settings(spark, _LOW_RESOURCE_CONF)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a table to shared storage, which survives executor loss."""
    with low_resource_settings(df.sparkSession):
        return materialize(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the size of the DataFrame's input files, or 0 if the source size is unknown."""
    size = scanned_bytes(df)
    return size if size < _UNKNOWN_SIZE_BYTES else 0


def partition_by_range(df: DataFrame, *order: Column | str) -> DataFrame:
    """Run ``repartitionByRange``, exceeding the configured partition count for large inputs."""
    n_partitions = min(
        estimate_input_bytes(df) // INPUT_BYTES_PER_TASK, MAX_TASKS_PER_STAGE
    )
    if n_partitions > get_shuffle_partitions(df.sparkSession):
        return df.repartitionByRange(n_partitions, *order)
    return df.repartitionByRange(*order)


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(herdlake.__file__).parent
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = files.qualify_path(spark, intermediate_folder(spark))
        path = files.child(folder, folder.rpartition("/")[2] + ".zip")
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)
