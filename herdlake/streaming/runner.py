"""Streaming query runner and shared sinks.

None of the jobs set a watermark. Reports for past years must be counted and duplicates dropped
however late they arrive, so state is retained indefinitely, in RocksDB rather than on the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from herdlake.session import fallback_settings, partition_settings
from herdlake.sources import files

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return default state store and partition settings, which the session config can override."""
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count adds a read to every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        **partition_settings(spark, input_bytes),
    }


def _checkpointed_writer(
    stream_df: DataFrame, base_dir: str, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", files.child(base_dir, "checkpoints", name)
    )


def append_table(stream_df: DataFrame, base_dir: str, name: str) -> DataStreamWriter:
    """Return a Parquet append writer for ``base_dir/name``. Spark's file sink is exactly-once."""
    writer = _checkpointed_writer(stream_df, base_dir, name).format("parquet")
    return writer.option("path", files.child(base_dir, name))


def for_each_batch(
    stream_df: DataFrame,
    base_dir: str,
    name: str,
    output_mode: str,
    write_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` on each micro-batch.

    ``write_batch`` must be idempotent, since a batch may be replayed after a restart.
    """
    writer = _checkpointed_writer(stream_df, base_dir, name).outputMode(output_mode)
    return writer.foreachBatch(lambda batch_df, _: write_batch(batch_df))


def run(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    input_bytes: int,
    trigger_interval: str | None = None,
) -> None:
    """Process all available data and return, or keep running if ``trigger_interval`` is set.

    ``trigger_interval`` is a processing-time interval such as "5 minutes".
    If one query fails, the others are stopped. All resume from their checkpoints on the next run.
    ``input_bytes`` determines the partition count, which a stateful query fixes on its first run.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with ExitStack() as cleanup:
        active_queries = []
        with fallback_settings(spark, _state_settings(spark, input_bytes)):
            for writer in writers:
                active_queries.append(writer.trigger(**trigger).start())
                cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
