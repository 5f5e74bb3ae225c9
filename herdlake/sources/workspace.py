"""Working folders under the cluster's shared checkpoint folder.

Intermediate tables are stored there rather than on executors, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from herdlake.session import is_local
from herdlake.sources import files

# A row group is read by a single task, and at Parquet's default size it holds 20 million fact rows.
ROW_GROUP_BYTES = 16 << 20


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(
        _delete_on_exit(spark, Path(tempfile.mkdtemp(prefix="herdlake-")).as_uri())
    )
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder with a unique name under the shared folder."""
    folder = files.child(
        shared_folder(spark), "herdlake", f"{purpose}-{uuid.uuid4().hex}"
    )
    files.make_folder(spark, folder)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder that is deleted when the block exits."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        file_system, java_path = files.hadoop_path(spark, folder)
        file_system.delete(java_path, True)


def stage(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back so multiple plans can reuse the result."""
    path = files.child(folder, name)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_compressed(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Stage a DataFrame using ``write_compressed``, for tables that scale with the input size."""
    path = files.child(folder, name)
    write_compressed(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_compressed(rows: DataFrame, path: str) -> None:
    """Write Parquet with Zstandard, unless the session configures another codec."""
    codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, compression=codec
    )


def intermediate_folder(spark: SparkSession) -> str:
    """Create a folder for data that backs a lazy DataFrame. It is kept until Spark exits."""
    return _delete_on_exit(spark, new_folder(spark, "intermediate"))


def _delete_on_exit(spark: SparkSession, folder: str) -> str:
    """Register a newly created folder for deletion when Spark exits."""
    file_system, java_path = files.hadoop_path(spark, folder)
    file_system.deleteOnExit(java_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame in a new intermediate folder."""
    return stage(rows, intermediate_folder(rows.sparkSession), "rows")
