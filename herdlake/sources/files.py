"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark reads."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    java_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return java_path.getFileSystem(spark._jsc.hadoopConfiguration()), java_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as required by a catalog."""
    file_system, java_path = hadoop_path(spark, path)
    return file_system.makeQualified(java_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, java_path = hadoop_path(spark, path)
    return file_system.exists(java_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, java_path = hadoop_path(spark, path)
    return file_system.isFile(java_path)


def total_bytes(spark: SparkSession, folder: str) -> int:
    file_system, java_path = hadoop_path(spark, folder)
    return file_system.getContentSummary(java_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names in a folder; none if it does not exist."""
    file_system, java_path = hadoop_path(spark, folder)
    if not file_system.exists(java_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(java_path)
    )


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and size of every file, including hidden and empty files."""
    file_system, java_path = hadoop_path(spark, folder)
    statuses = file_system.listFiles(java_path, True)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().toString(), status.getLen()


def copy(spark: SparkSession, source: str, target: str) -> None:
    args = (*hadoop_path(spark, source), *hadoop_path(spark, target))
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *args, False, spark._jsc.hadoopConfiguration()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    file_system, java_target = hadoop_path(spark, target)
    _, java_source = hadoop_path(spark, source)
    if file_system.exists(java_target) or not file_system.rename(
        java_source, java_target
    ):
        raise OSError(f"cannot move {source} to {target}")


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, java_path = hadoop_path(spark, folder)
    if not file_system.mkdirs(java_path):
        raise OSError(f"cannot create {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    file_system, java_path = hadoop_path(spark, path)
    stream = file_system.create(java_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
