"""Readers for raw input tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from herdlake.schemas import (
    SHEETS,
    UPDATES_DDL,
    UPDATES_TABLE,
    WORKBOOKS_DDL,
    WORKBOOKS_TABLE,
    Sheet,
)
from herdlake.sources import files

Sheets = Mapping[Sheet, DataFrame]

_SCHEMAS = {
    **{sheet.table_name: sheet.ddl for sheet in SHEETS},
    WORKBOOKS_TABLE: WORKBOOKS_DDL,
    UPDATES_TABLE: UPDATES_DDL,
}


def table_path(data_dir: str, name: str) -> str:
    return files.child(data_dir, f"{name}.parquet")


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    return files.total_bytes(spark, table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a raw table as a file stream, processing any backlog in bounded micro-batches."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so match the single file with a glob.
        path = files.child(data_dir, f"{{{name}.parquet}}")
    # By default, Spark ignores files more than a week older than the newest file seen.
    options = {"maxBytesPerTrigger": max_bytes_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(_SCHEMAS[name]).options(**options).parquet(path)


class SheetFolder(Sheets):
    """A mapping of the five raw sheets in a folder, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[Sheet, DataFrame] = {}

    def __getitem__(self, sheet: Sheet) -> DataFrame:
        if sheet not in self._opened:
            self._opened[sheet] = read_raw(
                self._spark, self._data_dir, sheet.table_name
            )
        return self._opened[sheet]

    def __iter__(self) -> Iterator[Sheet]:
        return iter(SHEETS)

    def __len__(self) -> int:
        return len(SHEETS)
