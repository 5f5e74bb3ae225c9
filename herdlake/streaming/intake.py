"""Streaming ingestion of workbook files.

One query decodes each file once into a landing table. Downstream queries read that table and
write to the five raw tables and the ingestion ledger, each with its own checkpoint.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.jobs.ingest import write_raw_tables
from herdlake.plans.star.cleaning import is_country
from herdlake.schemas import SHEETS, WORKBOOKS_TABLE
from herdlake.sources import files, workbooks
from herdlake.sources.incremental import KeyedTable
from herdlake.sources.raw import stream_raw, table_bytes
from herdlake.sources.versions import VersionedFolder
from herdlake.sources.workspace import new_folder
from herdlake.streaming import runner

LANDING = "landing"
LEDGER = "ledger"
_LEDGER_DDL = (
    "file_id bigint, file_path string, sheet_kind string, status string,"
    " n_rows bigint, n_country_rows bigint, rejection string"
)


def ledger_entries(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its load status, row counts and rejection reason."""
    is_country_row = reduce(or_, map(is_country, SHEETS))
    counts_df = decoded_df.groupBy("file_id").agg(
        F.count("sheet_row").alias("n_rows"),
        F.count_if(is_country_row).alias("n_country_rows"),
    )
    status = F.expr("IF(rejection IS NULL, 'loaded', 'rejected')")
    return (
        workbooks.file_statuses(decoded_df)
        .withColumn("status", status)
        .join(counts_df, "file_id")
    )


def open_ledger(spark: SparkSession, base_dir: str) -> KeyedTable:
    return KeyedTable(spark, files.child(base_dir, LEDGER), _LEDGER_DDL, ["file_id"])


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append rows from new workbooks to the raw tables and return the ingestion ledger."""
    base_dir = output_dir or new_folder(spark, "intake")
    input_bytes = table_bytes(spark, data_dir, WORKBOOKS_TABLE)
    workbooks_df = stream_raw(spark, data_dir, WORKBOOKS_TABLE)
    decoded_df = workbooks.decode(
        workbooks_df, input_bytes=None if every else input_bytes
    )
    landing_writer = runner.append_table(decoded_df, base_dir, LANDING).partitionBy(
        workbooks.DESTINATION
    )
    runner.run(spark, [landing_writer], input_bytes)

    # With no batch size limit, downstream queries read whole landing batches, so a workbook is
    # never split across micro-batches.
    landing_df = spark.readStream.schema(decoded_df.schema).parquet(
        files.child(base_dir, LANDING)
    )
    ledger = open_ledger(spark, base_dir)

    def upsert_ledger(batch_df: DataFrame) -> None:
        ledger.upsert(ledger_entries(batch_df))

    downstream_writers = [
        runner.append_table(
            workbooks.sheet_rows(landing_df, sheet), base_dir, sheet.table_name
        )
        for sheet in SHEETS
    ]
    downstream_writers.append(
        runner.for_each_batch(landing_df, base_dir, LEDGER, "append", upsert_ledger)
    )
    runner.run(
        spark,
        [landing_writer, *downstream_writers] if every else downstream_writers,
        input_bytes,
        every,
    )
    return ledger.read().drop("rejection")


def snapshot_intake(spark: SparkSession, intake_dir: str, output_dir: str) -> DataFrame:
    """Publish a snapshot of the landing table as batch job input and return the file statuses.

    ``row_no`` is assigned only at this step, since a stream may receive files in any order.
    """
    landing_df = spark.read.parquet(files.child(intake_dir, LANDING))
    with VersionedFolder(spark, output_dir).publish() as version_dir:
        write_raw_tables(landing_df, version_dir)
    return workbooks.file_statuses(landing_df)
