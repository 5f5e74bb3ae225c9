"""Ingest job: convert source workbooks into the five raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.operators.numbering import with_offsets
from herdlake.operators.rows import union_with_label
from herdlake.schemas import ROW_NO, SHEETS, WORKBOOKS_TABLE, Sheet
from herdlake.session import run_concurrently
from herdlake.sources import files, workbooks
from herdlake.sources.csv_tables import write_csv
from herdlake.sources.raw import read_raw, table_path
from herdlake.sources.versions import output_folder
from herdlake.sources.workspace import scratch_folder, stage

REJECTED_FILES = "rejected_files"


def find_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the directory's workbooks table, falling back to its ``.xlsx`` files."""
    if files.exists(spark, table_path(input_dir, WORKBOOKS_TABLE)):
        return read_raw(spark, input_dir, WORKBOOKS_TABLE)
    return workbooks.workbooks_in_folder(spark, input_dir)


def write_raw_tables(decoded_df: DataFrame, folder: str) -> None:
    """Write the five raw tables and the rejected file list from materialized, decoded workbooks.

    ``row_no`` is a row's global position with all files concatenated in ``file_id`` order. Each
    row also keeps ``file_id`` and ``sheet_row`` for lineage back to the source workbook.
    """
    spark = decoded_df.sparkSession
    lengths_df = decoded_df.groupBy(F.col("file_id").alias("block")).agg(
        F.expr("bigint(coalesce(max(sheet_row), 0)) AS size")
    )
    with scratch_folder(spark, "file-offsets") as scratch_dir:
        offsets_df = with_offsets(lengths_df).selectExpr("block AS file_id", "offset")
        offsets_df = stage(offsets_df, scratch_dir, "offsets")

        def write_sheet(sheet: Sheet) -> None:
            df = workbooks.sheet_rows(decoded_df, sheet).join(offsets_df, "file_id")
            columns = [
                f"offset + sheet_row AS {ROW_NO}",
                *sheet.columns,
                *workbooks.POSITION_COLUMNS,
            ]
            df.selectExpr(*columns).write.parquet(table_path(folder, sheet.table_name))

        run_concurrently(spark, write_sheet, SHEETS)
    write_csv(workbooks.rejected_files(decoded_df), folder, REJECTED_FILES)


def ingest_into(workbooks_df: DataFrame, folder: str) -> None:
    """Decode each workbook once and write the raw tables to an empty directory."""
    spark = workbooks_df.sparkSession
    with scratch_folder(spark, "decoded") as scratch_dir:
        decoded_df = stage(
            workbooks.decode(workbooks_df), scratch_dir, "rows", [workbooks.DESTINATION]
        )
        write_raw_tables(decoded_df, folder)


def read_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a directory's workbooks as raw tables and return the union of their rows."""
    with output_folder(spark, output_dir, "raw").publish() as folder:
        ingest_into(find_workbooks(spark, data_dir), folder)

    def read_sheet(sheet: Sheet) -> DataFrame:
        reader = spark.read.schema(f"{workbooks.POSITION_DDL}, {sheet.columns_ddl}")
        return reader.parquet(table_path(folder, sheet.table_name))

    df = union_with_label(
        "sheet_kind", {sheet.kind: read_sheet(sheet) for sheet in SHEETS}
    )
    return df.select(
        *workbooks.POSITION_COLUMNS, "sheet_kind", *workbooks.SHEET_COLUMNS
    )


def list_rejected_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that yield no rows, with the rejection reason, so they can be requested again."""
    return workbooks.rejected_files(workbooks.decode(find_workbooks(spark, data_dir)))
