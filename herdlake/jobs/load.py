"""Load job: convert the cleaned CSV tables into typed warehouse tables.

A row is rejected if a required column is null or its primary key is not unique. Foreign keys are
not enforced; ``check_foreign_keys`` reports violations. Fact tables are clustered as described in
``jobs.layout``. Releases merged later are stored alongside the load and do not carry over to the
next one.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.jobs.export import clean_and_export_star
from herdlake.jobs.layout import write_sorted_fact
from herdlake.jobs.upsert import ReleaseLog
from herdlake.operators.joins import lookup_join
from herdlake.plans.quality.checks import count_keys
from herdlake.plans.questions.coverage import regional_coverage_in_year
from herdlake.plans.star.model import StoredStar
from herdlake.schemas import (
    DIMENSIONS,
    FACT_COVERAGE,
    FACTS,
    ROW_NO,
    STAR_TABLES,
    Table,
)
from herdlake.session import report_frame, run_concurrently
from herdlake.sources import catalog, files
from herdlake.sources.csv_tables import read_csv
from herdlake.sources.outputs import DatasetFolder
from herdlake.sources.versions import (
    COMMIT_MARKER,
    VersionedFolder,
    resolve_current_version,
)
from herdlake.sources.workspace import (
    new_folder,
    scratch_folder,
    stage_compressed,
    write_compressed,
)

LOAD_REPORT = "load_report.txt"


class LoadCounts(NamedTuple):
    table_name: str
    rows_read: int
    rows_refused: int
    rows_loaded: int


class RejectedRowsError(ValueError):
    """Raised when a strict load finds rows that violate schema constraints."""


def load_star(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replace the warehouse with the nine CSV tables in a directory and return row counts.

    Rejected rows are quarantined alongside each table with the reason. With ``strict``, any
    rejected row fails the load and the previous warehouse version stays current. After a successful
    load, the tables are recreated in the catalog for SQL clients.
    """
    if DatasetFolder(spark, csv_dir).is_half_replaced():
        raise ValueError(f"the export to {csv_dir} was stopped half way; run it again")
    with VersionedFolder(spark, warehouse_dir).publish() as folder:
        load_table = partial(
            _load_table, spark, resolve_current_version(spark, csv_dir), folder
        )
        counts = run_concurrently(spark, load_table, DIMENSIONS) + run_concurrently(
            spark, load_table, FACTS
        )
        report = "".join(
            f"{name}: {n_read:,} read, {n_rejected:,} refused, {n_loaded:,} loaded\n"
            for name, n_read, n_rejected, n_loaded in counts
        )
        files.write_text(spark, files.child(folder, LOAD_REPORT), report)
        if strict and any(table.rows_refused for table in counts):
            raise RejectedRowsError(
                f"rows were refused and are kept under {folder}\n{report}"
            )
    attach_warehouse(spark, warehouse_dir, database)
    schema = (
        "table_name string, rows_read bigint, rows_refused bigint, rows_loaded bigint"
    )
    return report_frame(spark, counts, schema)


def attach_warehouse(
    spark: SparkSession, warehouse_dir: str, database: str | None = None
) -> str:
    """Register the current load's nine typed tables in the catalog and return the database name."""
    folder = _resolve_current_load(spark, warehouse_dir)
    database = catalog.ensure_database(spark, database, warehouse_dir)
    for table in STAR_TABLES:
        name = catalog.full_name(database, table.name)
        catalog.replace_table(
            spark, name, table.ddl, _partition_path(folder, table, "loaded")
        )
    return database


def query_warehouse(
    spark: SparkSession, warehouse_dir: str, statement: str
) -> DataFrame:
    """Run an ad hoc Spark SQL query on the warehouse, using unqualified table names."""
    star = open_warehouse(spark, warehouse_dir)
    for table in STAR_TABLES:
        star.table(table).createOrReplaceTempView(table.name)
    return spark.sql(statement)


def open_warehouse(
    spark: SparkSession, warehouse_dir: str, scratch_dir: str | None = None
) -> StoredStar:
    """Open the loaded star schema with any subsequently merged releases applied.

    Analyses run on it without repeating the cleaning step. Revised rows have a null
    ``coverage_id``. When running many analyses, pass ``scratch_dir`` to materialize the result
    there, so the releases are applied only once.
    """
    folder = _resolve_current_load(spark, warehouse_dir)
    tables = {
        table: _read_partition(spark, folder, table, "loaded") for table in STAR_TABLES
    }
    releases = ReleaseLog(spark, folder)
    if not releases.is_empty():
        row_no = F.expr(f"coalesce({FACT_COVERAGE.key}, ~update_id)")
        revised_df = (
            releases.apply(tables[FACT_COVERAGE])
            .withColumn(ROW_NO, row_no)
            .drop("update_id")
        )
        if scratch_dir:
            revised_df = stage_compressed(revised_df, scratch_dir, FACT_COVERAGE.name)
        tables[FACT_COVERAGE] = revised_df
    return StoredStar(spark, tables)


def open_release_log(spark: SparkSession, warehouse_dir: str) -> ReleaseLog:
    """Open the log used to merge later coverage releases into the current load."""
    return ReleaseLog(spark, _resolve_current_load(spark, warehouse_dir))


def read_rejected_rows(
    spark: SparkSession, warehouse_dir: str, table: Table
) -> DataFrame:
    """Read a table's rejected rows from the latest load, each with its ``reason``."""
    return _read_partition(
        spark, _resolve_current_load(spark, warehouse_dir), table, "refused"
    )


def _resolve_current_load(spark: SparkSession, warehouse_dir: str) -> str:
    """Return the latest committed load's directory. A path to a specific load is returned as is."""
    if files.exists(spark, files.child(warehouse_dir, COMMIT_MARKER)):
        return str(warehouse_dir)
    return VersionedFolder(spark, warehouse_dir).current()


def _partition_path(folder: str, table: Table, status: str) -> str:
    return files.child(folder, table.name, f"status={status}")


def _read_partition(
    spark: SparkSession, folder: str, table: Table, status: str
) -> DataFrame:
    schema = table.ddl if status == "loaded" else f"{table.ddl}, reason string"
    return spark.read.schema(schema).parquet(_partition_path(folder, table, status))


def _load_table(
    spark: SparkSession, csv_folder: str, folder: str, table: Table
) -> LoadCounts:
    with scratch_folder(spark, "load") as scratch_dir:
        # The CSV files are slow to parse and not splittable, so stage them to read them only once.
        df = stage_compressed(
            read_csv(spark, csv_folder, table.name, table.ddl), scratch_dir, "parsed"
        )
        rows_read, duplicate_keys_df = count_keys(df, table)

        error_exprs = [
            f"IF({name} IS NULL, 'missing {name}', NULL)" for name in table.required
        ]
        if not duplicate_keys_df.isEmpty():
            joined_df = lookup_join(
                df, duplicate_keys_df, [table.key], spread_by=table.columns
            )
            df = stage_compressed(joined_df, scratch_dir, "counted")
            error_exprs.append(f"IF(n_rows > 1, 'repeated {table.key}', NULL)")
        checked_df = df.selectExpr(
            *table.columns, f"concat_ws(', ', {', '.join(error_exprs)}) AS reason"
        )

        valid_df = checked_df.filter("reason = ''").drop("reason")
        if table.sheet:
            write_sorted_fact(valid_df, table, _partition_path(folder, table, "loaded"))
        else:
            write_compressed(valid_df, _partition_path(folder, table, "loaded"))
        rows_loaded = _read_partition(spark, folder, table, "loaded").count()
        if rows_loaded < rows_read:
            checked_df.filter("reason != ''").write.parquet(
                _partition_path(folder, table, "refused")
            )
        else:
            files.make_folder(spark, _partition_path(folder, table, "refused"))
    return LoadCounts(table.name, rows_read, rows_read - rows_loaded, rows_loaded)


def load_star_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean raw sheets into ``cleaned`` and load them into ``warehouse``, in one output directory.

    Returns the number of rows read, rejected and loaded per table.
    """
    root = output_dir or new_folder(spark, "warehouse")
    csv_dir = files.child(root, "cleaned")
    clean_and_export_star(spark, data_dir, csv_dir)
    return load_star(spark, csv_dir, files.child(root, "warehouse"), database, strict)


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean, export and load, then smoke-test the tables with a join: 2023 DTP3 coverage by region.

    Each step publishes atomically, so an interrupted run is safe to retry.
    """
    root = output_dir or new_folder(spark, "warehouse")
    load_star_tables(spark, data_dir, root, database, strict)
    return regional_coverage_in_year(
        open_warehouse(spark, files.child(root, "warehouse"))
    )
