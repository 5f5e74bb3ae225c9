"""Serving jobs for a loaded warehouse: answers, dashboard refreshes and the country-year view.

The first three commands start from an existing warehouse and do not read raw sheets or CSV tables.
The other three load a warehouse from raw sheets first, then run the same steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from herdlake.jobs.load import load_star_tables, open_release_log, open_warehouse
from herdlake.jobs.publish import (
    DASHBOARD,
    QUESTIONS,
    publish_answers,
    publish_dashboard,
)
from herdlake.plans.star.country_years import country_years
from herdlake.schemas import UPDATES_TABLE
from herdlake.session import report_frame, run_concurrently
from herdlake.sources import files
from herdlake.sources.outputs import DatasetFolder
from herdlake.sources.raw import read_raw
from herdlake.sources.versions import VersionedFolder
from herdlake.sources.workspace import new_folder, scratch_folder


def answer_questions(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    questions: Sequence[str] | None = None,
) -> DataFrame:
    """Publish answers to all or selected questions; return control totals of all stored answers."""
    output = DatasetFolder(spark, output_dir)
    with scratch_folder(spark, "revised") as scratch_dir:
        publish_answers(
            open_warehouse(spark, warehouse_dir, scratch_dir), output, questions
        )
    return control_totals(output, filter(output.has, QUESTIONS), "question")


def refresh_from_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    releases: str | None = None,
) -> DataFrame:
    """Merge any new releases into a warehouse, publish the dashboard and return control totals."""
    if releases:
        open_release_log(spark, warehouse_dir).merge(
            read_raw(spark, releases, UPDATES_TABLE)
        )
    output = DatasetFolder(spark, output_dir)
    with scratch_folder(spark, "revised") as scratch_dir:
        publish_dashboard(open_warehouse(spark, warehouse_dir, scratch_dir), output)
    return control_totals(output, DASHBOARD, "dataset")


def read_country_years(
    spark: SparkSession,
    warehouse_dir: str,
    countries: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return the key metrics of the warehouse's five fact tables by country and year."""
    return country_years(open_warehouse(spark, warehouse_dir), countries, years)


def control_totals(
    output: DatasetFolder, dataset_names: Iterable[str], label_col: str
) -> DataFrame:
    """Return the row count and sum of absolute values per stored dataset and numeric column.

    Clients can use these totals to reconcile their own copy of a dataset.
    """

    def compute_totals(name: str) -> list[tuple]:
        df = output.read(name)
        numeric_cols = [
            column
            for column, dtype in df.dtypes
            if dtype in ("int", "bigint", "double")
        ]
        n_rows, *sums = df.selectExpr(
            "count(*)", *(f"sum(abs(double({c})))" for c in numeric_cols)
        ).first()
        return [
            (name, column, n_rows, total)
            for column, total in zip(numeric_cols, sums, strict=True)
        ]

    totals = [
        row
        for rows in run_concurrently(output.spark, compute_totals, dataset_names)
        for row in rows
    ]
    schema = f"{label_col} string, column_name string, n_rows bigint, abs_sum double"
    return report_frame(output.spark, totals, schema)


def answer_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    questions: Sequence[str] | None = None,
) -> DataFrame:
    """Load a warehouse if the output folder has none, then answer the questions from it."""
    root = output_dir or new_folder(spark, "warehouse")
    answers_dir = files.child(root, "questions")
    return answer_questions(
        spark, _resolve_warehouse_dir(spark, data_dir, root), answers_dir, questions
    )


def refresh_from_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a warehouse if needed, merge the input folder's releases and refresh the dashboard."""
    root = output_dir or new_folder(spark, "warehouse")
    dashboard_dir = files.child(root, "dashboard")
    return refresh_from_warehouse(
        spark, _resolve_warehouse_dir(spark, data_dir, root), dashboard_dir, data_dir
    )


def warehouse_country_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a warehouse if the output folder has none, then read its country-year view."""
    root = output_dir or new_folder(spark, "warehouse")
    return read_country_years(spark, _resolve_warehouse_dir(spark, data_dir, root))


def _resolve_warehouse_dir(spark: SparkSession, data_dir: str, root: str) -> str:
    warehouse_dir = files.child(root, "warehouse")
    if not any(VersionedFolder(spark, warehouse_dir).versions()):
        load_star_tables(spark, data_dir, root)
    return warehouse_dir
