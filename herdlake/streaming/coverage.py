"""Streaming jobs for coverage records and their subsequent releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.plans.star.cleaning import (
    clean_to_star_columns,
    filter_raw_rows,
    rollup_rows,
)
from herdlake.plans.star.updates import HAS_COMPLETE_KEY, RELEASE_ORDER, clean_updates
from herdlake.schemas import COVERAGE, COVERAGE_GRAIN, FACT_COVERAGE, UPDATES_TABLE
from herdlake.sources import files
from herdlake.sources.incremental import KeyedTable
from herdlake.sources.raw import stream_raw, table_bytes
from herdlake.sources.workspace import new_folder
from herdlake.streaming import runner
from herdlake.streaming.dedupe import first_arrivals

COVERAGE_TABLE = "coverage"
ROLLUPS_TABLE = "coverage_rollups"
CURRENT_FIGURES_TABLE = "current_figures"


def deduplicate_figures(raw_df: DataFrame) -> DataFrame:
    """Clean and deduplicate coverage figures, keeping the first occurrence of each."""
    return first_arrivals(
        clean_to_star_columns(
            filter_raw_rows(raw_df, COVERAGE), FACT_COVERAGE.attributes
        )
    )


def figure_versions(updates_df: DataFrame) -> DataFrame:
    """Return the release count, first value and latest release for each coverage key.

    The state store holds the update IDs seen so far and two releases per key, not the full history.
    """
    release = F.struct(*RELEASE_ORDER, "coverage")
    return (
        clean_updates(updates_df)
        .filter(HAS_COMPLETE_KEY)
        .select(*COVERAGE_GRAIN, *RELEASE_ORDER, "coverage")
        .transform(first_arrivals, ["update_id"])
        .groupBy(COVERAGE_GRAIN)
        .agg(
            F.count("*").alias("n_versions"),
            F.min(release)["coverage"].alias("first_coverage"),
            *(
                F.max(release)[name].alias(f"latest_{name}")
                for name in ("coverage", "update_id", "released_at")
            ),
        )
    )


def stream_clean_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append new coverage figures and rollups to separate tables, and return the coverage table."""
    folder = output_dir or new_folder(spark, "coverage-stream")
    raw_df = stream_raw(spark, data_dir, COVERAGE.table_name)
    coverage_df = deduplicate_figures(raw_df)
    writers = [
        runner.append_table(coverage_df, folder, COVERAGE_TABLE),
        runner.append_table(rollup_rows(raw_df, COVERAGE), folder, ROLLUPS_TABLE),
    ]
    runner.run(spark, writers, table_bytes(spark, data_dir, COVERAGE.table_name), every)
    return spark.read.schema(coverage_df.schema).parquet(
        files.child(folder, COVERAGE_TABLE)
    )


def stream_latest_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream coverage updates, upsert them into the current figures table, and return the table."""
    folder = output_dir or new_folder(spark, "release-stream")
    versions_df = figure_versions(stream_raw(spark, data_dir, UPDATES_TABLE))
    path = files.child(folder, CURRENT_FIGURES_TABLE)
    table = KeyedTable(
        spark, path, versions_df.schema.toNullable().toDDL(), COVERAGE_GRAIN
    )
    writer = runner.for_each_batch(
        versions_df, folder, CURRENT_FIGURES_TABLE, "update", table.upsert
    )
    runner.run(spark, [writer], table_bytes(spark, data_dir, UPDATES_TABLE), every)
    return table.read()
