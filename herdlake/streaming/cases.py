"""Streaming aggregation of case reports into regional totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.functions.numbers import decimal_sum
from herdlake.operators.joins import lookup_join
from herdlake.plans.star.cleaning import clean_to_star_columns, filter_raw_rows
from herdlake.plans.star.countries import CountryLabels
from herdlake.schemas import CASES, FACT_CASES
from herdlake.session import report_frame
from herdlake.sources import files
from herdlake.sources.raw import SheetFolder, stream_raw, table_bytes
from herdlake.sources.versions import output_folder
from herdlake.sources.workspace import scratch_folder, stage
from herdlake.streaming import runner
from herdlake.streaming.dedupe import first_arrivals

TOTALS_TABLE = "case_totals"


def regional_totals(raw_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Deduplicate reports, then sum cases and count reports by region, disease and year."""
    reports_df = first_arrivals(
        clean_to_star_columns(
            filter_raw_rows(raw_df, CASES), FACT_CASES.attributes
        ).dropna()
    )
    total = decimal_sum("cases").try_cast("bigint")
    return (
        lookup_join(
            reports_df,
            regions_df,
            ["country_code"],
            spread_by=reports_df.columns,
            salts=64,
        )
        .groupBy("who_region", "disease_code", "year")
        .agg(total.alias("total_cases"), F.count("*").alias("n_reports"))
    )


def stream_regional_case_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the cases sheet, publish the totals after each micro-batch, and return them.

    Regions are loaded once per run. The result is small, so each micro-batch publishes it in full.
    """
    output = output_folder(spark, output_dir, "case-stream")

    def publish(batch_df: DataFrame) -> None:
        with output.publish() as folder:
            batch_df.repartition(1).write.parquet(files.child(folder, TOTALS_TABLE))

    with scratch_folder(spark, "regions") as scratch:
        regions_df = stage(
            CountryLabels(SheetFolder(spark, data_dir)).regions(), scratch, "regions"
        )
        totals_df = regional_totals(
            stream_raw(spark, data_dir, CASES.table_name), regions_df
        )
        writer = runner.for_each_batch(
            totals_df, output.root, TOTALS_TABLE, "complete", publish
        )
        runner.run(
            spark, [writer], table_bytes(spark, data_dir, CASES.table_name), every
        )
    if not any(output.versions()):
        return report_frame(spark, [], totals_df.schema.toDDL())
    return output.read(TOTALS_TABLE)
