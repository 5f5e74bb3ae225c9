"""Entry points that build the cleaned tables from a directory of raw sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.operators.rows import move_columns_to_front, union_with_label
from herdlake.plans.star.cleaning import rollup_rows
from herdlake.plans.star.model import open_star
from herdlake.schemas import (
    CODE_DIMENSIONS,
    COVERAGE,
    DIM_COUNTRY,
    FACT_CASES,
    FACT_COVERAGE,
    FACT_INCIDENCE,
    FACT_INTRODUCTION,
    FACT_SCHEDULE,
    MEASURE_SHEETS,
    ROW_NO,
)
from herdlake.sources.raw import SheetFolder


def clean_coverage_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the coverage sheet's country rows: cast, trim, fill names, clamp and deduplicate."""
    return move_columns_to_front(open_star(spark, data_dir).cleaned(COVERAGE), [ROW_NO])


def build_fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage per country, year, antigen and methodology, with ids in file order."""
    return open_star(spark, data_dir).table(FACT_COVERAGE)


def build_fact_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidence rates with their denominators."""
    return open_star(spark, data_dir).table(FACT_INCIDENCE)


def build_fact_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported cases per country, year and disease, rounded to integers."""
    return open_star(spark, data_dir).table(FACT_CASES)


def build_fact_introduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vaccine's introduction status per country and year."""
    return open_star(spark, data_dir).table(FACT_INTRODUCTION)


def build_fact_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vaccination schedules, with blank target groups and ages set to ``NOT_SPECIFIED``."""
    return open_star(spark, data_dir).table(FACT_SCHEDULE)


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reporting country with its name and region."""
    return open_star(spark, data_dir).table(DIM_COUNTRY)


def build_code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the antigen, disease and vaccine dimensions."""
    star = open_star(spark, data_dir)
    tables = {
        dim.name: star.table(dim).toDF("code", "description") for dim in CODE_DIMENSIONS
    }
    return union_with_label("table_name", tables)


def build_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the pre-aggregated rows from the three measure sheets."""
    sheets = SheetFolder(spark, data_dir)
    rollups = {
        sheet.kind: rollup_rows(sheets[sheet], sheet) for sheet in MEASURE_SHEETS
    }
    return union_with_label("sheet", rollups)
