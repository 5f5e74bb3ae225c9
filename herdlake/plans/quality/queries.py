"""Entry points that run data quality checks on the star schema derived from raw sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.plans.quality import checks, plausibility
from herdlake.plans.star.model import open_star


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate primary keys in each of the nine tables. These rows are rejected on load."""
    return checks.primary_keys(open_star(spark, data_dir))


def list_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary key values so they can be fixed at the source."""
    return checks.find_duplicate_keys(open_star(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column. These rows are rejected on load."""
    return checks.required_columns(open_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows whose foreign key has no match in the dimension table."""
    return checks.foreign_keys(open_star(spark, data_dir))


def check_fact_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country, year and item combinations that were reported more than once."""
    return checks.fact_grain(open_star(spark, data_dir))


def check_rate_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each disease's rate denominators to identify rates that are not comparable."""
    return checks.rate_bases(open_star(spark, data_dir))


def check_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage rows that are inconsistent with their doses and target."""
    return plausibility.coverage_counts(open_star(spark, data_dir))


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile supplied regional and global rollups against country rows to find missing data."""
    return plausibility.reconcile_rollups(open_star(spark, data_dir))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of countries reporting each antigen and disease per year."""
    return plausibility.reporting_completeness(open_star(spark, data_dir))
