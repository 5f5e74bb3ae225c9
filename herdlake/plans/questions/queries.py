"""Entry points that run each analysis with default parameters on a directory of raw sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.plans.questions import coverage, setbacks
from herdlake.plans.star.model import open_star


def regional_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean third-dose DTP coverage per region for the latest year, lowest first."""
    return coverage.regional_coverage(open_star(spark, data_dir))


def priority_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean tuberculosis and hepatitis B coverage per region for the latest year."""
    return coverage.priority_coverage_gaps(open_star(spark, data_dir))


def booster_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean coverage of the first booster dose per year."""
    return coverage.booster_trend(open_star(spark, data_dir))


def campaign_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean first-dose measles coverage per year, to assess a campaign's impact."""
    return coverage.campaign_trend(open_star(spark, data_dir))


def goal_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean coverage across all first-dose measles codes, to track the 95% goal."""
    return coverage.goal_progress(open_star(spark, data_dir))


def dose_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in coverage between the first and third DTP doses."""
    return coverage.dose_dropoff(open_star(spark, data_dir))


def target_size_vs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return third-dose DTP coverage with the target population, a proxy for country size."""
    return coverage.target_size_vs_coverage(open_star(spark, data_dir))


def target_covered_by_antigen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of the target population covered per antigen in the latest year."""
    return coverage.target_covered_by_antigen(open_star(spark, data_dir))


def methodology_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare administrative and official coverage with the reconciled estimate."""
    return coverage.methodology_gap(open_star(spark, data_dir))


def approx_coverage_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate coverage quartiles per antigen and methodology."""
    return coverage.approx_coverage_quartiles(open_star(spark, data_dir))


def case_resurgences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when cases exceeded their previous five-year high, per country and disease."""
    return setbacks.case_resurgences(open_star(spark, data_dir))


def coverage_dip_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest coverage in 2020-2021 and the year it recovered to its 2019 level."""
    return setbacks.coverage_dip_recovery(open_star(spark, data_dir))
