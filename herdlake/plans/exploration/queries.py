"""Entry points that build the exploration datasets from raw sheets with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.plans.exploration import charts
from herdlake.plans.exploration.frames import frame_sizes, open_frames, union_frames


def build_analysis_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the five lightly cleaned frames."""
    return union_frames(open_frames(spark, data_dir))


def build_analysis_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and region for every country code in the frames."""
    return open_frames(spark, data_dir).countries


def analysis_frame_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each analysis frame and view."""
    return frame_sizes(open_frames(spark, data_dir))


def coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly global coverage for three core antigens and the first booster."""
    return charts.coverage_trend(open_frames(spark, data_dir))


def coverage_incidence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global measles coverage and incidence per year."""
    return charts.coverage_incidence_trend(open_frames(spark, data_dir))


def yearly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between yearly global measles coverage and incidence."""
    return charts.yearly_correlation(open_frames(spark, data_dir))


def case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global total of reported measles cases per year."""
    return charts.case_trend(open_frames(spark, data_dir))


def country_year_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DTP coverage and pertussis incidence per country and year, with their correlation."""
    return charts.country_year_correlation(open_frames(spark, data_dir))


def dropoff_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of latest-year DTP drop-off for each region."""
    return charts.dropoff_by_region(open_frames(spark, data_dir))


def dropoff_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median latest-year coverage drop-off between the first and third DTP doses."""
    return charts.dropoff_median(open_frames(spark, data_dir))


def worst_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest DTP drop-offs in the latest year."""
    return charts.worst_dropoff(open_frames(spark, data_dir))


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by latest-year DTP, tuberculosis and hepatitis B coverage."""
    return charts.region_ranking(open_frames(spark, data_dir))


def lowest_coverage_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest third-dose DTP coverage values in the latest year."""
    return charts.lowest_coverage_countries(open_frames(spark, data_dir))


def target_covered_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom eight antigens by percentage of the target population covered."""
    return charts.target_covered_extremes(open_frames(spark, data_dir))


def methodology_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of third-dose DTP coverage per reporting methodology."""
    return charts.methodology_spread(open_frames(spark, data_dir))


def adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative HPV vaccine introduction reports per region and year."""
    return charts.adoption_curve(open_frames(spark, data_dir))


def top_burden_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest measles case counts in the latest year, labelled with coverage."""
    return charts.top_burden_countries(open_frames(spark, data_dir))
