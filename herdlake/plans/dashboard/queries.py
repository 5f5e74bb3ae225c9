"""Dashboard datasets with the default slicer settings, built from a directory of raw sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.plans.dashboard import measures, pages
from herdlake.plans.dashboard.slicers import Slice, selected_ids
from herdlake.plans.star.model import open_star


def slice_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact row IDs for one selection: DTP3 and measles in the African region in 2023."""
    star = open_star(spark, data_dir)
    return selected_ids(
        Slice(star, year=2023, region="AFRO", antigen="DTPCV3", disease="MEASLES")
    )


def coverage_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the coverage measures for every selectable year, region and antigen."""
    return measures.coverage_cube(Slice(open_star(spark, data_dir)))


def disease_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the disease measures for every selectable year and region."""
    return measures.disease_cube(Slice(open_star(spark, data_dir)))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four overview KPIs, globally and per region."""
    return pages.overview_kpis(Slice(open_star(spark, data_dir)))


def overview_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly DTP3, measles and tuberculosis coverage for the overview trend lines."""
    return pages.overview_trend(Slice(open_star(spark, data_dir)))


def yoy_coverage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year coverage change per country and antigen."""
    return pages.yoy_coverage_change(Slice(open_star(spark, data_dir)))


def coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map data for first-dose measles coverage in 2023."""
    return pages.coverage_map(Slice(open_star(spark, data_dir)))


def burden_combo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measles coverage vs. measles incidence by year."""
    return pages.burden_combo(Slice(open_star(spark, data_dir)))


def burden_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return third-dose DTP coverage vs. pertussis incidence per country and year."""
    return pages.burden_scatter(Slice(open_star(spark, data_dir)))


def burden_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by measles cases, globally and per region."""
    return pages.burden_table(Slice(open_star(spark, data_dir)))


def regions_vs_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap to the 95% coverage goal per region and antigen."""
    return pages.regions_vs_goal(Slice(open_star(spark, data_dir)))


def allocation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funding shortlist: the ten countries with the lowest coverage per antigen."""
    return pages.allocation_targets(Slice(open_star(spark, data_dir)))


def dropoff_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their DTP drop-off in the latest year."""
    return pages.dropoff_by_country(Slice(open_star(spark, data_dir)))


def adoption_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative number of countries per region that have introduced each vaccine."""
    return pages.adoption_by_region(Slice(open_star(spark, data_dir)))


def schedule_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule table with country and vaccine names."""
    return pages.schedule_detail(Slice(open_star(spark, data_dir)))


def target_covered_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI for the percentage of the third-dose DTP target reached."""
    return pages.target_covered_kpi(Slice(open_star(spark, data_dir)))


def priority_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tuberculosis and hepatitis B coverage per region and year."""
    return pages.priority_comparison(Slice(open_star(spark, data_dir)))


def priority_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global measles and polio cases per year."""
    return pages.priority_case_trend(Slice(open_star(spark, data_dir)))


def above_median_despite_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with above-median measles incidence despite coverage of at least 90%."""
    return pages.above_median_despite_coverage(Slice(open_star(spark, data_dir)))
