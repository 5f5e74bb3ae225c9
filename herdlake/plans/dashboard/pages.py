"""One dataset per visual on the dashboard's five pages.

Every dataset applies the slicers of the given ``Slice``. If a visual needs an antigen, disease or
year and none is selected, it uses the default stated in its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.functions.numbers import TOLERANCE, stable_mean
from herdlake.functions.selection import NOT_NULL, FilterCondition, filter_rows
from herdlake.operators.joins import lookup_join
from herdlake.operators.quantiles import quantiles, value_counts
from herdlake.operators.ranking import top_k
from herdlake.operators.rows import move_columns_to_front
from herdlake.operators.series import dense_running_count
from herdlake.operators.sizing import with_known_size
from herdlake.plans.dashboard import measures
from herdlake.plans.dashboard.measures import (
    AVG_COVERAGE,
    AVG_INCIDENCE,
    COUNTRIES_BELOW,
    TOTAL_CASES,
    evaluate,
    evaluate_by_region_and_world,
)
from herdlake.plans.dashboard.slicers import Slice
from herdlake.plans.questions.coverage import percent_of_target
from herdlake.schemas import (
    COUNTRY_YEAR,
    DIM_COUNTRY,
    DIM_VACCINE,
    FACT_CASES,
    FACT_COVERAGE,
    FACT_INCIDENCE,
    FACT_INTRODUCTION,
    FACT_SCHEDULE,
)

_NAMED_COUNTRY_YEAR = [*COUNTRY_YEAR, "country_name", "who_region"]


def _exclude_null_countries(view: Slice) -> Slice:
    """Default the country slicer to non-null values, as country-level visuals require."""
    return view.default(country=NOT_NULL)


def _filter_to_latest_year(view: Slice) -> Slice:
    return view.set(year=view.latest_year(FACT_COVERAGE))


# Global overview


def overview_kpis(view: Slice) -> DataFrame:
    """Return the four KPIs for the latest year, globally (null region) and per region."""
    latest_year = view.latest_year(FACT_COVERAGE)
    two_year_view = view.set(
        year=lambda year: (year - latest_year.cast("bigint")).isin(-1, 0)
    )
    kpi_measures = [AVG_COVERAGE, TOTAL_CASES, COUNTRIES_BELOW]
    yearly_df = evaluate_by_region_and_world(two_year_view, kpi_measures, ["year"])
    yoy_df = measures.with_yoy_change(yearly_df, ["who_region"])
    return yoy_df.filter((F.col("year") == latest_year) & F.isnotnull("avg_coverage"))


def overview_trend(view: Slice) -> DataFrame:
    """Return mean coverage per year and antigen. Defaults to the three core antigens."""
    view = view.default(antigen=("DTPCV3", "MCV1", "BCG"), year=NOT_NULL)
    return evaluate(view, [AVG_COVERAGE], ["year", "antigen_code"]).orderBy(
        "antigen_code", "year"
    )


def yoy_coverage_change(view: Slice) -> DataFrame:
    """Return mean coverage and its year-over-year change per country and antigen."""
    view = _exclude_null_countries(view).default(antigen=NOT_NULL)
    return measures.yoy_change(view, ["country_code", "antigen_code"])


def coverage_map(view: Slice) -> DataFrame:
    """Return coverage per country, with incidence for the tooltip. Defaults to measles in 2023."""
    view = _exclude_null_countries(view).default(
        antigen="MCV1", disease="MEASLES", year=2023
    )
    measures_df = evaluate(view, [AVG_COVERAGE, AVG_INCIDENCE], COUNTRY_YEAR)
    enriched_df = view.star.with_country(measures_df.filter("avg_coverage IS NOT NULL"))
    return move_columns_to_front(enriched_df, DIM_COUNTRY.columns)


# Coverage vs. disease burden


def burden_combo(view: Slice) -> DataFrame:
    """Return yearly coverage and incidence, globally and per region. Defaults to measles."""
    view = view.default(antigen="MCV1", disease="MEASLES", year=NOT_NULL)
    return evaluate_by_region_and_world(view, [AVG_COVERAGE, AVG_INCIDENCE], ["year"])


def burden_scatter(view: Slice) -> DataFrame:
    """Return coverage vs. incidence per country and year. Defaults to pertussis."""
    view = _exclude_null_countries(view).default(antigen="DTPCV3", disease="PERTUSSIS")
    measures_df = evaluate(view, [AVG_COVERAGE, AVG_INCIDENCE], COUNTRY_YEAR).dropna()
    return move_columns_to_front(
        view.star.with_country(measures_df), _NAMED_COUNTRY_YEAR
    )


def burden_table(view: Slice, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by cases in the disease's latest year, with their coverage.

    Countries are ranked globally (null region) and within each region. Defaults to measles.
    """
    view = _exclude_null_countries(view).default(antigen="MCV1", disease="MEASLES")
    view = view.set(year=view.latest_year(FACT_CASES))
    totals_df = view.star.with_country(evaluate(view, [TOTAL_CASES], COUNTRY_YEAR))
    world_and_region = F.expr("explode(array_distinct(array(NULL, who_region)))")
    exploded_df = totals_df.withColumn("who_region", world_and_region)
    top_countries_df = top_k(
        exploded_df, [F.desc("total_cases"), "country_code"], k, per=["who_region"]
    )
    coverage_df = evaluate(view, [AVG_COVERAGE], ["country_code"])
    ranking_df = top_countries_df.join(coverage_df, "country_code", "left").orderBy(
        "who_region", "place"
    )
    return move_columns_to_front(
        ranking_df, ["who_region", "place", "country_code", "country_name"]
    )


# Regional disparities and resource allocation


def regions_vs_goal(view: Slice, goal: float = 95.0) -> DataFrame:
    """Compare each region's latest-year coverage with the goal, per antigen, lowest first."""
    view = _exclude_null_countries(_filter_to_latest_year(view)).default(
        antigen=NOT_NULL
    )
    return (
        evaluate(view, [AVG_COVERAGE], ["antigen_code", "who_region"])
        .withColumn("goal", F.lit(float(goal)))
        .withColumn("gap_to_goal", F.expr("goal - avg_coverage"))
        .orderBy("antigen_code", "avg_coverage")
    )


def allocation_targets(view: Slice, k: int = 10) -> DataFrame:
    """Return the ``k`` countries with the lowest latest-year coverage for each antigen."""
    means_df = (
        _filter_to_latest_year(view)
        .rows(FACT_COVERAGE)
        .groupBy("antigen_code", "country_code")
        .agg(stable_mean(F.col("coverage")).alias("avg_coverage"))
        .dropna()
    )
    lowest_df = top_k(
        means_df, ["avg_coverage", "country_code"], k, per=["antigen_code"]
    )
    enriched_df = view.star.with_country(lowest_df).orderBy("antigen_code", "place")
    return move_columns_to_front(
        enriched_df, ["antigen_code", "place", *DIM_COUNTRY.columns]
    )


def dropoff_by_country(view: Slice) -> DataFrame:
    """Return mean first-dose minus mean third-dose coverage per country in the latest year."""
    gaps_df = measures.dose_gap(
        _exclude_null_countries(_filter_to_latest_year(view)), ["country_code"]
    )
    enriched_df = move_columns_to_front(
        view.star.with_country(gaps_df), DIM_COUNTRY.columns
    )
    return enriched_df.orderBy(F.desc_nulls_last("drop_off_pp"), "country_code")


# Introduction and schedule


def adoption_by_region(view: Slice, vaccine_name: FilterCondition = None) -> DataFrame:
    """Count the countries that have introduced each vaccine, per region and year.

    Each country is counted once, from the first year it reports "Yes". The year slicer only filters
    the output, so cumulative totals still include earlier adopters.
    """
    adoption_keys = ["country_code", "vaccine_description"]
    introductions_df = view.set(year=None).occurrences(
        FACT_INTRODUCTION,
        [*adoption_keys, "year"],
        introduced="Yes",
        vaccine_description=vaccine_name,
    )
    first_year_df = (
        introductions_df.groupBy(adoption_keys)
        .agg(F.min("year").alias("year"))
        .dropna()
    )
    adopters_df = view.star.with_country(first_year_df).filter("who_region IS NOT NULL")
    cumulative_df = dense_running_count(
        adopters_df, "who_region", "year", scope=["vaccine_description"]
    )
    filtered_df = filter_rows(cumulative_df, {"year": view.year})
    return filtered_df.withColumnsRenamed(
        {"new": "new_countries", "cumulative": "cumulative_countries"}
    )


def schedule_detail(view: Slice) -> DataFrame:
    """Return every schedule entry with its country and vaccine names."""
    # A vaccine code can have several descriptions. Keep one to avoid join fan-out.
    vaccines_df = (
        view.star.table(DIM_VACCINE)
        .groupBy("vaccine_code")
        .agg(F.min("vaccine_description").alias("vaccine_description"))
    )
    schedule_df = view.table(FACT_SCHEDULE)
    for lookup_df in map(with_known_size, (view.star.table(DIM_COUNTRY), vaccines_df)):
        schedule_df = lookup_join(
            schedule_df, lookup_df, lookup_df.columns[:1], spread_by=[FACT_SCHEDULE.key]
        )
    return schedule_df.select(
        FACT_SCHEDULE.key,
        *DIM_COUNTRY.columns,
        "year",
        *DIM_VACCINE.columns,
        "schedule_rounds",
        "target_pop",
        "target_pop_description",
        "age_administered",
    )


def target_covered_kpi(view: Slice) -> DataFrame:
    """Return the percentage of an antigen's target reached in the latest year. Defaults to DTP3.

    Unless a category is selected, this uses the latest year that has administrative data. The
    published ``target_covered_by_antigen`` uses the latest year across all methodologies instead,
    and is empty while the administrative data lags behind.
    """
    view = _filter_to_latest_year(view.for_counts()).default(antigen="DTPCV3")
    return percent_of_target(view.rows(FACT_COVERAGE))


# Priority diseases


def priority_comparison(view: Slice) -> DataFrame:
    """Compare tuberculosis and hepatitis B coverage per region and year."""
    antigens = {"bcg_coverage": "BCG", "hepb3_coverage": "HEPB3"}
    view = _exclude_null_countries(view).default(year=NOT_NULL)
    return measures.pivot_coverage_by_antigen(view, antigens, ["who_region", "year"])


def priority_case_trend(view: Slice) -> DataFrame:
    """Return reported cases per disease and year. Defaults to measles and polio."""
    view = view.default(disease=("MEASLES", "POLIO"), year=NOT_NULL)
    return evaluate(view, [TOTAL_CASES], ["disease_code", "year"]).orderBy(
        "disease_code", "year"
    )


def above_median_despite_coverage(view: Slice, min_coverage: float = 90) -> DataFrame:
    """Return high-coverage countries whose incidence is above that year's global median.

    The median ignores the region and country slicers. Defaults to measles.
    """
    view = view.default(antigen="MCV1", disease="MEASLES", year=NOT_NULL)
    incidence_df = view.set(region=None, country=None).rows(FACT_INCIDENCE)
    counts_df = value_counts(incidence_df, ["year"], "incidence_rate")
    medians_df = quantiles(counts_df, ["year"], {"global_median": 0.5}).drop("n_values")
    measures_df = evaluate(view, [AVG_COVERAGE, AVG_INCIDENCE], COUNTRY_YEAR).dropna()
    high_coverage_df = measures_df.filter(
        F.col("avg_coverage") >= min_coverage - TOLERANCE
    )
    above_median_df = lookup_join(
        high_coverage_df, medians_df, ["year"], "inner", spread_by=["country_code"]
    ).filter(F.col("avg_incidence") > F.col("global_median") + TOLERANCE)
    return move_columns_to_front(
        view.star.with_country(above_median_df), _NAMED_COUNTRY_YEAR
    )
