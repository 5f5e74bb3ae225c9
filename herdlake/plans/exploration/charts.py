"""Datasets for the exploratory analysis charts.

Coverage uses the WUENIC series unless stated otherwise. Charts grouped by year or region exclude
rows where that column is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.functions.numbers import pearson_correlation
from herdlake.functions.selection import NOT_NULL
from herdlake.functions.text import contains_text, format_percent
from herdlake.operators.joins import many_to_many_join, repeat_rows
from herdlake.operators.quantiles import box_stats, quantiles, value_counts
from herdlake.operators.ranking import top_k
from herdlake.operators.rows import union_by_name, union_with_label
from herdlake.operators.series import dense_running_count
from herdlake.plans.exploration.frames import Frames, latest_year
from herdlake.schemas import ADMIN, COUNTRY_YEAR, INTRODUCTION, ROW_NO, WUENIC
from herdlake.sources.workspace import materialize

# Maps each antigen in the trend chart to its methodology. The booster has no WUENIC series.
TREND_SERIES = {"DTPCV3": WUENIC, "MCV1": WUENIC, "BCG": WUENIC, "DIPHCV4": ADMIN}


def coverage_trend(
    frames: Frames, series: Mapping[str, str] = TREND_SERIES
) -> DataFrame:
    """Return mean coverage per year for each antigen and methodology pair in ``series``."""
    series_filter = reduce(
        or_,
        (
            (F.col("antigen") == antigen) & (F.col("coverage_category") == category)
            for antigen, category in series.items()
        ),
    )
    return (
        frames.coverage(category=None, year=NOT_NULL)
        .filter(series_filter)
        .groupBy("year", "antigen", "coverage_category")
        .agg(F.avg("coverage").alias("avg_coverage"))
    )


def coverage_incidence_trend(
    frames: Frames, antigen: str = "MCV1", disease: str = "MEASLES"
) -> DataFrame:
    """Return yearly mean coverage and incidence, each over the countries that report it."""
    return (
        union_by_name([frames.coverage(antigen), frames.incidence(disease)])
        .filter("year IS NOT NULL")
        .groupBy("year")
        .agg(
            F.avg("coverage").alias("avg_coverage"),
            F.avg("incidence_rate").alias("avg_incidence"),
        )
    )


def yearly_correlation(
    frames: Frames, antigen: str = "MCV1", disease: str = "MEASLES"
) -> DataFrame:
    """Correlate yearly mean coverage and incidence over the years that have both."""
    correlation = F.round(pearson_correlation("avg_coverage", "avg_incidence"), 3)
    complete_years_df = coverage_incidence_trend(frames, antigen, disease).dropna()
    return complete_years_df.agg(
        F.count("*").alias("n_years"), correlation.alias("correlation")
    )


def case_trend(frames: Frames, disease: str = "MEASLES") -> DataFrame:
    """Return the global total of reported cases per year for a disease."""
    cases_df = frames.cases(disease, year=NOT_NULL)
    return cases_df.groupBy("year").agg(F.sum("cases").alias("total_cases"))


def country_year_correlation(
    frames: Frames, antigen: str = "DTPCV3", disease: str = "PERTUSSIS"
) -> DataFrame:
    """Join coverage to incidence on country and year, and add the overall correlation."""
    coverage_df = frames.coverage(antigen).select(ROW_NO, *COUNTRY_YEAR, "coverage")
    incidence_df = frames.incidence(disease).select(
        ROW_NO, *COUNTRY_YEAR, "incidence_rate"
    )
    # Materialize both sides: each is a small subset of its sheet and is read several times.
    joined_df = many_to_many_join(
        materialize(coverage_df), materialize(incidence_df), COUNTRY_YEAR
    )
    correlation = joined_df.agg(
        F.round(pearson_correlation("coverage", "incidence_rate"), 3)
    ).scalar()
    return frames.with_region(joined_df).select(
        *COUNTRY_YEAR,
        "who_region",
        "coverage",
        "incidence_rate",
        correlation.alias("correlation"),
    )


def _dropoffs(frames: Frames, first: str, last: str) -> DataFrame:
    """Compute latest-year drop-off for every pair of first- and last-dose rows in a country.

    Duplicate values are aggregated before the join, and ``copies`` holds the number of row pairs
    each result represents. The aggregate is small and read many times, so it is materialized.
    """
    coverage_counts_df = materialize(
        frames.latest_coverage([first, last])
        .groupBy("antigen", "country_code", "coverage")
        .agg(F.count("*").alias("n"), F.min(ROW_NO).alias(ROW_NO))
    )

    def select_dose(antigen: str, alias: str) -> DataFrame:
        dose_df = coverage_counts_df.filter(F.col("antigen") == antigen)
        return dose_df.selectExpr(
            ROW_NO, "country_code", f"coverage AS {alias}", f"n AS n_{alias}"
        )

    return many_to_many_join(
        select_dose(first, "first"), select_dose(last, "last"), ["country_code"]
    ).selectExpr(
        ROW_NO, "country_code", "first - last AS dropoff", "n_first * n_last AS copies"
    )


def dropoff_by_region(
    frames: Frames, first: str = "DTPCV1", last: str = "DTPCV3"
) -> DataFrame:
    """Return box plot statistics of latest-year dose drop-off for each region."""
    dropoffs_df = frames.with_region(_dropoffs(frames, first, last)).filter(
        "who_region IS NOT NULL"
    )
    return box_stats(
        value_counts(dropoffs_df, ["who_region"], "dropoff", "copies"), ["who_region"]
    )


def _median_dropoff(dropoffs_df: DataFrame) -> DataFrame:
    median_df = quantiles(
        value_counts(dropoffs_df, [], "dropoff", "copies"), [], {"median": 0.5}
    )
    return median_df.selectExpr(
        "coalesce(max(n_values), 0) AS n_pairs",
        "bround(round(max(median), 9), 1) AS global_median",
    )


def dropoff_median(
    frames: Frames, first: str = "DTPCV1", last: str = "DTPCV3"
) -> DataFrame:
    """Return the global median of latest-year dose drop-off, rounded to one decimal place."""
    return _median_dropoff(_dropoffs(frames, first, last))


def worst_dropoff(
    frames: Frames, k: int = 5, first: str = "DTPCV1", last: str = "DTPCV3"
) -> DataFrame:
    """Return the ``k`` largest dose drop-offs in the latest year, with the global median."""
    dropoffs_df = _dropoffs(frames, first, last)
    median = (
        _median_dropoff(dropoffs_df)
        .select("global_median")
        .scalar()
        .alias("global_median")
    )
    order_by = [F.desc("dropoff"), "country_code"]
    top_df = (
        dropoffs_df.orderBy(*order_by)
        .limit(k)
        .withColumn("copies", F.least("copies", F.lit(k)))
    )
    return (
        frames.with_country(top_k(repeat_rows(top_df), order_by, k).drop(ROW_NO))
        .select(
            "place", "country_code", "country_name", "who_region", "dropoff", median
        )
        .orderBy("place")
    )


def region_ranking(
    frames: Frames, antigens: Sequence[str] = ("DTPCV3", "BCG", "HEPB3")
) -> DataFrame:
    """Return mean latest-year coverage per antigen and region, ascending within each antigen."""
    country_totals_df = (
        frames.latest_coverage(antigens)
        .groupBy("antigen", "country_code")
        .agg(F.sum("coverage").alias("total"), F.count("*").alias("n"))
    )
    return (
        frames.with_region(country_totals_df)
        .filter("who_region IS NOT NULL")
        .groupBy("antigen", "who_region")
        .agg(F.expr("sum(total) / sum(n) AS avg_coverage"))
        .orderBy("antigen", "avg_coverage")
    )


def lowest_coverage_countries(
    frames: Frames, antigen: str = "DTPCV3", k: int = 10
) -> DataFrame:
    """Return the ``k`` lowest coverage values in the latest year, with their countries."""
    coverage_df = frames.latest_coverage(antigen).filter("country_code IS NOT NULL")
    return (
        frames.with_country(top_k(coverage_df, ["coverage", ROW_NO], k).drop(ROW_NO))
        .select("place", "country_code", "country_name", "who_region", "coverage")
        .orderBy("place")
    )


def target_covered_extremes(frames: Frames, k: int = 8) -> DataFrame:
    """Return the top and bottom ``k`` antigens by percentage of the target population covered."""
    pct_covered_df = (
        frames.latest_coverage(NOT_NULL, ADMIN)
        .groupBy("antigen")
        .agg(F.sum("target_number").alias("target"), F.sum("doses").alias("doses"))
        .filter("target > 0")
        .selectExpr("antigen", "100 * coalesce(doses, 0) / target AS pct_covered")
    )
    rankings = {
        "top": top_k(pct_covered_df, [F.desc("pct_covered"), "antigen"], k),
        "bottom": top_k(pct_covered_df, ["pct_covered", "antigen"], k),
    }
    return union_with_label("side", rankings).select(
        "side", "place", "antigen", "pct_covered"
    )


def methodology_spread(frames: Frames, antigen: str = "DTPCV3") -> DataFrame:
    """Return box plot statistics of an antigen's coverage per methodology, across all years."""
    coverage_df = frames.coverage(antigen, category=NOT_NULL)
    return box_stats(
        value_counts(coverage_df, ["coverage_category"], "coverage"),
        ["coverage_category"],
    )


def adoption_curve(frames: Frames, text: str = "HPV") -> DataFrame:
    """Return cumulative "Yes" reports per region for vaccines whose name contains ``text``.

    This counts reports, not distinct countries: a country is counted every year it reports "Yes".
    """
    reports_df = frames.view(
        INTRODUCTION,
        description=lambda name: contains_text(name, text),
        introduced=True,
        year=NOT_NULL,
    )
    counts_df = reports_df.groupBy(COUNTRY_YEAR).agg(F.count("*").alias("n"))
    with_region_df = frames.with_country(counts_df).filter("who_region IS NOT NULL")
    cumulative_df = dense_running_count(
        with_region_df, "who_region", "year", weight="n"
    )
    return cumulative_df.withColumnsRenamed(
        {"new": "new_reports", "cumulative": "cumulative_reports"}
    )


def top_burden_countries(
    frames: Frames, disease: str = "MEASLES", antigen: str = "MCV1", k: int = 10
) -> DataFrame:
    """Return the ``k`` highest case counts in a disease's latest year, labelled with coverage.

    Each case count joins to every coverage row for its country and year. Only the top ``k`` counts
    and the first ``k`` coverage rows per country can qualify, so both are limited before the join.
    """
    year = latest_year(frames.cases(disease))
    cases_df = frames.cases(disease, year).filter("country_code IS NOT NULL")
    top_cases_df = cases_df.orderBy(F.desc("cases"), ROW_NO).limit(k)
    coverage_df = top_k(
        frames.coverage(antigen, year=year), [ROW_NO], k, per=["country_code"]
    )
    joined_df = top_cases_df.join(
        coverage_df.selectExpr("country_code", "coverage", "place AS coverage_no"),
        "country_code",
        "left",
    )
    return (
        frames.with_country(
            top_k(joined_df, [F.desc("cases"), ROW_NO, "coverage_no"], k).drop(ROW_NO)
        )
        .select("place", "country_code", "country_name", "year", "cases", "coverage")
        .withColumn("coverage_label", format_percent(F.col("coverage")))
        .orderBy("place")
    )
