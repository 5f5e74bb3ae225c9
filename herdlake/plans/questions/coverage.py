"""Vaccination coverage analyses.

A country can report the same antigen and year under several methodologies. These queries include
all such rows unless filtered by ``category``; ``category="WUENIC"`` gives the comparable series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.numbers import mean_where, round_half_up
from herdlake.functions.selection import NOT_NULL, GreaterThan, FilterCondition
from herdlake.functions.text import contains_text
from herdlake.operators.joins import many_to_many_join
from herdlake.operators.quantiles import QUARTILES
from herdlake.operators.sizing import is_costly_to_shuffle
from herdlake.plans.questions.regions import regional_mean
from herdlake.plans.star.model import Star
from herdlake.schemas import (
    ADMIN,
    COUNTRY_YEAR,
    FACT_COVERAGE,
    OFFICIAL,
    ROW_NO,
    WUENIC,
)
from herdlake.session import SKETCH_SETTINGS, fallback_settings
from herdlake.sources.workspace import materialize


def coverage_rows(
    star: Star,
    antigen: FilterCondition,
    category: FilterCondition,
    year: FilterCondition = None,
    **filters: FilterCondition,
) -> DataFrame:
    return star.rows(
        FACT_COVERAGE,
        antigen_code=antigen,
        coverage_category=category,
        **filters,
        year=year,
    )


def regional_coverage(
    star: Star, antigen: str = "DTPCV3", category: FilterCondition = None
) -> DataFrame:
    """Return mean coverage per region for the fact table's latest year, lowest first."""
    coverage_df = coverage_rows(
        star, antigen, category, star.latest_year(FACT_COVERAGE)
    )
    return (
        regional_mean(star, coverage_df, "coverage")
        .select(
            "who_region",
            round_half_up(F.col("mean"), 2).alias("avg_coverage"),
            "n_countries",
        )
        .orderBy("avg_coverage")
    )


def regional_coverage_in_year(
    star: Star,
    antigen: str = "DTPCV3",
    year: int = 2023,
    category: FilterCondition = None,
) -> DataFrame:
    """Return mean coverage per region for ``year``, highest first, as a post-load sanity check."""
    return (
        regional_mean(star, coverage_rows(star, antigen, category, year), "coverage")
        .select("who_region", round_half_up(F.col("mean"), 1).alias("avg_coverage"))
        .orderBy(F.desc("avg_coverage"))
    )


def priority_coverage_gaps(
    star: Star,
    antigens: Sequence[str] = ("BCG", "HEPB3"),
    category: FilterCondition = None,
) -> DataFrame:
    """Return mean latest-year coverage per region and antigen (default: TB and hepatitis B)."""
    coverage_df = coverage_rows(
        star, antigens, category, star.latest_year(FACT_COVERAGE)
    )
    return (
        regional_mean(star, coverage_df, "coverage", by=["antigen_code"])
        .select(
            "who_region",
            "antigen_code",
            round_half_up(F.col("mean"), 2).alias("avg_coverage"),
        )
        .orderBy("antigen_code", "avg_coverage")
    )


def _yearly_mean(df: DataFrame, alias: str) -> DataFrame:
    return (
        df.groupBy("year")
        .agg(round_half_up(F.avg("coverage"), 2).alias(alias))
        .orderBy("year")
    )


def booster_trend(
    star: Star, antigen: str = "DIPHCV4", category: FilterCondition = None
) -> DataFrame:
    """Return mean coverage of the first booster dose per year."""
    return _yearly_mean(coverage_rows(star, antigen, category), "avg_booster_coverage")


def campaign_trend(
    star: Star, antigen: str = "MCV1", category: FilterCondition = None
) -> DataFrame:
    """Return mean first-dose measles coverage per year, to assess a campaign's impact."""
    return _yearly_mean(coverage_rows(star, antigen, category), "avg_measles_coverage")


def goal_progress(
    star: Star, text: str = "MCV1", category: FilterCondition = None
) -> DataFrame:
    """Return mean coverage per year across antigen codes containing ``text`` (case-insensitive)."""
    coverage_df = coverage_rows(
        star, lambda antigen: contains_text(antigen, text), category
    )
    return _yearly_mean(coverage_df, "avg_measles_coverage")


def dose_dropoff(
    star: Star,
    first: str = "DTPCV1",
    last: str = "DTPCV3",
    category: FilterCondition = None,
) -> DataFrame:
    """Return the percentage-point drop between two doses for each row pair in a country-year."""

    def get_dose_coverage(antigen: str, alias: str) -> DataFrame:
        coverage_df = coverage_rows(star, antigen, category)
        return coverage_df.select(ROW_NO, *COUNTRY_YEAR, F.col("coverage").alias(alias))

    return (
        many_to_many_join(
            get_dose_coverage(last, "dose3_coverage"),
            get_dose_coverage(first, "dose1_coverage"),
            COUNTRY_YEAR,
        )
        .withColumn(
            "drop_off_pp", round_half_up(F.expr("dose1_coverage - dose3_coverage"), 2)
        )
        .orderBy(F.desc("drop_off_pp"), ROW_NO)
        .select(*COUNTRY_YEAR, "dose1_coverage", "dose3_coverage", "drop_off_pp")
    )


def target_size_vs_coverage(
    star: Star, antigen: str = "DTPCV3", category: FilterCondition = None
) -> DataFrame:
    """Return coverage with the target population, a proxy for country size."""
    return (
        coverage_rows(star, antigen, category, target_number=NOT_NULL)
        .orderBy(F.desc("target_number"), ROW_NO)
        .select(*COUNTRY_YEAR, "target_number", "coverage")
    )


def target_covered_by_antigen(
    star: Star, category: FilterCondition = None
) -> DataFrame:
    """Return worldwide doses as a percentage of the target per antigen for the latest year."""
    latest_year = star.latest_year(FACT_COVERAGE)
    coverage_df = coverage_rows(
        star, None, category, latest_year, target_number=GreaterThan(0)
    )
    return percent_of_target(coverage_df).orderBy(
        F.desc_nulls_last("pct_target_covered")
    )


def percent_of_target(df: DataFrame) -> DataFrame:
    """Compute ``pct_target_covered`` per antigen over rows with a target. It may exceed 100."""
    # Counts can use the full 64-bit range, so sum them as decimals to avoid overflow.
    total_doses, total_target = (
        f"sum(CAST({name} AS DECIMAL(19)))" for name in ("doses", "target_number")
    )
    return (
        df.filter("target_number > 0")
        .groupBy("antigen_code")
        .agg(
            F.expr(
                f"round(double(100 * {total_doses}) / double({total_target}), 2) AS pct_target_covered"
            )
        )
    )


def methodology_gap(
    star: Star, categories: Sequence[str] = (ADMIN, OFFICIAL), baseline: str = WUENIC
) -> DataFrame:
    """Return each methodology's percentage-point gap from the reconciled estimate, per antigen.

    Rows are averaged per country and year first, so that repeated reports count once.
    """
    key_cols = [*COUNTRY_YEAR, "antigen_code"]

    def mean_coverage(category: str) -> Column:
        return mean_where("coverage", "coverage_category", category)

    return (
        star.rows(FACT_COVERAGE, coverage_category=[*categories, baseline])
        .groupBy(key_cols)
        .agg(
            *(
                (mean_coverage(category) - mean_coverage(baseline)).alias(category)
                for category in categories
            )
        )
        .dropna(subset=key_cols)
        .unpivot("antigen_code", list(categories), "coverage_category", "gap")
        .filter("gap IS NOT NULL")
        .groupBy("antigen_code", "coverage_category")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("gap").alias("mean_gap"),
            F.avg(F.abs("gap")).alias("mean_abs_gap"),
        )
    )


def approx_coverage_quartiles(star: Star, rank_error: float = 0.002) -> DataFrame:
    """Estimate coverage quartiles per antigen and methodology with fixed-size, mergeable sketches.

    By default a task falls back to sort-based aggregation after 128 sketches. For a large fact
    table, the summary is therefore materialized eagerly while that threshold is raised.
    """
    quartiles = F.percentile_approx(
        "coverage", list(QUARTILES.values()), round(1 / rank_error)
    )
    coverage_df = star.rows(FACT_COVERAGE)
    summary_df = coverage_df.groupBy("antigen_code", "coverage_category").agg(
        F.count("*").alias("n_values"),
        F.min("coverage").alias("min_value"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("coverage").alias("max_value"),
    )
    if not is_costly_to_shuffle(coverage_df):
        return summary_df
    with fallback_settings(star.spark, SKETCH_SETTINGS):
        return materialize(summary_df)
