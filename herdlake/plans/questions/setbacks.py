"""Analyses of disease resurgences and coverage declines.

Both first aggregate to one value per series and year, so hot country keys cannot skew the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlake.functions.numbers import TOLERANCE, decimal_sum
from herdlake.plans.star.model import Star
from herdlake.schemas import FACT_CASES, FACT_COVERAGE, WUENIC


def case_resurgences(
    star: Star, lookback_years: int = 5, min_observations: int = 3
) -> DataFrame:
    """Find runs of consecutive years in which cases exceeded the lookback window's maximum.

    A year is evaluated only if its window contains at least ``min_observations`` yearly totals.
    """
    series_keys = ["country_code", "disease_code"]
    series_window = Window.partitionBy(series_keys).orderBy(
        F.col("year").cast("bigint")
    )
    lookback_window = series_window.rangeBetween(-lookback_years, -1)
    return (
        star.rows(FACT_CASES)
        .groupBy(*series_keys, "year")
        .agg(decimal_sum("cases").alias("cases"))
        .dropna()
        .withColumns(
            {
                "known": F.count("*").over(lookback_window),
                "high": F.max("cases").over(lookback_window),
                "usual": F.avg(F.col("cases").cast("double")).over(lookback_window),
            }
        )
        .filter((F.col("known") >= min_observations) & (F.col("cases") > F.col("high")))
        .withColumn(
            "episode", F.col("year").cast("bigint") - F.row_number().over(series_window)
        )
        .groupBy(*series_keys, "episode")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("usual", "year").alias("baseline_cases"),
            F.max("cases").cast("double").alias("peak_cases"),
            F.sum("cases").cast("double").alias("episode_cases"),
        )
        .drop("episode")
    )


def coverage_dip_recovery(
    star: Star, baseline_year: int = 2019, disrupted_years: int = 2
) -> DataFrame:
    """Return the lowest coverage in the disrupted years and its recovery, per country and antigen.

    ``status`` is ``no_dip``, ``recovered``, ``not_recovered``, or ``unknown`` if there is no data
    after the dip.
    """
    series_keys = ["country_code", "antigen_code"]
    year, coverage = F.col("year"), F.col("coverage")

    def min_where(condition: Column, column: Column) -> Column:
        return F.min(F.when(condition, column)).over(Window.partitionBy(series_keys))

    is_disrupted = year.between(baseline_year + 1, baseline_year + disrupted_years)
    has_dipped = F.col("low_coverage") < F.col("baseline") - TOLERANCE
    has_recovered = (
        has_dipped
        & (year > F.col("low_year"))
        & (coverage >= F.col("baseline") - TOLERANCE)
    )
    status = (
        F.when(~has_dipped, "no_dip")
        .when(F.bool_or(has_recovered), "recovered")
        .when(F.max(year) == F.col("low_year"), "unknown")
        .otherwise("not_recovered")
    )
    return (
        star.rows(
            FACT_COVERAGE,
            coverage_category=WUENIC,
            year=lambda col: col >= baseline_year,
        )
        .groupBy(*series_keys, "year")
        .agg(F.avg("coverage").alias("coverage"))
        .withColumn("baseline", min_where(year == baseline_year, coverage))
        .withColumn("low_coverage", min_where(is_disrupted, coverage))
        .withColumn(
            "low_year",
            min_where(
                is_disrupted & (coverage <= F.col("low_coverage") + TOLERANCE), year
            ),
        )
        .dropna()
        .groupBy(*series_keys, "baseline", "low_year", "low_coverage")
        .agg(
            status.alias("status"),
            F.min(F.when(has_recovered, year)).alias("recovery_year"),
            F.max(year).alias("latest_year"),
            F.max_by(coverage, year).alias("latest_coverage"),
        )
    )
