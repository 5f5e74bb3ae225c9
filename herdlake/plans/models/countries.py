"""Country-level models: coverage effect estimation, clustering and trend projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.functions.numbers import TOLERANCE, clamp, stable_mean
from herdlake.functions.selection import NOT_NULL
from herdlake.operators.clustering import k_means
from herdlake.operators.regression import panel_slopes
from herdlake.plans.exploration.frames import Frames
from herdlake.plans.exploration.panel import indicator_panel
from herdlake.plans.questions.coverage import coverage_rows
from herdlake.plans.star.model import Star
from herdlake.schemas import COUNTRY_YEAR, FACT_COVERAGE, WUENIC
from herdlake.session import report_frame
from herdlake.sources.workspace import materialize, scratch_folder, stage

PROFILE_ANTIGENS = ("DTPCV1", "DTPCV3", "MCV1", "HEPB3")


def coverage_effect_within_countries(
    frames: Frames, antigen: str = "MCV1", disease: str = "MEASLES"
) -> DataFrame:
    """Estimate the pooled and within-country change in incidence per percentage point of coverage.

    The pooled slope is confounded by persistent country differences and common time trends.
    The within slope controls for both using country and year fixed effects.
    """
    panel_df = indicator_panel(frames, [antigen], [disease])
    spark = panel_df.sparkSession
    with scratch_folder(spark, "panel") as staging_dir:
        staged_df = stage(panel_df, staging_dir, "panel")
        slopes = panel_slopes(
            staged_df, *COUNTRY_YEAR, x=antigen.lower(), y=disease.lower()
        )
    counts_ddl = "n_rows bigint, n_countries bigint, n_years bigint"
    return report_frame(
        spark, [slopes], f"{counts_ddl}, pooled_slope double, within_slope double"
    )


def segment_countries(
    star: Star, antigens: Sequence[str] = PROFILE_ANTIGENS, n_segments: int = 4
) -> DataFrame:
    """Cluster countries by latest-year coverage profile. Segment 1 has the lowest coverage."""
    max_year = star.latest_year(FACT_COVERAGE, coverage_category=WUENIC)
    feature_exprs = {
        code.lower(): stable_mean(
            F.when(F.col("antigen_code") == code, F.col("coverage"))
        )
        for code in antigens
    }
    features_df = (
        coverage_rows(star, antigens, WUENIC, max_year)
        .groupBy("country_code")
        .agg(*(expr.alias(name) for name, expr in feature_exprs.items()))
        .dropna()
    )
    return k_means(materialize(features_df), list(feature_exprs), n_segments)


def project_goal(
    star: Star,
    antigen: str = "MCV1",
    goal: float = 95,
    goal_year: int = 2030,
    lookback_years: int = 10,
) -> DataFrame:
    """Extrapolate each country's linear coverage trend to ``goal_year``.

    The trend is fitted on the last ``lookback_years`` years and needs data for at least two of them.
    """
    filters = {
        "antigen_code": antigen,
        "coverage_category": WUENIC,
        "country_code": NOT_NULL,
    }
    cutoff_year = (
        star.latest_year(FACT_COVERAGE, **filters).cast("bigint") - lookback_years
    )
    projected_col = f"projected_{goal_year}"
    return (
        star.rows(FACT_COVERAGE, **filters, year=lambda year: year > cutoff_year)
        .groupBy(COUNTRY_YEAR)
        .agg(F.avg("coverage").alias("coverage"))
        .withColumn("time", F.col("year").cast("double") - goal_year)
        .groupBy("country_code")
        .agg(
            F.count("*").alias("n_years"),
            F.round(F.regr_slope("coverage", "time"), 6).alias("slope"),
            clamp(F.regr_intercept("coverage", "time"), 0.0, 100.0).alias(
                projected_col
            ),
        )
        .filter("n_years >= 2")
        .withColumn("on_track", F.col(projected_col) >= goal - TOLERANCE)
    )
