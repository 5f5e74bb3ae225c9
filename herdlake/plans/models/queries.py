"""Entry points that fit the models to a directory of raw sheets with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.plans.exploration.frames import open_frames
from herdlake.plans.models import countries
from herdlake.plans.star.model import open_star


def coverage_effect_within_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-country effect of measles coverage on incidence."""
    return countries.coverage_effect_within_countries(open_frames(spark, data_dir))


def segment_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four coverage segments for resource allocation."""
    return countries.segment_countries(open_star(spark, data_dir))


def project_measles_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project which countries will reach 95% measles coverage by 2030 based on recent trends."""
    return countries.project_goal(open_star(spark, data_dir))
