"""Incremental updates to individual coverage records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.operators.rows import first_per_key
from herdlake.plans.star.cleaning import clean_to_star_columns, is_country
from herdlake.schemas import COVERAGE, COVERAGE_GRAIN, FACT_COVERAGE

# Releases of the same record are ordered by these columns, regardless of arrival order.
RELEASE_ORDER = ["released_at", "update_id"]
HAS_COMPLETE_KEY = " AND ".join(f"{name} IS NOT NULL" for name in COVERAGE_GRAIN)


def clean_updates(updates_df: DataFrame) -> DataFrame:
    """Clean the feed's country rows into fact columns. A null coverage marks a deletion."""
    country_updates_df = updates_df.filter(is_country(COVERAGE))
    return clean_to_star_columns(
        country_updates_df, FACT_COVERAGE.attributes, keep=RELEASE_ORDER
    )


def latest_releases(releases_df: DataFrame) -> DataFrame:
    """Return the latest release for each coverage key."""
    return first_per_key(
        releases_df, COVERAGE_GRAIN, [F.desc(name) for name in RELEASE_ORDER]
    )
