"""Country-year summary across all five fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.functions.numbers import mean_where
from herdlake.functions.selection import FilterCondition
from herdlake.operators.rows import union_by_name
from herdlake.plans.star.model import Star
from herdlake.schemas import (
    COUNTRY_YEAR,
    FACT_CASES,
    FACT_COVERAGE,
    FACT_INCIDENCE,
    FACT_INTRODUCTION,
    FACT_SCHEDULE,
    WUENIC,
)


def country_years(
    star: Star, country: FilterCondition = None, year: FilterCondition = None
) -> DataFrame:
    """Return core coverage, measles burden and programme size per country-year in any fact table.

    Each fact table is aggregated before they are combined, so duplicate keys cause no fan-out.
    """

    def mean_coverage(antigen: str) -> Column:
        predicate = f"antigen_code = '{antigen}' AND coverage_category = '{WUENIC}'"
        return F.expr(
            f"avg(coverage) FILTER (WHERE {predicate}) AS {antigen.lower()}_coverage"
        )

    measles_cases = (
        "sum(CAST(cases AS DECIMAL(19))) FILTER (WHERE disease_code = 'MEASLES')"
    )
    introduced_vaccine = "IF(introduced = 'Yes', vaccine_description, NULL)"
    aggs_by_fact = {
        FACT_COVERAGE: [mean_coverage("DTPCV3"), mean_coverage("MCV1")],
        FACT_INCIDENCE: [
            mean_where("incidence_rate", "disease_code", "MEASLES").alias(
                "measles_incidence"
            )
        ],
        FACT_CASES: [F.expr(f"try_cast({measles_cases} AS BIGINT) AS measles_cases")],
        FACT_INTRODUCTION: [
            F.expr(f"count(DISTINCT {introduced_vaccine}) AS n_introduced")
        ],
        FACT_SCHEDULE: [F.expr("count(DISTINCT vaccine_code) AS n_scheduled")],
    }
    metrics_df = union_by_name(
        star.rows(fact, country_code=country, year=year)
        .groupBy(COUNTRY_YEAR)
        .agg(*aggs)
        for fact, aggs in aggs_by_fact.items()
    )
    metric_cols = metrics_df.columns[len(COUNTRY_YEAR) :]
    merged_df = metrics_df.groupBy(COUNTRY_YEAR).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
    enriched_df = star.with_country(
        merged_df.fillna(0, ["n_introduced", "n_scheduled"])
    )
    return enriched_df.select(*COUNTRY_YEAR, "country_name", "who_region", *metric_cols)
