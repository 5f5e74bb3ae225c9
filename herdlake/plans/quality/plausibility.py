"""Completeness and consistency checks. Problems are reported but not corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.functions.numbers import TOLERANCE, clamp, decimal_sum
from herdlake.operators.joins import lookup_join
from herdlake.operators.rows import union_with_label
from herdlake.operators.series import dense_running_count, partial_cube
from herdlake.operators.sizing import with_known_size
from herdlake.plans.star.cleaning import clean_values, rollup_rows
from herdlake.plans.star.model import SheetStar, Star
from herdlake.schemas import (
    COUNTRY_YEAR,
    DIM_COUNTRY,
    FACT_COVERAGE,
    ITEM_COLUMNS,
    MEASURE_FACTS,
    NUMBER_COLUMNS,
    ROW_NO,
    Table,
)

# The geo_group values that identify regional and global rollups.
REGIONAL, GLOBAL = "WHO_REGIONS", "GLOBAL"
# Coverage is reported in whole percentages, so allow this much rounding error.
ROUNDING_TOLERANCE_POINTS = 0.5
_DETAIL_COLUMNS = ("coverage_category", "denominator")
_COUNT_COLUMNS = ("target_number", "doses", "cases")


def reconcile_rollups(star: SheetStar) -> DataFrame:
    """Compare each supplied regional or global rollup with the aggregate of its country rows.

    Counts are summed and rates are averaged. A rollup is ``incomplete`` if no country row matches
    it, or if the country counts sum to less than the supplied value.
    """
    comparison_df = union_with_label(
        "sheet", {fact.sheet.kind: _compare(star, fact) for fact in MEASURE_FACTS}
    )
    is_undercount = F.col("measure").isin(*_COUNT_COLUMNS) & (
        F.col("computed") < F.col("supplied")
    )
    return comparison_df.select(
        *(
            "sheet",
            ROW_NO,
            "measure",
            "geo_group",
            "code",
            "year",
            "item_code",
            *_DETAIL_COLUMNS,
        ),
        "supplied",
        F.expr("coalesce(n_countries, 0) AS n_countries"),
        "computed",
        F.expr("try_divide(computed, supplied) AS ratio"),
        (F.isnull("n_countries") | is_undercount).alias("incomplete"),
    )


def _compare(star: SheetStar, fact: Table) -> DataFrame:
    sheet = fact.sheet
    detail_cols = [name for name in _DETAIL_COLUMNS if name in fact.columns]
    measure_cols = [name for name in NUMBER_COLUMNS if name in fact.columns]
    key_cols = ["year", "item_code", *detail_cols]

    rollups_df = rollup_rows(star.sheets[sheet], sheet)
    supplied_df = (
        clean_values(
            rollups_df,
            ["geo_group", "code", sheet.item, *detail_cols],
            [ROW_NO, "year", *measure_cols],
        )
        .filter(F.col("geo_group").isin(REGIONAL, GLOBAL))
        .withColumnRenamed(sheet.item, "item_code")
        .unpivot(
            [ROW_NO, "geo_group", "code", *key_cols],
            measure_cols,
            "measure",
            "supplied",
        )
        .filter("supplied IS NOT NULL")
        # Cleaned text is never empty, so the empty string is a safe sentinel for global rollups.
        .withColumn("area", F.expr(f"IF(geo_group = '{GLOBAL}', '', code)"))
    )

    agg_exprs = [
        F.struct(
            F.lit(name).alias("measure"),
            (
                decimal_sum(name).cast("double")
                if name in _COUNT_COLUMNS
                else F.sum(name)
            ).alias("total"),
            F.count(name).alias("n"),
        )
        for name in measure_cols
    ]
    country_totals_df = (
        star.rows(fact)
        .withColumnRenamed(ITEM_COLUMNS[fact], "item_code")
        .groupBy("country_code", *key_cols)
        .agg(F.array(*agg_exprs).alias("totals"))
        .dropna()
    )
    with_region_df = star.with_region(country_totals_df).select(
        "who_region", *key_cols, F.inline("totals")
    )
    divisor = F.when(F.col("measure").isin(*_COUNT_COLUMNS), 1).otherwise(F.sum("n"))
    computed_df = partial_cube(
        with_region_df.filter("n > 0"),
        [*key_cols, "measure"],
        {"who_region": "is_world"},
        F.count("*").alias("n_countries"),
        (F.sum("total") / divisor).alias("computed"),
    ).withColumn("area", F.expr("IF(is_world, '', who_region)"))
    return lookup_join(
        supplied_df, with_known_size(computed_df), [*key_cols, "measure", "area"]
    )


def reporting_completeness(star: Star) -> DataFrame:
    """Return the share of all countries reporting each antigen or disease, per year of its table.

    Each antigen has one series per methodology, plus an overall series with a null category.
    """

    def count_countries(fact: Table) -> DataFrame:
        key_cols = [*COUNTRY_YEAR, ITEM_COLUMNS[fact]]
        category_cols = ["coverage_category"] if fact == FACT_COVERAGE else []
        categories = F.array_distinct(
            F.array(F.lit(None).cast("string"), *category_cols)
        )
        return (
            star.occurrences(fact, [*key_cols, *category_cols])
            .dropna(subset=key_cols)
            .withColumnRenamed(ITEM_COLUMNS[fact], "item_code")
            .withColumn("coverage_category", F.explode(categories))
            .groupBy("item_code", "coverage_category", "year")
            .agg(F.count_distinct("country_code").alias("n"))
            .withColumn("series", F.struct("item_code", "coverage_category"))
        )

    counts_df = union_with_label(
        "table_name", {fact.name: count_countries(fact) for fact in MEASURE_FACTS}
    )
    return (
        dense_running_count(
            counts_df, "series", "year", scope=["table_name"], weight="n"
        )
        .selectExpr("table_name", "series.*", "year", "new AS n_reporting")
        .withColumn(
            "n_countries", star.table(DIM_COUNTRY).agg(F.count("country_code")).scalar()
        )
        .withColumn("share_reporting", F.expr("n_reporting / n_countries"))
    )


def coverage_counts(star: Star) -> DataFrame:
    """Return coverage rows inconsistent with their doses and target, labelled by ``problem``."""
    abs_diff = F.abs(F.col("coverage") - clamp(F.col("implied_coverage"), 0.0, 100.0))
    problem = (
        F.when(F.expr("target_number <= 0 OR doses < 0"), "bad_counts")
        .when(abs_diff > ROUNDING_TOLERANCE_POINTS + TOLERANCE, "mismatch")
        .when(F.expr("doses > target_number"), "over_target")
    )
    implied_coverage = F.expr(
        "IF(target_number > 0, 100D * doses / target_number, NULL)"
    )
    return (
        star.table(FACT_COVERAGE)
        .drop("coverage_category_description")
        .filter("target_number IS NOT NULL AND doses IS NOT NULL")
        .withColumn("implied_coverage", implied_coverage)
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
    )
