"""Tests for cleaning rules and data quality checks against hand-computed results."""

from __future__ import annotations

from herdlake.functions.selection import NOT_NULL, filter_rows
from herdlake.plans.quality import checks
from herdlake.plans.star import queries
from herdlake.plans.star.model import open_star
from herdlake.schemas import FACT_COVERAGE
from tests.builders import FOOTER, cases, coverage, incidence, introduction, schedule
from tests.compare import assert_same_rows, values


def test_country_rows_require_exact_geo_group_and_rollups_keep_raw_values(
    spark, tables
):
    groups = ["COUNTRIES", "GLOBAL", None, " COUNTRIES", FOOTER]
    data_dir = tables(
        coverage=[coverage(" A ", value=130, geo_group=group) for group in groups]
    )
    cleaned_df = queries.clean_coverage_sheet(spark, data_dir)
    assert values(cleaned_df, "row_no", "code", "coverage") == [(1, "A", 100)]
    rollups_df = queries.build_rollups(spark, data_dir).orderBy("row_no")
    assert values(rollups_df, "row_no", "code", "coverage") == [
        (n, " A ", 130) for n in (2, 3, 4)
    ]


def test_deduplicates_after_filling_names_and_clamping_coverage(spark, tables):
    rows = [
        coverage(value=101, name=None),
        coverage(value=None, name="Borrowed"),
        coverage(value=105, name=" Borrowed", year="2023.0"),
        coverage(value=100, name="Other"),
    ]
    data_dir = tables(coverage=rows)
    cleaned_df = queries.clean_coverage_sheet(spark, data_dir).orderBy("row_no")
    assert values(cleaned_df, "row_no", "name") == [(1, "Borrowed"), (4, "Other")]
    assert sorted(
        values(queries.build_fact_coverage(spark, data_dir), "coverage_id")
    ) == [1, 2]


def test_blank_target_pop_and_age_get_placeholder_but_comment_stays_null(spark, tables):
    fact_df = queries.build_fact_schedule(
        spark, tables(schedule=[schedule(targetpop=" nan")])
    )
    actual = values(fact_df, "target_pop", "age_administered", "source_comment")
    assert actual == [("NOT_SPECIFIED", "NOT_SPECIFIED", None)]


def test_dim_country_takes_name_and_region_from_first_rows(spark, tables):
    data_dir = tables(
        coverage=[coverage("A", name=None), coverage("B", value=None, name="Unused")],
        incidence=[incidence("A", name="Too late"), incidence("B", name="Bee")],
        cases=[cases("C", name=None), cases("C", value=None, name="Sea")],
        introduction=[
            introduction("A", region=None),
            introduction("A"),
            introduction("B"),
        ],
        schedule=[schedule(code, region="EURO") for code in "ABCD"],
    )
    assert sorted(values(queries.build_dim_country(spark, data_dir))) == [
        ("A", None, None),
        ("B", "Bee", "AFRO"),
        ("C", "Sea", "EURO"),
    ]
    orphans_df = checks.foreign_keys(open_star(spark, data_dir)).filter(
        "n_orphan_rows > 0"
    )
    assert values(orphans_df) == [
        ("fact_vaccine_schedule", "country_code", "dim_country", 1, 1)
    ]


def test_pushed_down_filters_match_post_scan_filters(spark, odd_dir):
    star = open_star(spark, odd_dir)
    filters = {
        "antigen_code": ["MCV1", "nan", "Ж/1=%"],
        "country_code": NOT_NULL,
        "year": (2021, 2022),
        "coverage": lambda coverage: coverage >= 100,
        "doses": lambda doses: doses <= 2,
    }
    actual = star.rows(FACT_COVERAGE, **filters).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, filter_rows(star.rows(FACT_COVERAGE), filters))


def test_filter_on_count_column_uses_rounded_value(spark, tables):
    star = open_star(spark, tables(coverage=[coverage(doses=2.5), coverage(doses=3.5)]))
    assert values(star.rows(FACT_COVERAGE, doses=3), "row_no") == [1]
    assert values(star.occurrences(FACT_COVERAGE, ["year"], doses=3), "row_no") == [1]
