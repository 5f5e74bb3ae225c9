"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re

import pytest

from herdlake.catalogue import QUERIES
from herdlake.operators import sizing
from herdlake.plans.star.model import StoredStar, open_star
from herdlake.schemas import DIM_COUNTRY, FACT_COVERAGE
from herdlake.sources.raw import stream_raw
from herdlake.sources.workspace import materialize
from herdlake.streaming.coverage import deduplicate_figures
from tests.compare import get_physical_plan

# Bytecode size limit for JIT compilation. Larger methods run interpreted, several times slower.
JIT_LIMIT = 8000


@pytest.fixture(scope="module")
def plan(spark, sample_dir):
    """Return a function that explains a named query with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return lambda name, mode="formatted": get_physical_plan(
        QUERIES[name](session, sample_dir), mode
    )


def scanned_tables(plan_text: str) -> list[str]:
    return sorted(re.findall(r"^Location: .*/(\w+)\.parquet", plan_text, re.MULTILINE))


def max_method_code_size(plan_text: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_text)))


def test_filter_on_cleaned_values_is_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*StringContains\(antigen,MCV1\)", plan("campaign_trend")
    )


@pytest.mark.parametrize(
    ("name", "test"),
    [
        ("target_size_vs_coverage", "IsNotNull(target_number)"),
        ("target_covered_by_antigen", "GreaterThan(target_number,0.0)"),
        ("methodology_gap", "StringContains(coverage_category,OFFICIAL)"),
    ],
)
def test_coverage_predicates_are_pushed_down(plan, name, test):
    assert re.search(f"PushedFilters: .*{re.escape(test)}", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "adoption_curve",
        "burden_combo",
        "coverage_measure_cube",
        "disease_measure_cube",
        "overview_kpis",
        "priority_comparison",
        "regions_vs_goal",
    ],
)
def test_country_dimension_is_joined_once_after_aggregation(
    measuring_spark, sample_dir, name
):
    result_df = QUERIES[name](measuring_spark, sample_dir)
    plan_text = get_physical_plan(result_df, "extended").split(
        "== Optimized Logical Plan =="
    )[1]
    (fact_side,) = re.findall(
        r"- Join \w+, \(country_code#\d+ = country_code#\d+\)\n(.*)", plan_text
    )
    assert "Aggregate [country_code" in fact_side


def test_sizing_materializes_raw_lookup_once_and_skips_stored_lookup(
    measuring_spark, sample_dir, monkeypatch
):
    raw_star = open_star(measuring_spark, sample_dir)
    stored_star = StoredStar(
        measuring_spark, {DIM_COUNTRY: materialize(raw_star.table(DIM_COUNTRY))}
    )
    fact_df = raw_star.rows(FACT_COVERAGE)
    materialized_dfs = []
    monkeypatch.setattr(
        sizing, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    for star, expected in ((stored_star, 0), (raw_star, 1)):
        for _ in range(3):
            star.with_region(fact_df)
        assert len(materialized_dfs) == expected


def test_streaming_deduplication_uses_no_python_udfs(spark, sample_dir):
    deduplicated_df = deduplicate_figures(stream_raw(spark, sample_dir, "raw_coverage"))
    plan_text = get_physical_plan(deduplicated_df, "simple")
    assert plan_text.count("StreamingDeduplicate") == 2 and not re.search(
        "Python|Arrow", plan_text
    )


def test_chart_query_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("case_trend")
    assert "EqualTo(disease,MEASLES)" in plan_text
    assert (
        "ReadSchema: struct<geo_group:string,year:string,disease:string,cases:double>"
        in plan_text
    )


def test_region_lookup_scans_only_introduction_and_schedule(plan):
    table_names = set(scanned_tables(plan("regional_coverage")))
    assert table_names == {"raw_coverage", "raw_introduction", "raw_schedule"}


def test_row_numbering_and_hot_key_detection_reuse_cleaned_rows(plan):
    assert scanned_tables(plan("build_fact_introduction")) == ["raw_introduction"]
    # One scan for the name lookup and one for each dose.
    assert scanned_tables(plan("dose_dropoff")) == ["raw_coverage"] * 3


def test_unused_surrogate_keys_are_pruned(spark, sample_dir):
    fact_df = QUERIES["build_fact_coverage"](spark, sample_dir)
    assert "Window" in get_physical_plan(fact_df)
    assert "Window" not in get_physical_plan(fact_df.drop("coverage_id"))


@pytest.mark.parametrize(
    "name",
    [
        "above_median_despite_coverage",
        "adoption_by_region",
        "coverage_measure_cube",
        "dropoff_by_country",
        "methodology_gap",
        "schedule_detail",
    ],
)
def test_plans_are_jit_compilable_and_do_not_force_broadcast(plan, name):
    assert not re.search("Python|Cartesian|Broadcast|percentile", plan(name))
    assert max_method_code_size(plan(name, "codegen")) < JIT_LIMIT
