"""Tests for the jobs' shuffle and storage footprint. All test data is synthetic."""

from __future__ import annotations

import csv
import gzip
import math
from itertools import product

import pyarrow.parquet as pq
import pytest
from herdlake.jobs import layout, publish, upsert
from herdlake.operators import numbering, screening, sizing
from herdlake.operators.rows import drop_copies, drop_copies_large
from herdlake.plans.questions import coverage as coverage_questions
from herdlake.plans.star import queries
from herdlake.plans.star.model import StoredStar
from herdlake.schemas import FACT_COVERAGE, FACT_INTRODUCTION
from herdlake.session import report_frame
from herdlake.sources import workspace
from tests.builders import coverage
from tests.compare import values


def max_shuffle_rows_written(df):
    """Execute the query and return the number of rows written by its largest shuffle."""

    def iter_shuffle_sizes(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_sizes(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_sizes(node.plan())
        elif node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for n in range(node.children().size()):
            yield from iter_shuffle_sizes(node.children().apply(n))

    df.collect()
    return max(iter_shuffle_sizes(df._jdf.queryExecution().executedPlan()), default=0)


def count_sort_fallback_tasks(df):
    """Execute the query and count tasks that fell back from hash to sort-based aggregation."""

    def iter_fallback_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_fallback_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_fallback_counts(node.plan())
        elif node.metrics().contains("numTasksFallBacked"):
            yield node.metrics().apply("numTasksFallBacked").value()
        for n in range(node.children().size()):
            yield from iter_fallback_counts(node.children().apply(n))

    df.collect()
    return sum(iter_fallback_counts(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize("slot_bits", [1, screening.SLOT_BITS])
def test_match_screening_has_no_false_negatives_on_hash_collisions(
    spark, monkeypatch, slot_bits
):
    monkeypatch.setattr(screening, "SLOT_BITS", slot_bits)
    lookup_df = spark.range(0, 300, 10).selectExpr("int(id) AS id")
    unmatched, candidates = screening.split_match_candidates(
        spark.range(300), lookup_df, ["id"]
    )
    unmatched = values(unmatched, "id")
    candidates = values(candidates, "id")
    assert sorted(unmatched + candidates) == list(range(300))
    assert unmatched and set(candidates) >= set(range(0, 300, 10))


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_facts_and_datasets_use_zstd_unless_codec_is_configured(
    spark, tmp_path, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = session.range(0, 5, 1, 1).selectExpr(
        "id intro_id", "'A' country_code", "2023 AS year"
    )
    layout.write_sorted_fact(df, FACT_INTRODUCTION, str(tmp_path / "fact"))
    publish.write_datasets(session, {"answer": lambda: df}, str(tmp_path))
    columns = [
        pq.read_metadata(f).row_group(0).column(0) for f in tmp_path.glob("*/*.parquet")
    ]
    assert [column.compression for column in columns] == [used, used]


def test_duplicate_screening_detects_hot_keys_and_single_duplicates(spark):
    df = spark.range(30_000).selectExpr("IF(id < 1002, id % 1000, -1) AS value")
    unique_df, candidates_df = screening.split_duplicate_candidates(df, ["value"])
    assert sorted(values(unique_df, "value")) == list(range(2, 1000))
    assert dict(values(candidates_df.groupBy("value").count())) == {
        -1: 28_998,
        0: 2,
        1: 2,
    }


def test_deduplication_compares_values_on_hash_collision(spark):
    # Hashing skips nulls, so (null, 1) and (1, null) collide.
    pairs = [
        *product([None, 1.0, 0.0, -0.0, math.nan], repeat=2),
        (7.0, -0.0),
        (None, None),
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = report_frame(spark, rows + rows[:2], "row_no bigint, a double, b double")
    deduplicated = sorted(map(str, values(drop_copies_large(df))))
    assert len(deduplicated) == 17 and deduplicated == sorted(
        map(str, values(drop_copies(df)))
    )


@pytest.mark.parametrize(
    ("max_bitmaps", "repeated"), [(1000, []), (1, []), (1000, [64, 64])]
)
def test_stored_rows_are_numbered_without_gaps(
    spark, monkeypatch, max_bitmaps, repeated
):
    monkeypatch.setattr(numbering, "MAX_BITMAPS", max_bitmaps)
    boundaries = {
        sign * 2**bits + offset
        for sign in (-1, 1)
        for bits in range(63)
        for offset in (-1, 0, 1)
    }
    positions = sorted(
        [-(2**63), *boundaries.union(range(900, 2100)), *repeated, 2**63 - 1]
    )
    df = report_frame(spark, zip(reversed(positions)), "row_no bigint").repartition(3)
    numbered_df = numbering.number_stored_rows(df, "id")
    assert sorted(values(numbered_df)) == list(enumerate(positions, start=1))


def test_range_partition_count_scales_with_fact_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 25_000)
    df = spark.range(300_000).selectExpr(
        "id AS intro_id", "'A' AS country_code", "2023 AS year"
    )
    layout.write_sorted_fact(df, FACT_INTRODUCTION, str(tmp_path / "fact"))
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*/*.parquet")
    ]
    assert (
        len(row_counts) == 12
        and sum(row_counts) == 300_000
        and max(row_counts) < 50_000
    )


def test_large_fact_quartiles_avoid_sort_fallback_with_default_threshold(
    spark, monkeypatch
):
    session = spark.newSession()
    threshold_key = "objectHashAggregate.sortBased.fallbackThreshold"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.unset(f"spark.sql.{threshold_key}")
    fallback_counts = []
    original_stage = workspace.stage

    def record_fallbacks(df, *args):
        fallback_counts.append(count_sort_fallback_tasks(df))
        return original_stage(df, *args)

    monkeypatch.setattr(workspace, "stage", record_fallbacks)
    fact_df = session.range(0, 900, 1, 1).selectExpr(
        "id AS row_no",
        "string(id % 300) AS antigen_code",
        "'ADMIN' AS coverage_category",
        "double(id DIV 300) AS coverage",
    )
    star = StoredStar(session, {FACT_COVERAGE: fact_df})
    quartiles_df = coverage_questions.approx_coverage_quartiles(star)
    assert sum(fallback_counts) + count_sort_fallback_tasks(quartiles_df) == 0
    expected = [(str(n), "ADMIN", 3, 0.0, 0.0, 1.0, 2.0, 2.0) for n in range(300)]
    assert sorted(values(quartiles_df)) == sorted(expected)
    assert session.conf.get(f"spark.sql.{threshold_key}", None) is None
