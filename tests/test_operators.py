"""Tests comparing generic operators to brute force on synthetic data with hot keys and nulls."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdlake.operators import joins
from herdlake.operators.numbering import number_rows
from herdlake.operators.rows import earliest_values, fill_nulls_by_key, position_salt
from herdlake.operators.sizing import fits_broadcast, with_known_size
from herdlake.session import report_frame
from tests.compare import values


def generate_keyed_rows(n, seed):
    rng = random.Random(seed)
    keys = ["hot", "hot", "hot", "a", "b", None]
    periods = [1, 2, 3, 7, 8, 20, None]
    return [
        (999 * i, rng.choice(keys), rng.choice(periods), rng.randrange(3))
        for i in range(n)
    ]


@pytest.fixture
def unmerged_spark(large_spark):
    """Return a session that does not coalesce shuffle partitions, so skew can be measured."""
    session = large_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def max_partition_fraction(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_number_rows_assigns_consecutive_ids_across_bigint_range(spark):
    boundaries = {
        sign * 2**bits + step
        for sign in (-1, 1)
        for bits in range(63)
        for step in (-1, 0, 1)
    }
    positions = [-(2**63), *sorted(boundaries), 2**63 - 1]
    df = report_frame(
        spark, [(n,) for n in reversed(positions)], "row_no bigint"
    ).repartition(3)
    assert sorted(values(number_rows(df, "id"))) == list(enumerate(positions, start=1))


def test_fill_nulls_uses_earliest_value_across_salt_buckets(large_spark):
    rows = [
        (1, "a", None),
        (9000, "a", "B"),
        (99000, "a", "A"),
        (4, None, None),
        (5, None, "N"),
    ]
    df = report_frame(
        large_spark, [*rows, (6, "b", None)], "row_no bigint, k string, v string"
    )
    earliest_df = earliest_values(df.select("*", position_salt()), "k", "v")
    filled_df = fill_nulls_by_key(df, earliest_df, "k", "v")
    assert values(filled_df.orderBy("row_no"), "v") == ["B", "N", "N", None, "B", "A"]


def test_with_known_size_makes_small_aggregate_of_large_input_broadcastable(spark):
    counts_df = spark.range(5_000_000).groupBy(F.expr("id % 3 AS key")).count()
    assert not fits_broadcast(counts_df)
    assert fits_broadcast(with_known_size(counts_df))


def test_lookup_join_distributes_hot_key_across_partitions(unmerged_spark):
    df = unmerged_spark.range(20_000).selectExpr(
        "id AS row_no", "IF(id < 19000, 0, id) AS key"
    )
    lookup_df = unmerged_spark.range(100).selectExpr("id AS key", "'found' AS label")
    joined_df = joins.lookup_join(df, lookup_df, ["key"])
    assert dict(values(joined_df.groupBy("label").count())) == {
        "found": 19_000,
        None: 1_000,
    }
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("max_hot_keys", [1, 100])
def test_many_to_many_join_matches_nested_loop(spark, monkeypatch, max_hot_keys):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    left = generate_keyed_rows(120, 1)
    right = generate_keyed_rows(90, 2)
    joined_df = joins.many_to_many_join(
        report_frame(spark, left, "row_no bigint, key string, period int, a int"),
        report_frame(spark, right, "row_no bigint, key string, period int, b int"),
        ["key", "period"],
        slice_rows=3,
    )
    expected = [
        (*a[1:], b[3])
        for a in left
        for b in right
        if a[1:3] == b[1:3] and None not in a
    ]
    assert Counter(values(joined_df, "key", "period", "a", "b")) == Counter(expected)
    assert len(set(values(joined_df, "row_no"))) == len(expected)


def test_many_to_many_join_balances_partitions_when_both_sides_are_skewed(
    unmerged_spark,
):
    df = unmerged_spark.range(400).selectExpr("id AS row_no", "id DIV 1000 AS key")
    assert (
        max_partition_fraction(joins.many_to_many_join(df, df, ["key"], slice_rows=40))
        < 0.15
    )


def test_count_on_or_before_matches_inequality_join(spark):
    rows = generate_keyed_rows(80, 3)
    events = generate_keyed_rows(60, 4)
    schema = "row_no bigint, key string, period int, other int"
    counts_df = joins.count_on_or_before(
        report_frame(spark, rows, schema),
        report_frame(spark, events, schema),
        "key",
        "period",
    )
    expected = Counter(
        row[0]
        for row in rows
        for event in events
        if None not in row + event and event[1] == row[1] and event[2] <= row[2]
    )
    assert sorted(values(counts_df, "row_no", "copies")) == sorted(expected.items())


def test_repeat_rows_returns_sorted_rows_for_any_copy_count(spark):
    copies = {
        "c": 2,
        "a": 2 * joins.COPIES_PER_ROW + 1,
        "b": 0,
        "d": joins.COPIES_PER_ROW,
    }
    df = report_frame(spark, copies.items(), "name string, copies bigint")
    assert values(joins.repeat_rows(df, ["name"]), "name") == sorted(
        Counter(copies).elements()
    )


def test_band_join_matches_nested_loop(spark, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_PER_ROW", 2)
    anchors = [row[1:] for row in generate_keyed_rows(40, 5)]
    rows = generate_keyed_rows(70, 6)
    joined_df = joins.band_join(
        report_frame(spark, anchors, "key string, at int, label int"),
        report_frame(spark, rows, "row_no bigint, key string, period int, detail int"),
        "key",
        "at",
        "period",
        reach=5,
    )
    expected = [
        (key, label, anchor_period, period, detail)
        for key, anchor_period, label in anchors
        for _, row_key, period, detail in rows
        if None not in (key, anchor_period, period)
        and key == row_key
        and abs(period - anchor_period) <= 5
    ]
    assert Counter(values(joined_df)) == Counter(expected)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_hot_key_replication_matches_plain_join(large_spark, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 6 WHEN id % 7 > 0 THEN id END AS key"
    df = large_spark.range(900).selectExpr("id", key_expr)
    lookup_df = large_spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join_large(
        df, lookup_df, ["key"], how, spread_by=["id"], slice_rows=20
    )
    assert sorted(values(joined_df), key=repr) == sorted(
        values(df.join(lookup_df, "key", how)), key=repr
    )
