"""Test approximations, samples and models against exact values or expected invariants."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from herdlake.operators.clustering import k_means
from herdlake.operators.regression import panel_slopes
from herdlake.plans.models import demand
from herdlake.plans.models.queries import (
    coverage_effect_within_countries,
    segment_countries,
)
from herdlake.plans.questions.queries import approx_coverage_quartiles
from herdlake.session import report_frame
from tests.compare import values

PANEL_SCHEMA = "unit string, period int, x double, y double"
DEMAND_SCHEMA = "country_code string, antigen_code string, year int, doses bigint"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def slope_with_dummies(panel: pd.DataFrame, effects: list[str]) -> float | None:
    dummies = [pd.get_dummies(panel[effect]) for effect in effects]
    design = np.column_stack([panel.x, np.ones(len(panel)), *dummies])
    if np.linalg.matrix_rank(design) == np.linalg.matrix_rank(design[:, 1:]):
        return None
    return np.linalg.lstsq(design, panel.y, rcond=None)[0][0]


def test_panel_slopes_with_over_a_thousand_periods(spark):
    rng = np.random.default_rng(2)
    rows = [
        (str(u), t, *rng.random(2))
        for u in range(60)
        for t in range(18 * u, 18 * u + 24)
    ]
    panel_df = report_frame(spark, rows, PANEL_SCHEMA)
    slopes = panel_slopes(panel_df, *panel_df.columns)
    expected = slope_with_dummies(panel_df.toPandas(), ["unit", "period"])
    assert slopes.n_periods > 1000 and slopes.within_slope == pytest.approx(
        expected, rel=1e-8
    )


@pytest.mark.parametrize("local_cells", [0, 100])
def test_panel_slopes_with_disconnected_components(spark, local_cells):
    rng = np.random.default_rng(1)
    periods = {
        "a": (1, 2, 3),
        "b": (2, 3),
        "c": (1, 3),
        "d": (8, 9),
        "e": (8, 9),
        "lone": (20,),
    }
    rows = [
        (unit, period, *rng.random(2)) for unit in periods for period in periods[unit]
    ]
    panel_df = report_frame(spark, rows, PANEL_SCHEMA)
    expected = slope_with_dummies(panel_df.toPandas(), ["unit", "period"])
    slopes = panel_slopes(panel_df, *panel_df.columns, local_cells)
    assert slopes.within_slope == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    ("x_of", "has_pooled_slope"),
    [
        (lambda u, t: 0.1, False),
        (lambda u, t: 0.7 * u, True),
        (lambda u, t: 0.3 * u + t / 7, True),
    ],
)
def test_unidentifiable_slope_is_null(spark, x_of, has_pooled_slope):
    rows = [
        (str(u), t, x_of(u, t), u * t)
        for u in range(5)
        for t in range(6)
        if (u + t) % 4
    ]
    slopes = panel_slopes(
        report_frame(spark, rows, PANEL_SCHEMA), "unit", "period", "x", "y"
    )
    assert (slopes.pooled_slope is not None, slopes.within_slope) == (
        has_pooled_slope,
        None,
    )


def assert_valid_segments(result: pd.DataFrame, features: list[str]) -> None:
    centroids = result.groupby("segment")[features].mean()
    n_segments = min(4, len(result[features].drop_duplicates()))
    assert list(centroids.index) == list(range(1, n_segments + 1))
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (result.groupby(features).segment.nunique() == 1).all()
    distances = np.linalg.norm(
        result[features].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(result)), result.segment - 1]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances - distances.min(axis=1) <= 0.5).all()


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.7)] * 3,
        [(10, 90), (90, 10), (90, 10)],
        [(0, 100), (100, 0), (50, 50), (50.001, 49.999), (50, 50)],
        [(0, 0), *((99 + i / 10, 100 - i / 10) for i in range(9))],
    ],
)
def test_k_means_is_valid_and_deterministic_on_small_or_degenerate_inputs(
    spark, points
):
    df = report_frame(spark, points, "a double, b double")
    result_df = k_means(df, ["a", "b"], 4)
    assert_valid_segments(result_df.toPandas(), ["a", "b"])
    assert sorted(values(k_means(df.repartition(3), ["a", "b"], 4))) == sorted(
        values(result_df)
    )


def test_backtest_does_not_leak_latest_year(spark):
    rows = [
        (c, "X", 2015 + t, 100 * i + t * t)
        for i, c in enumerate("ABC")
        for t in range(i, 9)
    ]
    history_df = report_frame(
        spark, [*rows, ("new", "X", 2023, 5), ("old", "X", 1990, 0)], DEMAND_SCHEMA
    )
    perturbed_df = history_df.withColumn(
        "doses", F.expr("IF(year = 2023, doses * 9, doses)")
    )
    before, after = (
        demand.forecast_demand(df).orderBy("country_code")
        for df in (history_df, perturbed_df)
    )
    before = before.toPandas()
    after = after.toPandas()
    assert list(before.country_code) == ["A", "B", "C", "old"]
    assert before.backtest_doses.equals(after.backtest_doses)
    assert (after.forecast_doses[:3] > before.forecast_doses[:3]).all()
