"""Least squares regression with unit and period fixed effects."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdlake.functions.numbers import has_variance
from herdlake.sources.workspace import scratch_folder, stage

# The solver collects the missingness patterns to the driver if they have at most this many cells.
# Otherwise they stay distributed.
MAX_LOCAL_CELLS = 2_000_000
_CONVERGENCE_TOLERANCE = 1e-12
# Treat x as collinear with the fixed effects if they leave less than this share of its variation.
_NEGLIGIBLE_SHARE = 1e-11

_LinearMap = Callable[[np.ndarray], np.ndarray]


class PanelSlopes(NamedTuple):
    n_rows: int
    n_units: int
    n_periods: int
    pooled_slope: float | None
    within_slope: float | None


def panel_slopes(
    panel_df: DataFrame,
    unit_col: str,
    period_col: str,
    x: str,
    y: str,
    max_local_cells: int = MAX_LOCAL_CELLS,
) -> PanelSlopes:
    """Estimate the pooled and two-way fixed effects slopes of ``y`` on ``x``.

    The panel may be unbalanced but must have at most one row per unit and period. Unit effects, of
    which there may be billions, are removed by demeaning in Spark. That leaves one normal equation
    per period (Frisch-Waugh-Lovell). These are solved by matrix-free conjugate gradients, which
    stores only a few numbers per period. A slope that is not identified is ``None``.
    """
    observations_df = (
        panel_df.select(unit_col, period_col, x, y)
        .toDF("unit", "period", "x", "y")
        .dropna()
    )
    *counts, pooled_slope, total_sxx = observations_df.agg(
        F.count("*"),
        F.count_distinct("unit"),
        F.count_distinct("period"),
        F.when(has_variance(F.col("x")), F.regr_slope("y", "x")),
        F.regr_sxx("y", "x"),
    ).first()
    if pooled_slope is None or not np.isfinite(pooled_slope):
        return PanelSlopes(*counts, None, None)
    return PanelSlopes(
        *counts,
        pooled_slope,
        _within_slope(observations_df, total_sxx, max_local_cells),
    )


def _within_slope(
    observations_df: DataFrame, total_sxx: float, max_local_cells: int
) -> float | None:
    unit_window = Window.partitionBy("unit")
    demeaned_df = observations_df.withColumns(
        {v: F.col(v) - F.avg(v).over(unit_window) for v in ("x", "y")}
    )
    moments = map(F.expr, ["count(*)", "sum(x)", "sum(y)", "sum(x * x)", "sum(x * y)"])
    period_moments = (
        demeaned_df.groupBy("period").agg(*moments).toArrow().sort_by("period")
    )
    periods, n, x, y, xx, xy = (column.to_numpy() for column in period_moments.columns)
    if xx.sum() <= _NEGLIGIBLE_SHARE * total_sxx:
        return None

    with scratch_folder(observations_df.sparkSession, "patterns") as scratch_dir:
        cells = stage(_pattern_cells(observations_df), scratch_dir, "cells")
        build_linear_map = (
            _local_linear_map
            if cells.count() <= max_local_cells
            else _distributed_linear_map
        )
        sum_unit_means = build_linear_map(cells, periods)
        tolerance = _CONVERGENCE_TOLERANCE**2 * total_sxx
        period_effects = _conjugate_gradients(
            lambda v: n * v - sum_unit_means(v), x, n, tolerance
        )
    residual_sxx = xx.sum() - period_effects @ x
    if residual_sxx <= _NEGLIGIBLE_SHARE * total_sxx:
        return None
    return float((xy.sum() - period_effects @ y) / residual_sxx)


def _pattern_cells(observations_df: DataFrame) -> DataFrame:
    """Group units observed in the same periods into a ``pattern``, weighted by units / periods."""
    unit_periods_df = observations_df.groupBy("unit").agg(
        F.sort_array(F.collect_list("period")).alias("periods")
    )
    patterns_df = unit_periods_df.groupBy("periods").agg(
        F.min("unit").alias("pattern"), F.count("*").alias("n")
    )
    return patterns_df.selectExpr(
        "pattern", "n / size(periods) AS weight", "explode(periods) AS period"
    )


def _distributed_linear_map(cells: DataFrame, periods: np.ndarray) -> _LinearMap:
    """Build a linear map that averages period values per unit, then sums those means per period."""

    def matvec(values: np.ndarray) -> np.ndarray:
        period_values_df = cells.sparkSession.createDataFrame(
            pa.table({"period": periods, "value": values})
        )
        contribution = F.col("weight") * F.sum("value").over(
            Window.partitionBy("pattern")
        )
        contributions_df = cells.join(period_values_df, "period").select(
            "period", contribution.alias("share")
        )
        return (
            contributions_df.groupBy("period")
            .sum("share")
            .toArrow()
            .sort_by("period")[1]
            .to_numpy()
        )

    return matvec


def _local_linear_map(cells: DataFrame, periods: np.ndarray) -> _LinearMap:
    """Build the driver-side version of ``_distributed_linear_map``, avoiding a job per call."""
    table = cells.toArrow()
    pattern_idx = (
        table["pattern"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    period_idx = periods.searchsorted(table["period"].to_numpy())
    weights = table["weight"].to_numpy()
    return lambda values: np.bincount(
        period_idx, weights * np.bincount(pattern_idx, values[period_idx])[pattern_idx]
    )


def _conjugate_gradients(
    matvec: _LinearMap, rhs: np.ndarray, diagonal: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return one solution of a consistent, positive semi-definite linear system."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = residual @ direction
    while error > tolerance:
        mapped_direction = matvec(direction)
        curvature = direction @ mapped_direction
        # The system is singular, so near-zero curvature means only rounding error remains.
        if curvature <= _CONVERGENCE_TOLERANCE * (direction @ (diagonal * direction)):
            break
        solution += error / curvature * direction
        residual = residual - error / curvature * mapped_direction
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution
