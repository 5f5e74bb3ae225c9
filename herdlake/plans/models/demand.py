"""Forecast of doses administered per country and antigen.

The time series are short, noisy and sparse, so a single pooled model is fitted to all of them. On
a log scale, the change from a series' last value to its next is

    growth * (years between them) + reversion * (mean of the last four values - last value)

The growth term captures rising population and coverage. The mean reversion term partially corrects
for a last value that deviates from recent history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdlake.functions.numbers import decimal_sum
from herdlake.functions.selection import GreaterThan
from herdlake.operators.quantiles import quantiles, value_counts
from herdlake.plans.star.model import Star
from herdlake.schemas import ADMIN, FACT_COVERAGE

SERIES_KEYS = ["country_code", "antigen_code"]
RECENT_VALUES = 4
# Maximum number of years over which growth is extrapolated.
MAX_YEARS_AHEAD = 5
# Clamp log differences to this magnitude so data entry errors cannot distort the fit or forecast.
MAX_STEP = 0.3
RIDGE_PENALTY = 1.0


def yearly_demand(star: Star) -> DataFrame:
    """Return total ``doses`` per country, antigen and year. Unreported years are omitted."""
    return (
        star.rows(
            FACT_COVERAGE, coverage_category=ADMIN, doses=GreaterThan(0, or_equal=True)
        )
        .groupBy(*SERIES_KEYS, "year")
        .agg(decimal_sum("doses").alias("doses"))
        .dropna()
    )


def forecast_demand(demand_df: DataFrame) -> DataFrame:
    """Forecast next year's doses per series and backtest on the latest year.

    The backtest holds that year out of both the features and the fit. Series that start in the
    latest year are omitted. ``demand_df`` is read three times and should be materialized.
    """
    max_year = demand_df.agg(F.max("year")).scalar()
    window = Window.partitionBy(SERIES_KEYS).orderBy("year")
    log_doses = F.log1p("doses")
    rolling_mean = F.avg(log_doses).over(window.rowsBetween(1 - RECENT_VALUES, 0))
    state = F.struct(
        "year", "doses", _clamp_step(rolling_mean - log_doses).alias("pull")
    )
    features_df = (
        demand_df.withColumn("now", state)
        .withColumns(
            {"before": F.lag("now").over(window), "next": F.lead("year").over(window)}
        )
        .withColumn("latest", max_year)
    )
    coefficients_df = features_df.filter("before IS NOT NULL").agg(
        _fit(F.expr("year < latest")).alias("backtest"),
        _fit(F.lit(True)).alias("forecast"),
    )
    return (
        features_df.filter("next IS NULL")
        .withColumns(
            {
                "fit": coefficients_df.select(F.struct("*")).scalar(),
                "known": F.expr("IF(year < latest, now, before)"),
                "forecast_year": F.expr("try_add(latest, 1)"),
            }
        )
        .filter("known IS NOT NULL")
        .select(
            *SERIES_KEYS,
            F.expr(
                "IF(year = latest, try_cast(doses AS BIGINT), NULL) AS actual_doses"
            ),
            _predict("fit.backtest", "known", "latest").alias("backtest_doses"),
            "forecast_year",
            _predict("fit.forecast", "now", "forecast_year").alias("forecast_doses"),
            F.expr("double(known.doses) AS previous_doses"),
        )
    )


def backtest_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return the median relative backtest error of the model and a naive last-value baseline."""
    errors_df = forecasts_df.filter("actual_doses > 0").selectExpr(
        "abs(backtest_doses - actual_doses) / actual_doses AS model",
        "abs(previous_doses - actual_doses) / actual_doses AS repeat_last",
    )
    counts_df = value_counts(
        errors_df.unpivot([], None, "method", "error"), ["method"], "error"
    )
    medians_df = quantiles(counts_df, ["method"], {"median_relative_error": 0.5})
    return medians_df.withColumnRenamed("n_values", "n_series")


def _clamp_step(log_diff: Column) -> Column:
    return F.greatest(F.least(log_diff, F.lit(MAX_STEP)), F.lit(-MAX_STEP))


def _years_ahead(state_col: str, year_col: str) -> Column:
    return F.expr(f"least(bigint({year_col}) - {state_col}.year, {MAX_YEARS_AHEAD})")


def _fit(is_training: Column) -> Column:
    """Build an aggregate that ridge-fits ``growth`` and ``reversion`` on the training rows.

    With little history, the penalty shrinks both toward 0, which gives a last-value forecast. Sums
    use decimals so that the fit is deterministic regardless of partitioning.
    """
    years = _years_ahead("before", "year")
    deviation = F.col("before.pull")
    log_diff = _clamp_step(F.expr("log1p(doses) - log1p(before.doses)"))

    def dot(a: Column, b: Column) -> Column:
        product = F.when(is_training, a * b).cast("decimal(8, 6)")
        return F.coalesce(F.sum(product).cast("double"), F.lit(0.0))

    xtx_11 = dot(years, years) + RIDGE_PENALTY
    xtx_22 = dot(deviation, deviation) + RIDGE_PENALTY
    xtx_12 = dot(years, deviation)
    xty_1 = dot(years, log_diff)
    xty_2 = dot(deviation, log_diff)
    determinant = xtx_11 * xtx_22 - xtx_12 * xtx_12
    return F.struct(
        ((xtx_22 * xty_1 - xtx_12 * xty_2) / determinant).alias("growth"),
        ((xtx_11 * xty_2 - xtx_12 * xty_1) / determinant).alias("reversion"),
    )


def _predict(coef_col: str, state_col: str, year_col: str) -> Column:
    growth = F.col(f"{coef_col}.growth") * _years_ahead(state_col, year_col)
    return F.col(f"{state_col}.doses") * F.exp(
        growth + F.expr(f"{coef_col}.reversion * {state_col}.pull")
    )
