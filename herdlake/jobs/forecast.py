"""Demand forecast job: fit the model, predict, and report backtest errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.plans.models import demand
from herdlake.plans.star.model import open_star
from herdlake.sources.versions import output_folder
from herdlake.sources.workspace import scratch_folder, stage


def _publish(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    with scratch_folder(spark, "demand") as scratch_dir:
        history = stage(
            demand.yearly_demand(open_star(spark, data_dir)), scratch_dir, "history"
        )
        with output_folder(spark, output_dir, "forecast").publish() as folder:
            forecasts = stage(demand.forecast_demand(history), folder, "forecasts")
            return forecasts, stage(
                demand.backtest_errors(forecasts), folder, "backtest"
            )


def forecast_dose_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return next year's dose forecasts per country and antigen.

    The backtest results are published with them.
    """
    forecasts, _ = _publish(spark, data_dir, output_dir)
    return forecasts.drop("previous_doses")


def backtest_dose_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the forecast job and return backtest errors for the model and a last-value baseline."""
    _, errors = _publish(spark, data_dir, output_dir)
    return errors
