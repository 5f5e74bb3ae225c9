"""Profiling queries for a directory of raw sheets, including footer, rollup and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from herdlake.schemas import MEASURE_SHEETS, SHEETS, Sheet
from herdlake.sources.raw import read_raw
