"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024


def first_arrivals(
    stream: DataFrame, identity: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream without a watermark, dropping duplicates however late they arrive.

    If a subset of columns uniquely identifies a row, pass it as ``identity`` to keep only those
    columns in state. Unlike in batch mode, streaming ``dropDuplicates`` shuffles every duplicate to
    the one task that holds the key's state. To limit skew, a first pass salted by input partition
    leaves at most ``NUM_SALTS`` rows per key for the second pass.
    """
    keys = list(identity or stream.columns)
    salted_df = stream.withColumn("_salt", F.spark_partition_id() % NUM_SALTS)
    return salted_df.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(keys)
