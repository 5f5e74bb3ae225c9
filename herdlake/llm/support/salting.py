"""Join group aggregates back to skewed data, where one group may hold a third of all rows.

Rows are hashed to salts, and each aggregate records which salts occur in its group. The aggregate
is replicated only to those salts, so a hot key is split while a single-row group adds no overhead.
Adaptive query execution splits any partition that is still too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 64


def salt_column(*columns: Column | str) -> Column:
    """Return a ``salt`` column by hashing the given columns, which should distinguish the rows."""
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_SALTS)).cast("int").alias("salt")


def salt_bitmask() -> Column:
    """Return the ``salts`` aggregate, a bitmask of the salts present in the group."""
    return F.expr("bit_or(shiftleft(1L, salt)) AS salts")


def salted_join(df: DataFrame, aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join rows with a ``salt`` column to one aggregate per key with a ``salts`` bitmask."""
    exploded_salts = F.expr(
        f"explode(filter(sequence(0, {_NUM_SALTS - 1}), bit -> getbit(salts, bit) = 1))"
    )
    return df.join(
        aggregates.withColumn("salt", exploded_salts).drop("salts"), [*keys, "salt"]
    )
