"""A merge-on-read Parquet table whose upsert cost scales with the size of the change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from herdlake.operators.rows import first_per_key, union_with_label
from herdlake.session import report_frame
from herdlake.sources import files
from herdlake.sources.versions import VersionedFolder

_LAYER_PREFIX = "layer-"


class KeyedTable:
    """A table with a unique, non-null key, stored as a base layer plus a few delta layers.

    Each upsert writes a new layer. A layer is compacted only once the newer layers total half its
    size, which keeps the layer count low and write amplification logarithmic. Each folder version
    contains one layer and supersedes older layers at the same or a greater height. Upserts are
    idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, root)
        self._schema = schema
        self._keys = list(keys)

    def layers(self) -> list[str]:
        """Return the paths of the active layers, newest first. All other layers are obsolete."""
        paths_by_height: dict[int, str] = {}
        for version in self._folder.versions():
            (name,) = (
                n
                for n in files.list_names(self._spark, version)
                if n.startswith(_LAYER_PREFIX)
            )
            height = int(name.removeprefix(_LAYER_PREFIX))
            if all(height < newer_height for newer_height in paths_by_height):
                paths_by_height[height] = files.child(version, name)
            if height == 0:
                break
        return list(paths_by_height.values())

    def read(self) -> DataFrame:
        return self._merged([self._read(layer) for layer in self.layers()])

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. The input must have at most one row per key."""
        self._write(df, height=len(self.layers()))
        layers = self.layers()
        sizes = [files.total_bytes(self._spark, layer) for layer in layers]
        if compactable := [
            n for n in range(1, len(layers)) if 2 * sum(sizes[:n]) >= sizes[n]
        ]:
            dfs = [self._read(layer) for layer in layers[: compactable[-1] + 1]]
            self._write(
                self._merged(dfs).hint("rebalance"), height=len(layers) - len(dfs)
            )

    def _write(self, df: DataFrame, height: int) -> None:
        with self._folder.publish() as version:
            df.write.parquet(files.child(version, f"{_LAYER_PREFIX}{height}"))

    def _read(self, layer: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(layer)

    def _merged(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge layers, keeping the latest row per key.

        The oldest layer is the largest, so it is anti-joined rather than sorted with the others.
        """
        if len(layers) < 2:
            return layers[0] if layers else report_frame(self._spark, [], self._schema)
        deltas_df = union_with_label("_age", dict(enumerate(layers[:-1])))
        unchanged_df = layers[-1].join(
            deltas_df.select(self._keys), self._keys, "left_anti"
        )
        return (
            first_per_key(deltas_df, self._keys, ["_age"])
            .drop("_age")
            .unionByName(unchanged_df)
        )
