"""Incrementally upsert new releases into the stored coverage fact table without recleaning it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.operators.joins import lookup_join_large
from herdlake.operators.screening import split_match_candidates
from herdlake.operators.sizing import (
    fits_broadcast,
    is_costly_to_shuffle,
    with_known_size,
)
from herdlake.plans.star.model import open_star
from herdlake.plans.star.updates import (
    HAS_COMPLETE_KEY,
    RELEASE_ORDER,
    clean_updates,
    latest_releases,
)
from herdlake.schemas import COVERAGE_GRAIN, FACT_COVERAGE, UPDATES_TABLE
from herdlake.sources import files
from herdlake.sources.incremental import KeyedTable
from herdlake.sources.raw import read_raw
from herdlake.sources.versions import VersionedFolder
from herdlake.sources.workspace import (
    new_folder,
    scratch_folder,
    stage,
    stage_compressed,
)

_RELEASES_SCHEMA = ", ".join(
    ["released_at timestamp", "update_id bigint"]
    + [f"{field.name} {field.type}" for field in FACT_COVERAGE.attributes]
)


class ReleaseLog:
    """The latest release for each revised key, stored alongside an immutable fact table.

    A merge writes only releases newer than the stored ones. A release that deletes its key is
    retained as a tombstone, so a late-arriving older release cannot restore the value. Merges are
    therefore idempotent and can be split or reordered freely.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._winners = KeyedTable(
            spark, files.child(root, "releases"), _RELEASES_SCHEMA, COVERAGE_GRAIN
        )
        self._set_aside = KeyedTable(
            spark, files.child(root, "set_aside"), _RELEASES_SCHEMA, ["update_id"]
        )

    def is_empty(self) -> bool:
        return not self._winners.layers()

    def merge(self, updates_df: DataFrame) -> None:
        """Merge raw releases. The latest release for a key replaces or deletes all of its rows."""
        releases_df = clean_updates(updates_df)
        invalid_df = releases_df.filter(f"NOT ({HAS_COMPLETE_KEY})").distinct()
        self._add(
            self._set_aside, invalid_df.join(self.set_aside(), "update_id", "left_anti")
        )

        release_order = F.struct(*RELEASE_ORDER)
        stored_df = self._winners.read().select(
            *COVERAGE_GRAIN, release_order.alias("stored")
        )
        latest_df = latest_releases(releases_df.filter(HAS_COMPLETE_KEY)).join(
            stored_df, COVERAGE_GRAIN, "left"
        )
        newer_df = latest_df.filter(
            F.col("stored").isNull() | (release_order > F.col("stored"))
        )
        self._add(self._winners, newer_df.select(releases_df.columns))

    def apply(self, fact_df: DataFrame) -> DataFrame:
        """Return the current rows, each with a ``coverage_id`` or, if revised, an ``update_id``."""
        key, *attributes = FACT_COVERAGE.columns
        latest_df = self._winners.read()
        unchanged_df = _exclude_revised_rows(
            fact_df, with_known_size(latest_df.select(COVERAGE_GRAIN))
        )
        current_df = unchanged_df.unionByName(
            latest_df.filter("coverage IS NOT NULL"), True
        )
        return current_df.select(key, "update_id", *attributes)

    def set_aside(self) -> DataFrame:
        """Return releases quarantined for a missing country, year, antigen or methodology."""
        return self._set_aside.read()

    def _add(self, table: KeyedTable, df: DataFrame) -> None:
        with scratch_folder(self._spark, "releases") as scratch_dir:
            df = stage(df, scratch_dir, "new")
            if not df.isEmpty():
                table.upsert(df)


def _exclude_revised_rows(fact_df: DataFrame, revised_keys_df: DataFrame) -> DataFrame:
    """Anti-join against the revised keys. For a large fact table, shuffle only likely matches."""

    def anti_join(df: DataFrame) -> DataFrame:
        return lookup_join_large(
            df, revised_keys_df, COVERAGE_GRAIN, "left_anti", [FACT_COVERAGE.key]
        )

    if fits_broadcast(revised_keys_df) or not is_costly_to_shuffle(fact_df):
        return anti_join(fact_df)
    unchanged_df, candidates_df = split_match_candidates(
        fact_df, revised_keys_df, COVERAGE_GRAIN
    )
    return unchanged_df.unionByName(anti_join(candidates_df))


class CoverageStore(ReleaseLog):
    """A coverage fact table stored in its own folder, together with its merged releases."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._fact = VersionedFolder(spark, files.child(root, "fact"))

    def exists(self) -> bool:
        return any(self._fact.versions())

    def reset(self, fact_df: DataFrame) -> None:
        """Publish a newly built fact table. Previously merged releases still apply to it."""
        with self._fact.publish() as version_dir:
            stage_compressed(fact_df, version_dir, FACT_COVERAGE.name)

    def read(self) -> DataFrame:
        return self.apply(self._fact.read(FACT_COVERAGE.name))


def upsert_coverage_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a folder's releases into the stored coverage fact table, building it if needed."""
    store = CoverageStore(spark, output_dir or new_folder(spark, "coverage"))
    if not store.exists():
        store.reset(open_star(spark, data_dir).table(FACT_COVERAGE))
    store.merge(read_raw(spark, data_dir, UPDATES_TABLE))
    return store.read()
