"""Versioned output folders with atomic commits.

A job writes to a new version folder and commits it by adding a marker file. Readers use the latest
committed version, so they never see partial output, an interrupted run leaves the previous output
intact, and a rerun replaces the output instead of appending to it. Nothing is renamed or deleted,
which suits object stores; cleanup of old versions is left to the owner's retention policy.
Each folder supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from herdlake.sources import files
from herdlake.sources.workspace import new_folder

COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME = re.compile(r"v(\d{8})-[0-9a-f]{8}")

log = logging.getLogger(__name__)


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield an empty folder and commit it as the current version if the block succeeds."""
        names = self._names()
        next_version = int(_VERSION_NAME.fullmatch(names[-1])[1]) + 1 if names else 1
        folder = files.child(self.root, f"v{next_version:08d}-{uuid.uuid4().hex[:8]}")
        files.make_folder(self.spark, folder)
        yield folder
        files.write_text(self.spark, files.child(folder, COMMIT_MARKER), "")
        log.info("published %s", folder)

    def versions(self) -> Iterator[str]:
        """Yield the paths of all committed versions, newest first."""
        for name in reversed(self._names()):
            if files.exists(self.spark, files.child(self.root, name, COMMIT_MARKER)):
                yield files.child(self.root, name)

    def current(self) -> str:
        """Return the path of the latest committed version."""
        for folder in self.versions():
            return folder
        raise FileNotFoundError(f"nothing has been published in {self.root}")

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the latest committed version that contains it."""
        for folder in self.versions():
            if files.exists(self.spark, files.child(folder, name)):
                return self.spark.read.parquet(files.child(folder, name))
        raise FileNotFoundError(f"{name} has not been published in {self.root}")

    def _names(self) -> list[str]:
        return list(
            filter(_VERSION_NAME.fullmatch, files.list_names(self.spark, self.root))
        )


def output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> VersionedFolder:
    """Return a versioned folder at ``output_dir``, or by default under the shared folder."""
    return VersionedFolder(spark, output_dir or new_folder(spark, purpose))


def resolve_current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or ``folder`` itself if there is none."""
    return next(VersionedFolder(spark, folder).versions(), str(folder))
