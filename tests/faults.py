"""Fault injection helpers for failed commits, micro-batch replays and lost shuffle output."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from herdlake.sources import files
from herdlake.sources.versions import COMMIT_MARKER


@contextmanager
def stopped_before_commit(folder: Path) -> Iterator[None]:
    """Fail any commit marker write under ``folder`` and assert that the block raises that error."""
    original_write_text = files.write_text

    def fail_on_commit(spark, path, text):
        if path.endswith(COMMIT_MARKER) and Path(path).is_relative_to(folder):
            raise InterruptedError("test stop")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="test stop"
    ):
        patch.setattr(files, "write_text", fail_on_commit)
        yield


def force_last_batch_replay(folder: Path) -> None:
    """Delete the latest checkpoint commit of each stream under ``folder`` to force a replay.

    This simulates a crash after a micro-batch is written but before it is committed.
    """
    for commits_dir in folder.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, after_jobs: Iterable[int]
) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output at each job count in ``after_jobs``."""
    context = spark.sparkContext._jsc.sc()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    initial_job_count = scheduler.numTotalJobs()
    pending_failures = sorted(after_jobs)
    stop_event = Event()

    def inject_failures():
        while pending_failures and not stop_event.wait(0.02):
            if scheduler.numTotalJobs() - initial_job_count >= pending_failures[0]:
                scheduler.workerRemoved("worker", host, "lost on purpose")
                pending_failures.pop(0)

    injector_thread = Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    assert not pending_failures, "the block ended before all losses had happened"
