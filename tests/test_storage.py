"""Tests for versioned folders, incremental tables and the shared workspace."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from herdlake.session import report_frame
from herdlake.sources import files, workspace
from herdlake.sources.incremental import KeyedTable
from herdlake.sources.versions import VersionedFolder, resolve_current_version
from tests.compare import values

EDGE_CASE_STRINGS = [
    *[
        '"',
        '""',
        'say "hi", twice',
        "back\\slash\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        " padded ",
    ],
    *["NA", "null", "none", "#hash", "\\N", "仅限 Только 😀", "a\x00b", "\ufeffmark"],
    *["x," * 20_000, None],
]


def test_version_becomes_current_only_after_successful_publish(spark, tmp_path):
    output = VersionedFolder(spark, tmp_path)
    assert resolve_current_version(spark, tmp_path) == str(tmp_path)
    with pytest.raises(FileNotFoundError):
        output.current()
    with output.publish() as first_version:
        pass
    with pytest.raises(InterruptedError), output.publish():
        raise InterruptedError
    assert output.current() == first_version
    with output.publish() as second_version:
        assert output.current() == first_version
    assert list(output.versions()) == [second_version, first_version]


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    schema = "key string, x int"
    table = KeyedTable(spark, tmp_path, schema, ["key"])
    assert values(table.read()) == []
    expected = {}
    for updates in ({"a": 1, "b": 1}, {"a": 2}, {"a": 2}, {"b": None, "c": 3}):
        table.upsert(report_frame(spark, updates.items(), schema))
        expected |= updates
        assert sorted(values(table.read())) == list(expected.items())
        assert len(table.layers()) <= 2


def test_small_upserts_do_not_rewrite_large_base_layer(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id bigint, x bigint", ["id"])
    table.upsert(spark.range(50_000).selectExpr("id", "id AS x"))
    (base_layer,) = table.layers()
    for batch_id in range(20):
        table.upsert(spark.sql(f"SELECT {batch_id}L AS id, -1L AS x"))
        assert table.layers()[-1] == base_layer and len(table.layers()) <= 4
    assert values(table.read().selectExpr("count(*)", "count_if(x < 0)")) == [
        (50_000, 20)
    ]


def test_scratch_folder_is_under_shared_folder_and_cleanup_preserves_siblings(spark):
    sibling_dir = workspace.new_folder(spark, "kept")
    with workspace.scratch_folder(spark, "work") as scratch_dir:
        assert Path(scratch_dir).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert workspace.stage(spark.range(3), scratch_dir, "rows").count() == 3
    assert not files.exists(spark, scratch_dir)
    assert files.exists(spark, sibling_dir)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
