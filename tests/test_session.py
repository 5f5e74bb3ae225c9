from __future__ import annotations

import pytest

from herdlake import cli
from herdlake.session import fallback_settings, partition_settings, run_concurrently

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_partition_settings_scale_partition_count_before_partition_size(spark):
    tiny, large, huge = (
        partition_settings(spark, size) for size in (1, 2**40, 100 * 2**40)
    )
    assert int(tiny[SHUFFLE_PARTITIONS_KEY]) == spark.sparkContext.defaultParallelism
    assert (large[SHUFFLE_PARTITIONS_KEY], large[MAX_PARTITION_BYTES_KEY]) == (
        "32768",
        tiny[MAX_PARTITION_BYTES_KEY],
    )
    assert int(huge[SHUFFLE_PARTITIONS_KEY]) * int(
        huge[MAX_PARTITION_BYTES_KEY]
    ) == pytest.approx(100 * 2**40)


def test_fallback_settings_respect_session_config_and_revert_on_exit(spark):
    original_max_bytes = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    with fallback_settings(
        spark, {SHUFFLE_PARTITIONS_KEY: "3", MAX_PARTITION_BYTES_KEY: "1024"}
    ):
        assert (
            spark.conf.get(SHUFFLE_PARTITIONS_KEY),
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
        ) == ("8", "1024")
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
    ) == ("8", original_max_bytes)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0, 2])


def test_cli_rejects_missing_input_folder(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["read_workbooks", str(tmp_path / "mistyped"), str(tmp_path / "raw")])
    assert "does not exist" in capsys.readouterr().err
    assert not (tmp_path / "raw").exists()
