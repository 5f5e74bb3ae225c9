"""Tests for streaming jobs across restarts, with late data, duplicates and batch replay."""

from __future__ import annotations

import random

import pyarrow.compute as pc

from herdlake.plans.star.queries import build_fact_cases
from herdlake.schemas import (
    CASES,
    COVERAGE,
    INTRODUCTION,
    UPDATES_TABLE,
    WORKBOOKS_TABLE,
)
from herdlake.sources.versions import resolve_current_version
from herdlake.streaming import coverage as coverage_streams
from herdlake.streaming import intake
from herdlake.streaming.cases import stream_regional_case_totals
from tests.builders import (
    FOOTER,
    add_file,
    cases,
    coverage,
    workbook_row,
    introduction,
    release,
    workbook,
)
from tests.compare import assert_same_rows, run_reference_sql, values
from tests.faults import force_last_batch_replay, stopped_before_commit


def test_late_release_is_counted_but_does_not_overwrite_newer_release(
    spark, tables, tmp_path
):
    tombstone = release(2, 20, value=None)
    data_dir = tables(
        updates=[release(1, 10, value=70), tombstone, release(3, 5, "B", value=130)]
    )
    coverage_streams.stream_latest_coverage(spark, data_dir, str(tmp_path))
    add_file(
        data_dir, "updates", [tombstone, release(4, 1, value=60), release(5, 1, None)]
    )
    with stopped_before_commit(tmp_path):
        coverage_streams.stream_latest_coverage(spark, data_dir, str(tmp_path))
    coverage_streams.stream_latest_coverage(spark, data_dir, str(tmp_path))
    force_last_batch_replay(tmp_path)
    latest_df = coverage_streams.stream_latest_coverage(spark, data_dir, str(tmp_path))

    columns = ("country_code", "n_versions", "first_coverage", "latest_coverage")
    assert sorted(values(latest_df, *columns)) == [
        ("AAA", 3, 60, None),
        ("B", 1, 100, 100),
    ]
    assert_same_rows(latest_df, run_reference_sql("current_coverage_figures", data_dir))


def test_case_totals_include_late_reports_and_ignore_duplicates(
    spark, tables, tmp_path
):
    data_dir = tables(
        cases=[cases(value=5), cases("B", value=1)], introduction=[introduction()]
    )
    stream_regional_case_totals(spark, data_dir, str(tmp_path))
    force_last_batch_replay(tmp_path)
    add_file(
        data_dir,
        "cases",
        [cases(" AAA", value=4.5), cases(value=2), cases(year=1980, value=9)],
    )
    totals_df = stream_regional_case_totals(spark, data_dir, str(tmp_path))
    assert set(values(totals_df)) == {
        ("AFRO", "MEASLES", 2023, 7, 2),
        ("AFRO", "MEASLES", 1980, 9, 1),
        (None, "MEASLES", 2023, 1, 1),
    }


def test_intake_appends_files_exactly_once_and_rejects_invalid_files(
    spark, tables, tmp_path
):
    cases_xlsx = workbook(
        CASES, [cases(), cases(geo_group="GLOBAL"), {"geo_group": FOOTER}]
    )
    introduction_xlsx = workbook(
        INTRODUCTION, [introduction(code) for code in ("A", "B", None, FOOTER)]
    )
    # The second file is deliberately truncated.
    data_dir = tables(
        workbooks=[
            workbook_row(9, "cases", cases_xlsx),
            workbook_row(2, "cases", cases_xlsx[:99]),
        ]
    )
    intake.stream_workbook_intake(spark, data_dir, str(tmp_path))
    force_last_batch_replay(tmp_path)
    new_files = {
        3: ("cases", cases_xlsx),
        4: ("introduction", introduction_xlsx),
        5: ("minutes", cases_xlsx),
    }
    new_files[6] = ("cases", workbook(CASES, []))
    add_file(
        data_dir,
        "workbooks",
        [workbook_row(file_id, *file) for file_id, file in new_files.items()],
    )
    ledger_df = intake.stream_workbook_intake(spark, data_dir, str(tmp_path))

    assert sorted(
        values(ledger_df, "file_id", "status", "n_rows", "n_country_rows")
    ) == [
        (2, "rejected", 0, 0),
        (3, "loaded", 3, 1),
        (4, "loaded", 4, 2),
        (5, "rejected", 0, 0),
        (6, "loaded", 0, 0),
        (9, "loaded", 3, 1),
    ]
    stored_df = spark.read.parquet(str(tmp_path / CASES.table_name))
    assert stored_df.columns == ["file_id", "sheet_row", *CASES.columns]
    expected_positions = [(file_id, row) for file_id in (3, 9) for row in (2, 3, 4)]
    assert sorted(values(stored_df, "file_id", "sheet_row")) == expected_positions

    intake.snapshot_intake(spark, str(tmp_path), str(tmp_path / "snapshot"))
    fact_df = build_fact_cases(
        spark, resolve_current_version(spark, tmp_path / "snapshot")
    )
    assert values(fact_df) == [(1, "AAA", 2023, "MEASLES", 1)]


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, tables, tmp_path
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(provider_key)
    data_dir = tables(coverage=[coverage(value=0.0), coverage(value=-0.0)])
    assert (
        coverage_streams.stream_clean_coverage(spark, data_dir, str(tmp_path)).count()
        == 1
    )
    offset_log = (
        tmp_path / "checkpoints" / coverage_streams.COVERAGE_TABLE / "offsets" / "0"
    )
    assert "RocksDBStateStoreProvider" in offset_log.read_text()
    assert spark.conf.get(provider_key) == original_provider


def test_streams_can_start_with_empty_source_folders(spark, tmp_path):
    for name in (COVERAGE.table_name, CASES.table_name, UPDATES_TABLE, WORKBOOKS_TABLE):
        (tmp_path / f"{name}.parquet").mkdir()
    add_file(tmp_path, "introduction", [])
    add_file(tmp_path, "schedule", [])
    for run_stream in (
        coverage_streams.stream_clean_coverage,
        coverage_streams.stream_latest_coverage,
        stream_regional_case_totals,
        intake.stream_workbook_intake,
    ):
        assert run_stream(spark, str(tmp_path)).count() == 0
