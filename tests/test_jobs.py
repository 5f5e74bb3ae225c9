"""Tests for batch job outputs and their behavior on reruns and failures."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from herdlake import cli
from herdlake.jobs import layout, load, publish
from herdlake.jobs.upsert import upsert_coverage_updates
from herdlake.plans.dashboard import pages
from herdlake.plans.dashboard.slicers import Slice
from herdlake.plans.star.queries import build_fact_coverage
from herdlake.schemas import (
    DIM_ANTIGEN,
    FACT_CASES,
    FACT_COVERAGE,
    STAR_TABLES,
)
from herdlake.sources.versions import VersionedFolder, resolve_current_version
from tests.builders import add_file, coverage, release
from tests.compare import assert_same_rows, run_reference_sql, values


@pytest.fixture
def csv_dir(tmp_path_factory):
    """Write CSV tables that include duplicate keys, a null year and an orphaned foreign key."""
    input_dir = tmp_path_factory.mktemp("csv")
    lines_by_table = {
        "dim_country": ["A,Land A,AFRO"],
        "dim_antigen": ["BCG,One wording", "BCG,", "DTPCV3,Third dose"],
        "fact_coverage": [
            "1,A,2023,DTPCV3,WUENIC,,,,80.0",
            "2,ORPHAN,2023,DTPCV3,WUENIC,,,,10.0",
        ],
        "fact_reported_cases": [
            "1,A,,MEASLES,5",
            "2,A,2023,MEASLES,6",
            "2,A,2022,MEASLES,7",
        ],
    }
    for table in STAR_TABLES:
        text = "\n".join(
            [",".join(table.columns), *lines_by_table.get(table.name, []), ""]
        )
        (input_dir / f"{table.name}.csv").write_text(text)
    return str(input_dir)


def test_load_quarantines_rejected_rows_and_replaces_previous_version(
    spark, csv_dir, tmp_path
):
    warehouse = str(tmp_path)
    load.load_star(spark, csv_dir, warehouse, database="loaded")
    first_version = resolve_current_version(spark, warehouse)
    with pytest.raises(load.RejectedRowsError, match="dim_antigen: 3 read, 2 refused"):
        load.load_star(spark, csv_dir, warehouse, strict=True)
    assert resolve_current_version(spark, warehouse) == first_version

    counts_df = load.load_star(spark, csv_dir, warehouse, database="loaded")
    assert values(counts_df.filter("rows_read > 0")) == [
        ("dim_country", 1, 0, 1),
        ("dim_antigen", 3, 2, 1),
        ("fact_coverage", 2, 0, 2),
        ("fact_reported_cases", 3, 3, 0),
    ]
    assert sorted(
        values(load.read_rejected_rows(spark, warehouse, DIM_ANTIGEN), "reason")
    ) == [
        "missing antigen_description, repeated antigen_code",
        "repeated antigen_code",
    ]
    rejected_df = load.read_rejected_rows(spark, warehouse, FACT_CASES).orderBy("cases")
    assert values(rejected_df, "reason") == [
        "missing year",
        "repeated case_id",
        "repeated case_id",
    ]
    assert spark.table("loaded.fact_coverage").columns == FACT_COVERAGE.columns
    assert values(spark.sql("SELECT sum(coverage) FROM loaded.fact_coverage")) == [
        (90,)
    ]
    by_region_df = pages.regions_vs_goal(Slice(load.open_warehouse(spark, warehouse)))
    assert values(by_region_df, "who_region", "gap_to_goal") == [
        (None, 85),
        ("AFRO", 15),
    ]


def test_layout_splits_hot_country_year_and_enables_file_skipping_by_code(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(300_000).selectExpr(
        "id AS coverage_id",
        "IF(id % 3 = 0, 'HOT', string(id % 500)) AS country_code",
        "IF(id % 3 = 0, 2023, 2000 + id % 23) AS year",
        "IF(id % 3 = 0, 'DTPCV3', concat('V', id % 20)) AS antigen_code",
    )
    layout.write_sorted_fact(skewed_df, FACT_COVERAGE, str(tmp_path / "fact"))
    antigen_stats = [
        pq.read_metadata(f).row_group(0).column(3).statistics
        for f in tmp_path.glob("*/*.parquet")
    ]
    assert len(antigen_stats) == 8
    assert sum(stats.min == "DTPCV3" for stats in antigen_stats) >= 3
    assert sum(stats.min <= "V7" <= stats.max for stats in antigen_stats) <= 2


def test_late_update_does_not_restore_deleted_row_or_rewrite_other_years(
    spark, tables, tmp_path
):
    data_dir = tables(
        coverage=[coverage(), coverage(year=1990)], updates=[release(1, 9, value=None)]
    )
    before_df = upsert_coverage_updates(spark, data_dir, str(tmp_path))
    add_file(data_dir, "updates", [release(2, 3, value=50)])
    after_df = upsert_coverage_updates(spark, data_dir, str(tmp_path))
    assert values(after_df, "coverage_id", "year") == [(2, 1990)]
    assert sorted(before_df.inputFiles()) == sorted(after_df.inputFiles())


def test_upsert_writes_only_changed_rows(spark, tables, tmp_path):
    data_dir = tables(coverage=[coverage(f"C{n}") for n in range(50)])

    def upsert_and_count_written_rows():
        existing_files = set(tmp_path.rglob("*.parquet"))
        assert upsert_coverage_updates(spark, data_dir, str(tmp_path)).count() == 50
        return sum(
            pq.read_metadata(f).num_rows
            for f in set(tmp_path.rglob("*.parquet")) - existing_files
        )

    assert upsert_and_count_written_rows() == 50
    add_file(data_dir, "updates", [release(1, 1, "C7", value=12)])
    assert [upsert_and_count_written_rows(), upsert_and_count_written_rows()] == [1, 0]


def test_cli_runs_analyses_and_jobs(spark, sample_dir, csv_dir, tmp_path, capsys):
    cli.main(["case_trend", sample_dir, "--save", str(tmp_path / "trend")])
    assert "total_cases" in capsys.readouterr().out
    saved_df = VersionedFolder(spark, tmp_path / "trend").read("case_trend")
    assert_same_rows(saved_df, run_reference_sql("case_trend", sample_dir))
    warehouse = str(tmp_path / "warehouse")
    cli.main(["load_star", csv_dir, warehouse, "--database", "from_the_shell"])
    assert spark.catalog.tableExists("from_the_shell.dim_country")
    cli.main(
        ["query_warehouse", warehouse, "SELECT upper(country_name) FROM dim_country"]
    )
    assert "LAND A" in capsys.readouterr().out
    assert "goal_progress" in cli.build_parser().format_help()
