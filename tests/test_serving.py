"""Tests for serving query results from a loaded warehouse."""

from __future__ import annotations

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from herdlake import cli
from herdlake.definitions import build_sql_statement
from herdlake.jobs import publish, serve
from herdlake.schemas import STAR_TABLES
from tests.compare import assert_same_rows, run_reference_sql, values


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("served")


def load_accepted_tables(data_dir):
    """Return a DuckDB connection with the star schema rows that pass load validation."""
    conn = duckdb.connect()
    for table in STAR_TABLES:
        conn.register("built", run_reference_sql(table.name, data_dir))
        not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in table.required)
        unique_sql = f"count(*) OVER (PARTITION BY {table.key}) = 1"
        conn.sql(
            f"CREATE TABLE {table.name} AS FROM built QUALIFY {unique_sql} AND {not_null_sql}"
        )
    return conn


def assert_published(totals_df, output_dir, query_names, conn):
    expected_totals = []
    for name in query_names:
        expected_rows = conn.sql(
            build_sql_statement(name, [t.name for t in STAR_TABLES])
        ).to_arrow_table()
        assert_same_rows(pq.read_table(output_dir / name), expected_rows)
        for field in expected_rows.schema:
            if str(field.type) in ("int32", "int64", "double"):
                total = pc.sum(
                    pc.abs(expected_rows[field.name].cast("double", safe=False))
                ).as_py()
                expected_totals.append(
                    (name, field.name, len(expected_rows), pytest.approx(total))
                )
    assert sorted(values(totals_df)) == sorted(expected_totals)


def test_cli_serves_results_using_only_the_warehouse(
    spark, odd_dir, root, tmp_path, capsys
):
    serve.warehouse_country_years(spark, odd_dir, str(root))
    warehouse = str(root / "warehouse")
    cli.main(
        ["answer_questions", warehouse, str(tmp_path), "--questions", "booster_trend"]
    )
    assert "avg_booster_coverage" in capsys.readouterr().out
    cli.main(
        [
            "read_country_years",
            warehouse,
            "--countries",
            "HOT",
            "--years",
            "2022",
            "2023",
        ]
    )
    assert capsys.readouterr().out.count("HOT|") == 2
