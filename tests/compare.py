"""Helpers for comparing Spark results with their reference SQL."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from herdlake.definitions import build_sql_statement
from herdlake.schemas import SHEETS, UPDATES_TABLE


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in [*(sheet.table_name for sheet in SHEETS), UPDATES_TABLE]:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    return run_sql(build_sql_statement(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance to allow for summation error.
    """
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs: {actual_col.to_pylist()[:20]}"


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    exact_cols = {
        name: c for name, c in columns.items() if not pa.types.is_floating(c.type)
    }
    rounded_cols = {
        name: pc.round(c, 7) for name, c in columns.items() if name not in exact_cols
    }
    sort_keys = pa.table({**exact_cols, **rounded_cols})
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(indices)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if a single column is requested."""
    rows = [tuple(row[name] for name in columns or df.columns) for row in df.collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
