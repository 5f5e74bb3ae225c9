"""Reference SQL definitions of the results over the raw tables, in DuckDB's dialect.

Each ``sql/<name>.sql`` next to a plan defines one result as simply as possible, without optimizing
for scale, and may reference other definitions by name. Tests validate the Spark plans against them.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("**/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_sql_statement(name: str, existing_tables: Collection[str] = ()) -> str:
    """Build the query for the named result, with its dependencies as CTEs in topological order.

    Dependencies listed in ``existing_tables`` are omitted and must already exist as tables.
    """
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[current])
            dependencies[current] = [
                source
                for source in sources
                if source in _load_sql_files().keys() - existing_tables
            ]
            pending += dependencies[current]
    ctes = (
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
