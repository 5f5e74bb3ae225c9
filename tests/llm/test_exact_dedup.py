import hashlib
from collections import defaultdict

import duckdb
import pytest

from herdlake.definitions import build_sql_statement
from herdlake.llm import queries
from herdlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from herdlake.session import fallback_settings
from tests.llm.texts import EDGE_CASE_ROWS, normalize_rows


def expected_rows(texts, select_canonical_id):
    groups = defaultdict(list)
    for doc_id, text in normalize_rows(texts):
        groups[text.encode().lower()].append(doc_id)
    return sorted(
        (
            doc_id,
            select_canonical_id(ids),
            len(ids),
            i == ids.index(select_canonical_id(ids)),
            hashlib.sha256(content).digest(),
        )
        for content, ids in groups.items()
        for i, doc_id in enumerate(ids)
    )


def test_sample_documents_match_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(build_sql_statement("exact_copy_groups")).fetchall()
    assert sorted(queries.exact_copies(spark, medium_dir).collect()) == sorted(expected)


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_large_duplicate_group_is_merged_across_range_partitions(
    spark, documents, keep, pick
):
    header = "The same long licence header opens every one of these texts. "
    texts = [(n, header + ("flood" if n % 3 else str(n % 50))) for n in range(100, 700)]
    texts += [*EDGE_CASE_ROWS, (9, "É"), (10, "é")]
    with fallback_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(
            find_exact_duplicates(documents(texts), keep).collect()
        ) == expected_rows(texts, pick)


def test_dedup_preserves_columns_and_keeps_one_row_per_group(documents):
    docs_df = documents(EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [-7, 1, 3, 4, 8, 2**62]


def test_empty_table(documents):
    assert find_exact_duplicates(documents([])).collect() == []
