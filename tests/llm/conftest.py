from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from herdlake.llm.queries import BYTE_TOKENIZER
from herdlake.llm.support.tokenizer import resolve_vocabulary_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size group shard slot block key content spans row masked keep salt length digest".split()


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) pairs.

    The result has up to three partitions and extra columns that collide with internal names.
    """

    def make_documents_df(rows, **columns):
        data = {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array(["x"] * len(rows), pa.string())
                for name in ["lang", *CONFLICTING_COLUMN_NAMES]
            },
            **columns,
        }
        return spark.createDataFrame(pa.table(data)).coalesce(3)

    return make_documents_df


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_vocabulary_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a function that encodes text to token IDs directly, without special tokens."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
