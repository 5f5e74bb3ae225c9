"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed to shared storage as
Parquet, so losing an executor never requires recomputing more than part of one stage.

Every stage processes texts of any length without truncation, treats null text as empty, and returns
an empty DataFrame for empty input. The first four pass through all columns, regardless of name.
Every stage except the secret scan drops rows with a null id. The first stage drops texts with no
words, and the second removes duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdlake.llm.exact_dedup import drop_exact_duplicates
from herdlake.llm.jaccard_join import drop_near_duplicates
from herdlake.llm.packing import chunk_documents, pack_chunks
from herdlake.llm.quality import drop_low_quality, select_trusted_ids
from herdlake.llm.queries import BYTE_TOKENIZER, END_OF_DOCUMENT, SEQUENCE_TOKENS
from herdlake.llm.secret_scan import redact_secrets
from herdlake.llm.support.corpus import read_table
from herdlake.llm.support.execution import checkpoint_to_storage
from herdlake.llm.support.tokenizer import resolve_vocabulary_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score poorly under a language model trained on trusted documents."""
    return drop_low_quality(
        docs, select_trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, if present, for the modified texts."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each chunk and its position in a packed training sequence."""
    chunks = chunk_documents(
        docs, resolve_vocabulary_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
