"""Queries that run each corpus operator on a folder of tables with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.llm.exact_dedup import find_exact_duplicates
from herdlake.llm.jaccard_join import cluster_near_duplicates
from herdlake.llm.packing import chunk_documents, pack_chunks
from herdlake.llm.quality import classify_quality, select_trusted_ids
from herdlake.llm.repeats import remove_duplicate_substrings
from herdlake.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from herdlake.llm.sentence_pieces import encode_documents
from herdlake.llm.sharding import assign_shards
from herdlake.llm.support.corpus import read_table, sanitised_text
from herdlake.llm.support.tokenizer import resolve_vocabulary_path
from herdlake.llm.token_store import write_token_store
from herdlake.llm.voronoi_search import quantise, top_inner_products
from herdlake.sources.workspace import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of near-equal byte size."""
    checksum = F.crc32(sanitised_text().cast("binary")).alias("text_crc32")
    assignments = assign_shards(
        read_table(spark, folder, "documents"), shards=8, carry=[checksum]
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def dropout_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Encode documents as SentencePiece ids with BPE dropout and report whether they round-trip."""
    encoded = encode_documents(
        read_table(spark, folder, "documents"),
        resolve_vocabulary_path(SENTENCEPIECE_MODEL),
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "lossless", "ids"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as counts by kind and spans formatted as kind:start:end."""

    def format_spans(spans_expr: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    def count_spans(kind: str) -> Column:
        return F.expr(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_spans(kind) for kind, *_ in PATTERNS),
        F.sha2(
            format_spans(f"filter(spans, s -> s.kind != '{RANDOM_KIND}')"), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(RANDOM_KIND),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and summarise what each document loses and retains.

    Passages of over 50 words shared with another document are also counted, regardless of their
    byte length.
    """
    docs = read_table(spark, folder, "documents")
    return remove_duplicate_substrings(docs, window=400, passage_words=51).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (words, p) -> words + p.end - p.start) AS n_shared_words",
        "size(passages) > 0 AS has_shared_passage",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding itself."""
    vector = quantise(F.col("embedding"), scale=256).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its canonical copy, the exact duplicate with the largest id."""
    duplicates = find_exact_duplicates(
        read_table(spark, folder, "documents"), keep="largest"
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model of the trusted documents."""
    trusted_ids = select_trusted_ids(read_table(spark, folder, "labels"))
    return classify_quality(read_table(spark, folder, "documents"), trusted_ids)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates linked by Jaccard similarity of at least 0.9 on 3-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), words=3, threshold=0.9
    )


def stored_tokens(
    spark: SparkSession, folder: str, store_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read it back and summarise each document."""
    docs = read_table(spark, folder, "documents")
    output_dir = store_dir or new_folder(spark, "tokens")
    token_store = write_token_store(
        docs, output_dir, resolve_vocabulary_path(BYTE_TOKENIZER), end_id=0
    )
    return token_store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence, offset and checksum of every document chunk."""
    docs = read_table(spark, folder, "documents")
    chunks = chunk_documents(
        docs, resolve_vocabulary_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
