"""Bit-packed storage for a tokenised corpus, using the minimum bit width for the vocabulary.

A store is a directory of two Parquet tables, so that Spark commits it safely to any file system:

``blocks``
    Whole documents in ascending id order, a few megabytes per row. ``bits`` holds the packed token
    ids, ``width`` bits each, least significant bit first. ``doc_ids`` and ``offsets`` locate each
    document within the block, and ``first_token`` is the block's offset within its ``part``.
``parts``
    The global token offset of each partition. It is written last and marks the store as complete.

Token ``t`` of a block starts at bit ``t * width``, so any range can be unpacked independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlake.llm.support.arrays import binary_array, lengths_to_offsets, slice_batches
from herdlake.llm.support.corpus import select_texts
from herdlake.llm.support.execution import (
    Batches,
    Columns,
    low_resource_settings,
    map_batches,
    partition_by_range,
)
from herdlake.llm.support.tokenizer import ID_DTYPE, load_encoder
from herdlake.session import report_frame
from herdlake.sources import files

BLOCK_TEXT_BYTES = 2 << 20
# Readers load one row group at a time and use row group statistics to skip the others.
_ROW_GROUP_BYTES = 8 << 20
_BLOCKS_SCHEMA = (
    "part int, first_token long, n_tokens long, first_doc long, last_doc long, width int,"
    " doc_ids array<long>, offsets array<long>, bits binary"
)
_PARTS_SCHEMA = "part int, part_start long, part_tokens long"
# A group of eight ids is byte-aligned at any bit width.
_LANES = 8


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack the ids into ``width`` bits each, where ``width`` is between 1 and 32."""
    groups = np.pad(ids, (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((len(groups), width), np.uint8)
    for lane in range(_LANES):
        byte, bit = divmod(lane * width, 8)
        shifted = (
            (groups[:, lane].astype("<u8") << np.uint64(bit))
            .view(np.uint8)
            .reshape(-1, 8)
        )
        for i in range((bit + width + 7) // 8):
            packed[:, byte + i] |= shifted[:, i]
    return packed.reshape(-1)[: (len(ids) * width + 7) // 8].tobytes()


def unpack_bits(bits: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at positions ``[start, stop)``, reading only the bytes for that range."""
    first_group = start // _LANES
    n_groups = -(-stop // _LANES) - start // _LANES
    packed = np.frombuffer(bits, np.uint8)[
        first_group * width : (first_group + n_groups) * width
    ]
    padded = np.pad(packed, (0, width + 8))
    ids = np.empty((n_groups, _LANES), ID_DTYPE)
    for lane in range(_LANES):
        byte, bit = divmod(lane * width, 8)
        words = np.ndarray(n_groups, "<u8", padded, byte, (width,))
        ids[:, lane] = (words >> np.uint64(bit)) & np.uint64((1 << width) - 1)
    return ids.reshape(-1)[start - first_group * _LANES : stop - first_group * _LANES]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> TokenStore:
    """Tokenise the documents, append ``end_id`` to each, and write them to a new directory.

    Empty text encodes to just ``end_id``. Text that exceeds the block size gets its own block. Rows
    with duplicate ids are all written, ordered by text.

    Null text is treated as empty, rows with a null id are dropped, other columns are ignored, and
    empty input produces an empty store.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit 32 unsigned bits")
    spark = docs.sparkSession
    sorted_docs = partition_by_range(select_texts(docs), "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encode = partial(
        _encode_blocks, path=tokenizer_path, end_id=end_id, text_bytes=block_text_bytes
    )
    write_options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    store = TokenStore(spark, folder)
    with low_resource_settings(spark):
        blocks = map_batches(sorted_docs, encode, _BLOCKS_SCHEMA)
        blocks.write.options(**write_options).parquet(files.child(folder, "blocks"))

    # Collects only one row per task that wrote data.
    sizes = sorted(store.blocks().groupBy("part").sum("n_tokens").collect())
    starts = lengths_to_offsets([size for _, size in sizes]).tolist()
    parts = [
        (part, start, size) for (part, size), start in zip(sizes, starts, strict=False)
    ]
    report_frame(spark, parts, _PARTS_SCHEMA).coalesce(1).write.parquet(
        files.child(folder, "parts")
    )
    return store


class TokenStore:
    """Token store reader. ``ids`` columns hold little-endian uint32 values encoded as binary."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def blocks(self) -> DataFrame:
        return self.spark.read.schema(_BLOCKS_SCHEMA).parquet(
            files.child(self.folder, "blocks")
        )

    def parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(
            files.child(self.folder, "parts")
        )

    def documents(
        self, first: int = -(1 << 63), last: int = (1 << 63) - 1
    ) -> DataFrame:
        """Read the documents with ids in ``[first, last]``, or all documents by default.

        The result has columns ``doc_id``, ``start``, ``n_tokens`` and ``ids``.
        """
        blocks = self.blocks().filter(
            (F.col("last_doc") >= first) & (F.col("first_doc") <= last)
        )
        return map_batches(
            _located(blocks, self.parts()).select(
                "start", "width", "doc_ids", "offsets", "bits"
            ),
            partial(_unpack_documents, first=first, last=last),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per block."""
        parts = self.parts().filter(
            f"part_start < {stop} AND part_start + part_tokens > {start}"
        )
        min_part, max_part = parts.agg(F.min("part"), F.max("part")).first()
        blocks = _located(
            self.blocks().filter(F.col("part").between(min_part, max_part)), parts
        )
        ranges = blocks.selectExpr(
            "start",
            f"greatest({start} - start, 0) AS low",
            f"least({stop} - start, n_tokens) AS high",
            "width",
            "bits",
        )
        return map_batches(
            ranges.filter("low < high"), _unpack_token_ranges, "start long, ids binary"
        )


def _located(blocks: DataFrame, parts: DataFrame) -> DataFrame:
    joined = blocks.join(F.broadcast(parts), "part")
    return joined.withColumn("start", F.col("part_start") + F.col("first_token"))


def _encode_blocks(
    batches: Batches, path: str, end_id: int, text_bytes: int
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in slice_batches(batches, "text", text_bytes):
        encoder = load_encoder(path)
        width = max(encoder.size - 1, end_id, 1).bit_length()
        ids, offsets = encoder.encode(batch["text"], end_id)
        doc_ids = batch["doc_id"].to_numpy()
        metadata = (
            partition_id,
            token_offset,
            len(ids),
            doc_ids[0],
            doc_ids[-1],
            width,
        )
        yield [
            [value] for value in (*metadata, doc_ids, offsets, pack_bits(ids, width))
        ]
        token_offset += len(ids)


def _unpack_documents(batches: Batches, first: int, last: int) -> Iterator[Columns]:
    for batch in batches:
        for start, width, doc_id_list, offsets, bits in zip(
            *batch.columns, strict=True
        ):
            doc_ids = doc_id_list.values.to_numpy()
            low = np.searchsorted(doc_ids, first)
            high = np.searchsorted(doc_ids, last, "right")
            bounds = offsets.values.to_numpy()[low : high + 1]
            ids = unpack_bits(bits.as_buffer(), width.as_py(), bounds[0], bounds[-1])
            starts = start.as_py() + bounds[:-1]
            lengths = np.diff(bounds)
            yield doc_ids[low:high], starts, lengths, binary_array(
                ids, bounds - bounds[0]
            )


def _unpack_token_ranges(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            start, low, high, width, bits = (value.as_py() for value in row)
            yield [start + low], [unpack_bits(bits, width, low, high).tobytes()]
