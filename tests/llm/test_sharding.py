import itertools
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from herdlake.llm import queries
from herdlake.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from herdlake.session import report_frame
from tests.llm.texts import EDGE_CASE_ROWS, normalize_rows


def min_shard_capacity(sizes, shards):
    offsets = [0, *itertools.accumulate(sizes)]

    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return offsets[-1] - offsets[start]
        return min(
            max(
                offsets[split] - offsets[start],
                min_capacity(split, remaining_shards - 1),
            )
            for split in range(start, len(offsets))
        )

    return min_capacity(0, shards)


def check_shard_assignment(rows, texts, shards):
    text_by_id, sizes = dict(texts), Counter()
    for _, text in sorted(texts):
        sizes[text] += len(text.encode()) + 1
    assert sorted(row.doc_id for row in rows) == sorted(doc_id for doc_id, _ in texts)

    shard_by_text = {}
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.doc_id, row.slot)):
        assert shard_by_text.setdefault(text_by_id[row.doc_id], row.shard) == row.shard
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert list(shard_by_text.values()) == sorted(shard_by_text.values())
    assert max(shard_sizes.values()) == min_shard_capacity(
        tuple(sizes.values()), shards
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return shard_sizes


@pytest.mark.parametrize("seed", range(3))
def test_boundaries_are_optimal_when_search_starts_from_two_cells(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, rng.choice([3, 50, 50, 2000])) for _ in range(400)]
    end_offsets = list(itertools.accumulate(sizes))
    boundaries = find_minimax_boundaries(
        report_frame(spark, zip(end_offsets), "end long"), shards=5, cell_bits=1
    )
    assert set(boundaries) <= set(end_offsets) and boundaries[-1] == end_offsets[-1]
    assert max(
        b - a for a, b in itertools.pairwise([0, *boundaries])
    ) == min_shard_capacity(sizes, 5)


def test_sample_documents(spark, sample_dir, sample_texts):
    assignments_df = queries.document_shards(spark, sample_dir)
    rows = assignments_df.collect()
    assert sorted(check_shard_assignment(rows, sample_texts, 8)) == list(range(8))
    expected = {doc_id: zlib.crc32(text.encode()) for doc_id, text in sample_texts}
    assert {row.doc_id: row.text_crc32 for row in rows} == expected


def test_large_duplicate_group_is_not_split_and_no_shard_is_empty(documents):
    texts = [(n, "copy" * 20 if n % 3 == 0 else f"text {n}") for n in range(1, 90)]
    rows = assign_shards(documents(texts), 4).collect()
    assert sorted(check_shard_assignment(rows, texts, 4)) == [0, 1, 2, 3]


def test_edge_case_rows_with_more_shards_than_groups(documents):
    check_shard_assignment(
        assign_shards(documents(EDGE_CASE_ROWS), 12).collect(),
        normalize_rows(EDGE_CASE_ROWS),
        12,
    )


def test_empty_table(documents):
    assert assign_shards(documents([]), 8).collect() == []


def test_written_shards_contain_all_documents(spark, documents, tmp_path):
    write_shards(documents(EDGE_CASE_ROWS), 2, str(tmp_path / "shards"))
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text").collect()
    )
    assert sorted(normalize_rows(written_rows)) == sorted(
        normalize_rows(EDGE_CASE_ROWS)
    )
