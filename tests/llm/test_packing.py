import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from herdlake.llm import queries
from herdlake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from herdlake.llm.packing_plan import solve_knapsack, plan_sequences, round_plan
from tests.llm.texts import EDGE_CASE_ROWS, normalize_rows, generate_text


def count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert list(offsets) == [0, *itertools.accumulate(lengths)][:-1]
        assert sum(lengths) <= capacity
    return len(sequences)


@given(st.lists(st.integers(0, 50), min_size=1, max_size=40))
def test_knapsack_matches_reference_dynamic_programming(prices):
    prices = [0, *prices]
    best_values = [0]
    for capacity in range(1, len(prices)):
        best_values.append(
            max(
                prices[length] + best_values[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    selected_lengths = solve_knapsack(np.array(prices, float))
    assert (
        sum(selected_lengths) < len(prices)
        and sum(prices[length] for length in selected_lengths) == best_values[-1]
    )


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=20)
)
def test_plan_satisfies_demand_exactly(demand):
    planned_counts = Counter()
    for configuration, n_sequences in plan_sequences(np.array([0, *demand])).items():
        assert 0 < sum(configuration) <= len(demand) and n_sequences > 0
        for length in configuration:
            planned_counts[length] += n_sequences
    assert [planned_counts[length + 1] for length in range(len(demand))] == demand


def test_linear_program_outperforms_greedy_on_greedy_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    assert round_plan({}, demand).total() == 11000
    assert plan_sequences(demand).total() <= 9000 * 1.01


def test_sample_documents(spark, sample_dir, sample_texts, plain_ids):
    expected = []
    for doc_id, text in sample_texts:
        token_ids = np.array([*plain_ids(text), 2], "<u4")
        boundaries = [0, *reversed(range(len(token_ids), 0, -1024))]
        for chunk_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert (
        count_sequences(rows, 1024) <= sum(row.length for row in rows) / 1024 * 1.01 + 1
    )


def test_assembled_sequences_contain_all_chunks_of_edge_case_rows(
    documents, tokenizer_path, plain_ids
):
    texts = EDGE_CASE_ROWS + [(n, generate_text(n, n)) for n in range(20, 50)]
    packed_df = pack_chunks(
        chunk_documents(documents(texts), tokenizer_path, 64, end_id=2), 64
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(count_sequences(rows, 64)))

    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(rows):
        token_ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        actual[row.doc_id] += token_ids[row.offset : row.offset + row.length].tolist()
    for doc_id, text in normalize_rows(texts):
        expected[doc_id] += [*plain_ids(text), 2]
    assert actual == expected


def test_empty_table(documents, tokenizer_path):
    assert (
        pack_chunks(
            chunk_documents(documents([]), tokenizer_path, 64, end_id=2), 64
        ).collect()
        == []
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )
