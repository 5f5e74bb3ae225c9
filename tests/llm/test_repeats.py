import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from herdlake.llm import queries
from herdlake.llm.induced_sort import sort_suffixes
from herdlake.llm.repeats import remove_duplicate_substrings
from herdlake.llm.suffix_shard import SuffixShard, symbol_bytes
from herdlake.llm.support.spill import SpillAllocator
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    normalize_rows,
    generate_text,
)


def expected_rows(texts, window):
    contents = [(doc_id, text.encode()) for doc_id, text in normalize_rows(texts)]

    def hash_windows(content):
        return [
            hash(content[pos : pos + window])
            for pos in range(len(content) - window + 1)
        ]

    hash_counts = Counter(h for _, content in contents for h in hash_windows(content))
    rows = []
    for doc_id, content in contents:
        mask = bytearray(len(content))
        for pos, h in enumerate(hash_windows(content)):
            if hash_counts[h] > 1:
                mask[pos : pos + window] = b"x" * window
        kept = bytes(
            byte
            for byte, is_removed in zip(content, mask, strict=True)
            if not is_removed
        )
        rows.append(
            (doc_id, len(content), [m.span() for m in re.finditer(b"x+", mask)], kept)
        )
    return sorted(rows)


def expected_passages(texts, words):
    tokenized = [
        (doc_id, text.encode().split()) for doc_id, text in normalize_rows(texts)
    ]

    def hash_ngrams(tokens):
        return [
            hash(tuple(tokens[pos : pos + words]))
            for pos in range(len(tokens) - words + 1)
        ]

    rows_by_hash = defaultdict(set)
    for row_index, (_, tokens) in enumerate(tokenized):
        for ngram_hash in hash_ngrams(tokens):
            rows_by_hash[ngram_hash].add(row_index)
    rows = []
    for doc_id, tokens in tokenized:
        shared_mask = bytearray(len(tokens))
        for pos, ngram_hash in enumerate(hash_ngrams(tokens)):
            if len(rows_by_hash[ngram_hash]) > 1:
                shared_mask[pos : pos + words] = b"x" * words
        rows.append((doc_id, [m.span() for m in re.finditer(b"x+", shared_mask)]))
    return sorted(rows)


@pytest.fixture(scope="module")
def spill_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


@settings(deadline=None, max_examples=150)
@given(
    parts=st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=9), st.integers(1, 6)),
        max_size=6,
    ),
    cap=st.sampled_from([1, 5, 400]),
    memory_bytes=st.sampled_from([64, 1 << 20]),
)
def test_suffix_array_and_lcp_match_naive_sort(spill_folder, parts, cap, memory_bytes):
    text = [symbol for part, repeats in parts for symbol in part * repeats] + [0]
    order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    blocks = sort_suffixes(
        np.array(text), cap, SpillAllocator(spill_folder, memory_bytes)
    )
    positions, lengths = (
        np.concatenate(part).tolist() for part in zip(*blocks, strict=True)
    )
    assert positions == order and lengths == [0, *(min(length, cap) for length in lcp)]


def test_spilling_reduces_peak_memory_of_suffix_sort(spill_folder):
    text = np.append(
        np.random.default_rng(1).integers(1, 200, 400_000, np.uint16), np.uint16(0)
    )

    def profile_sort(allocator):
        tracemalloc.start()
        digest = hashlib.sha256()
        for positions, lcp in sort_suffixes(text, 50, allocator):
            digest.update(np.stack([positions, lcp], axis=1))
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return digest.digest(), peak

    in_memory_digest, in_memory_peak = profile_sort(SpillAllocator(None, 1 << 18))
    spilled_digest, spilled_peak = profile_sort(SpillAllocator(spill_folder, 1 << 18))
    assert spilled_digest == in_memory_digest and spilled_peak < in_memory_peak / 5


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(st.text("\x00aÿ", min_size=1, max_size=40), min_size=1, max_size=5),
    window=st.integers(1, 12),
    memory_bytes=st.sampled_from([64, 1 << 20]),
)
def test_shard_with_all_phases_finds_every_duplicate_window(
    spill_folder, texts, window, memory_bytes
):
    contents = [text.encode() for text in [*texts, texts[0][1:] + texts[-1]]]
    windows = {
        (key, pos): content[pos : pos + window]
        for key, content in enumerate(contents)
        for pos in range(len(content) - window + 1)
    }
    window_counts = Counter(windows.values())

    shard = SuffixShard(window, SpillAllocator(spill_folder, memory_bytes))
    phases = (1 << symbol_bytes(window)) - 1
    for key, content in enumerate(contents):
        shard.add(
            pa.record_batch({"key": [key], "content": [content], "phases": [phases]})
        )
    actual = {
        (key, pos)
        for keys, starts, counts in shard.repeats()
        for key, start, count in zip(keys.to_pylist(), starts, counts, strict=True)
        for pos in range(start, start + count)
    }
    assert actual == {
        loc for loc, content in windows.items() if window_counts[content] > 1
    }


def test_duplicate_spans_are_byte_exact_at_every_alignment(documents):
    texts = [
        f"{'<' * shift}{generate_text(length * 10 + shift, 120)[:length]}{suffix}"[
            start:
        ]
        for length in range(398, 406)
        for shift in range(5)
        for suffix, start in (("(" * 9, 0), (")" * 7, shift))
    ]
    texts = list(enumerate(texts))
    rows = sorted(remove_duplicate_substrings(documents(texts)).collect())
    assert rows == expected_rows(texts, 400)
    assert {row.n_bytes - len(row.kept) for row in rows} == {0, *range(400, 406)}


def test_sample_documents(spark, sample_dir, sample_texts):
    passage_stats = {
        doc_id: (sum(end - start for start, end in passages), bool(passages))
        for doc_id, passages in expected_passages(sample_texts, 51)
    }
    expected = [
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        + passage_stats[doc_id]
        for doc_id, size, spans, kept in expected_rows(sample_texts, 400)
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == expected


def test_reports_shared_passage_over_fifty_words_even_if_too_short_to_remove(
    spark, documents, tmp_path
):
    over_limit = generate_text(1, 51)
    at_limit = generate_text(2, 50)
    within_doc = generate_text(3, 51)
    texts = [
        f"a {over_limit} b",
        f"c\n{over_limit}",
        f"d {at_limit} e",
        f"f {at_limit} g",
        f"{within_doc} h {within_doc}",
    ]
    documents(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in rows] == [0] * 5
    assert [row.n_shared_words for row in rows] == [51, 51, 0, 0, 0]
    assert [row.has_shared_passage for row in rows] == [True, True, False, False, False]


@pytest.mark.parametrize(("words", "partitions"), [(1, 3), (5, 1), (5, 7)])
def test_shared_passages_match_brute_force_within_and_across_blocks(
    documents, words, partitions
):
    passage = generate_text(1, 12)
    phrase = generate_text(2, 6)
    texts = [
        f"{generate_text(n, 4)} {passage[: 2 * n]}\t\n{generate_text(n + 50, 4)}"
        for n in range(10, 40)
    ]
    texts += [replace_random_words(generate_text(70, 60), n, 4) for n in range(4)]
    texts += [generate_text(n, 30, vocabulary=3) for n in range(6)]
    texts += [f"{phrase} " * 4, phrase, "la " * 40]
    texts = [
        *enumerate(texts, 10),
        *EDGE_CASE_ROWS,
        (4, f"another text with this id {passage}"),
    ]
    docs_df = documents(texts).repartition(partitions)
    rows = remove_duplicate_substrings(docs_df, passage_words=words).collect()
    assert sorted((row.doc_id, row.passages) for row in rows) == expected_passages(
        texts, words
    )
    assert sorted(row[:4] for row in rows) == expected_rows(texts, 400)


def test_shared_passages_handle_invalid_utf8(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    texts = [(1, b"a \xff b c"), (2, b"d a \xff b"), (3, b"a \xfe b")]
    docs_df = spark.createDataFrame(texts, "doc_id long, text binary")
    rows = sorted(remove_duplicate_substrings(docs_df, passage_words=3).collect())
    assert [row.passages for row in rows] == [[(0, 3)], [(1, 4)], []]


@pytest.mark.parametrize("texts", [[], [(1, None), (2, ""), (3, " ")]])
def test_texts_without_words_share_no_passages(documents, texts):
    rows = remove_duplicate_substrings(documents(texts), passage_words=51).collect()
    assert [row.passages for row in rows] == [[]] * len(texts)


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(40, 1 << 20), (40, 400), (7, 20_000)]
)
def test_spans_match_brute_force_even_with_skewed_anchors(
    documents, window, shard_bytes
):
    rng = random.Random(window)
    passage = generate_text(1, 30)
    texts = [
        f"{generate_text(n, 9)}{passage[: rng.randint(38, 90)]}{generate_text(-n, 9)}"
        for n in range(2, 60)
    ]
    texts += [replace_random_words(generate_text(70, 150), n, 4) for n in range(6)]
    texts += [
        "a" * 40,
        "b" * 41,
        "c" * 900,
        "déjà " * 30,
        "xyz" * 14 + "x",
        passage[:39],
        passage[:40],
    ]
    texts += ["".join(rng.choices("01", [9, 1], k=300)) for _ in range(6)]
    texts = [*enumerate(texts, 10), *EDGE_CASE_ROWS[: None if window > 7 else -1]]
    texts.append((9, EDGE_CASE_ROWS[-1][1][131_000:131_200]))
    rows = remove_duplicate_substrings(documents(texts), window, shard_bytes).collect()
    assert sorted(rows) == expected_rows(texts, window)


def test_empty_table(documents):
    assert remove_duplicate_substrings(documents([])).collect() == []
