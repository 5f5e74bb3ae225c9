import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from herdlake.llm import queries
from herdlake.llm.support.tokenizer import (
    Encoder,
    load_encoder,
    resolve_vocabulary_path,
)
from herdlake.llm.token_store import pack_bits, unpack_bits, write_token_store
from tests.llm.texts import EDGE_CASE_ROWS, normalize_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "é",
    "梦",
    "a",
    "7",
    ".",
]


def unpack_token_ids(content):
    return np.frombuffer(content, "<u4").tolist()


@given(st.data(), st.integers(1, 32))
def test_bit_packing_is_contiguous_and_any_slice_round_trips(data, width):
    ids = data.draw(st.lists(st.integers(0, 2**width - 1), max_size=40))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    packed = pack_bits(np.array(ids, np.uint32), width)
    expected = sum(value << i * width for i, value in enumerate(ids))
    assert packed == expected.to_bytes((len(ids) * width + 7) // 8, "little")
    assert unpack_bits(packed, width, start, stop).tolist() == ids[start:stop]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer_path, plain_ids, texts):
    ids, offsets = load_encoder(tokenizer_path).encode(pa.array(texts), end_id=2)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*plain_ids(text), 2] for text in texts
    ]


def test_tokenizer_with_normalizer_encodes_full_text():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    text = "Two  WORDS\nand more"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder(path).encode(pa.array([text]), end_id=0)[0].tolist() == [
        *expected,
        0,
    ]


def test_sample_documents(spark, sample_dir, sample_texts, plain_ids):
    expected, start = [], 0
    for doc_id, text in sample_texts:
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.stored_tokens(spark, sample_dir).collect()) == expected


def test_round_trip_and_random_access(documents, tokenizer_path, plain_ids, tmp_path):
    texts = EDGE_CASE_ROWS + [(n, generate_text(n, 40)) for n in range(20, 60)]
    end_id = 70_000
    store = write_token_store(
        documents(texts), str(tmp_path), tokenizer_path, end_id, 1000
    )
    expected = [
        (doc_id, [*plain_ids(text), end_id])
        for doc_id, text in sorted(normalize_rows(texts))
    ]
    stream = [token for _, ids in expected for token in ids]

    assert {row.width for row in store.blocks().select("width").collect()} == {17}
    rows = store.documents().orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == expected
    assert all(
        stream[row.start : row.start + row.n_tokens] == unpack_token_ids(row.ids)
        for row in rows
    )
    assert sorted(store.documents(25, 41).collect()) == [
        r for r in rows if 25 <= r.doc_id <= 41
    ]
    for start, stop in [
        (3, 11),
        (len(stream) - 2001, len(stream) + 5),
        (10**9, 10**9 + 1),
    ]:
        chunks = sorted(store.tokens(start, stop).collect())
        assert (
            unpack_token_ids(b"".join(chunk.ids for chunk in chunks))
            == stream[start:stop]
        )


def test_empty_store_returns_no_rows_and_rejects_overwrite(
    documents, tokenizer_path, tmp_path
):
    assert (
        write_token_store(documents([]), str(tmp_path), tokenizer_path, 0)
        .documents()
        .isEmpty()
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_store(documents(EDGE_CASE_ROWS), str(tmp_path), tokenizer_path, 0)
