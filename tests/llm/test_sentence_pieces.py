import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from herdlake.llm import queries, sentence_pieces
from herdlake.llm.sentence_pieces import decode_documents, encode_documents, load_model
from herdlake.llm.support.tokenizer import resolve_vocabulary_path
from tests.llm.texts import EDGE_CASE_ROWS, normalize_rows

TEXT_FRAGMENTS = [
    " ",
    "   ",
    " " * 70,
    "the",
    "ation",
    "in",
    "er" * 70,
    "\n",
    "é",
    "梦",
    "🙂",
    "①",
    "==",
    "7",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_vocabulary_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def encode(model_path, texts, dropout):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, len(texts))
    return load_model(model_path).encode(pa.array(texts), keys, dropout).to_pylist()


@settings(deadline=None)
@given(texts=TEXTS)
def test_ids_match_sentencepiece_without_dropout(model_path, library, texts):
    assert encode(model_path, texts, 0) == library.encode(texts)


@settings(deadline=None, max_examples=50)
@given(texts=TEXTS, dropout=st.sampled_from([0.1, 0.5, 1]))
def test_matrix_and_heap_implementations_produce_same_ids(
    model_path, library, texts, dropout
):
    ids = encode(model_path, texts, dropout)
    assert [library.decode(sequence) for sequence in ids] == texts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sentence_pieces, "_HEIGHTS", (1,))
        assert encode(model_path, texts, dropout) == ids


def test_merges_are_skipped_at_dropout_rate(model_path):
    lengths = [len(ids) for ids in encode(model_path, ["a"] * 20_000, 0.25)]
    assert np.mean(lengths) == pytest.approx(1.25, abs=0.01)


def test_sample_documents_decode_with_sentencepiece(
    spark, sample_dir, sample_texts, library
):
    rows = sorted(queries.dropout_segmentations(spark, sample_dir).collect())
    assert [(row.doc_id, library.decode(row.ids)) for row in rows] == sample_texts
    assert all(row.lossless and row.n_pieces == len(row.ids) for row in rows)


def test_edge_cases_round_trip_and_encoding_is_deterministic_per_seed(
    documents, model_path
):
    texts = [*EDGE_CASE_ROWS, (9, "a literal ▁ mark, <s> and <0x41>")]
    encoded_df = encode_documents(documents(texts), model_path, seed=1)
    assert sorted(decode_documents(encoded_df, model_path).collect()) == sorted(
        normalize_rows(texts)
    )
    same_seed_df = encode_documents(
        documents(texts[::-1]).coalesce(1), model_path, seed=1
    )
    other_seed_df = encode_documents(documents(texts), model_path, seed=2)
    assert (
        sorted(same_seed_df.collect())
        == sorted(encoded_df.collect())
        != sorted(other_seed_df.collect())
    )


def test_decoding_handles_null_special_and_invalid_ids(spark, model_path):
    df = spark.sql(
        "VALUES (1, NULL), (2, array(1, NULL, 2)), (3, array(-1, 99999, 258)) t(doc_id, ids)"
    )
    assert sorted(decode_documents(df, model_path).collect()) == [
        (1, ""),
        (2, ""),
        (3, "�" * 3),
    ]


def test_empty_table(documents, model_path):
    assert encode_documents(documents([]), model_path).collect() == []
