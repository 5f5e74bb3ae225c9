"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from herdlake.llm import queries
from herdlake.llm.randomness import ENCODINGS, run_randomness_tests, infer_encoding
from herdlake.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    benjamini_hochberg_cutoff,
)
from tests.llm.texts import EDGE_CASE_ROWS


def random_token(seed, encoding, length):
    return "".join(random.Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


def pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [20, 64])
def test_random_string_rejection_rate_is_near_significance_level(encoding, length):
    p_values = run_randomness_tests(
        [random_token(seed, encoding, length) for seed in range(2000)], encoding
    )
    assert np.mean(p_values < 0.05) < 0.075 and np.mean(p_values < 0.01) < 0.02


@pytest.mark.parametrize(
    "token",
    [
        "0123456789abcdef0123456789abcdef",
        "0f1e2d3c4b5a69780f1e2d3c4b5a6978",
        "AbstractSingletonProxyFactoryBeanTest",
        "x7x7x7x7x7x7x7x7x7x7x7x7",
        "000000000000000000000000",
    ],
)
def test_structured_strings_fail_randomness_tests(token):
    assert run_randomness_tests([token], infer_encoding(token))[0] < 0.001


def test_benjamini_hochberg_steps_up_past_p_value_above_its_threshold():
    assert benjamini_hochberg_cutoff({0.03: 1, 0.035: 8, 0.9: 1}, rate=0.05) == 0.035
    assert benjamini_hochberg_cutoff({0.03: 1, 0.9: 9}, rate=0.05) == 0


def test_sample_documents(spark, medium_dir):
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.secret_findings(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = pattern_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert [
            s for s in row.spans.split(",") if not s.startswith("random")
        ] == serialized.split(",")


def test_patterns_use_code_point_offsets_and_ignore_short_matches(documents):
    texts = [
        "🙂 PassWord = 'hunter22' token=short api_key:abcdef",
        "token=abc secret=token=abcdefg ſecret=abcdefg",
        "AKIA" + "A" * 16 + " AKIA" + "A" * 15,
        "0" * 23 + " g" + "0" * 24 + " secret=" + "1" * 30,
    ]
    rows = sorted(find_secrets(documents(list(enumerate(texts)))).collect())
    assert [list(map(tuple, row.spans)) for row in rows] == list(
        map(pattern_spans, texts)
    )


def test_detects_standalone_keys_and_ignores_identifiers(documents):
    key_texts = [
        f"use {random_token(n, 'base62', 24 + n % 20)} here" for n in range(200)
    ]
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft and a-very-long-hyphenated-phrase",
        "call getDefaultInstanceForTypeName in /usr/share/documentation/index",
        "MAXIMUM_NUMBER_OF_RETRIES 31415926535897932384626 ------------------------",
    ]
    rows = sorted(
        find_secrets(documents(list(enumerate(key_texts + benign_texts)))).collect()
    )
    assert sum(bool(row.spans) for row in rows[:200]) >= 196
    assert not any(row.spans for row in rows[200:])


def test_detects_keys_in_tokens_with_mixed_separators(documents):
    # The keys and URLs are fake.
    key = random_token(1, "base62", 32)
    cases = [
        ("é https://example.com/api-v2/{}/items", key),
        ("https://example.com/hooks/{}", f"{key[:16]}-{key[16:]}"),
        ("q=my_key+{0}+{0}", key),
        ("key_{}", f"{key[:10]}/{key[10:22]}+{key[22:]}"),
        ("https://example.com/user-guide/a-very-long-hyphenated-phrase/part_2", key),
    ]
    texts = [template.format(secret) for template, secret in cases]
    docs_df = documents(list(enumerate(texts)))
    assert [
        list(map(tuple, row.spans)) for row in sorted(find_secrets(docs_df).collect())
    ] == [
        [("random", *match.span()) for match in re.finditer(re.escape(secret), text)]
        for text, (_, secret) in zip(texts, cases, strict=True)
    ]
    redacted_texts = [row.text for row in sorted(redact_secrets(docs_df).collect())]
    assert redacted_texts == [template.format("[SECRET]") for template, _ in cases]


def test_base64_key_overlapping_long_segment_is_fully_redacted(documents):
    # The keys are fake.
    key = random_token(1, "base62", 32)
    texts = [
        f"deploy-key_{key[:10]}/{key[10:22]}+{key[22:]}",
        f"key_{key[:22]}/{key[22:]}",
    ]
    redacted_rows = redact_secrets(documents(list(enumerate(texts)))).collect()
    assert [row.text for row in redacted_rows] == ["[SECRET]"] * 2


def test_redaction_merges_overlapping_spans_and_preserves_other_rows(documents):
    texts = [
        *EDGE_CASE_ROWS,
        (9, f"é token={random_token(1, 'hex', 40)} and AKIA{'Q' * 16}."),
    ]
    docs_df = documents(texts, n_chars=pa.array([None] * len(texts), pa.int64()))
    redacted_df = redact_secrets(docs_df, length_column="n_chars")
    *other_rows, redacted_row = redacted_df.collect()
    assert redacted_df.dtypes == docs_df.dtypes and other_rows == docs_df.collect()[:-1]
    assert (redacted_row.text, redacted_row.n_chars) == ("é [SECRET] and [SECRET].", 24)


def test_empty_table(documents):
    assert find_secrets(documents([])).collect() == []
