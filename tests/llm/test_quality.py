import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from herdlake.llm import queries
from herdlake.llm.kneser_ney import FALLBACK_DISCOUNTS, estimate_discounts, train_model
from herdlake.llm.quality import classify_quality, drop_low_quality
from herdlake.llm.support import corpus
from herdlake.llm.support.corpus import select_texts
from herdlake.llm.support.execution import estimate_input_bytes
from herdlake.llm.word_classes import (
    BOUNDARY_TOKEN,
    SHAPE_TOKEN_OFFSET,
    REPEAT_TOKEN_OFFSET,
    WORD_TOKEN_OFFSET,
    get_shape_ids,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    normalize_rows,
    generate_text,
)


class ReferenceLanguageModel:
    """Dictionary-based reference implementation of the interpolated Kneser-Ney recursion."""

    def __init__(self, texts, order):
        word_counts = Counter(word for text in texts for word in text.encode().split())
        self.words = {word for word in word_counts if word_counts[word] > 1}
        self.order = order
        self.tokens = [*range(WORD_TOKEN_OFFSET), *self.words]
        n_singletons = len(word_counts) - len(self.words)
        self.members = dict.fromkeys(
            range(SHAPE_TOKEN_OFFSET, WORD_TOKEN_OFFSET), n_singletons + 1
        )
        self.followers = defaultdict(Counter)
        self.discounts = {}
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            counts_of_counts = Counter(ngram_counts.values())
            self.discounts[size] = estimate_discounts(
                np.array([counts_of_counts[n] for n in (1, 2, 3, 4)])
            )
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def grams(self, text):
        words, tokens = text.encode().split(), []
        for i, shape_id in enumerate(
            get_shape_ids(pa.array(words, pa.string())).tolist()
        ):
            if i > 1 and words[i] == words[i - 1] == words[i - 2]:
                tokens.append(REPEAT_TOKEN_OFFSET + shape_id)
            else:
                tokens.append(
                    words[i]
                    if words[i] in self.words
                    else SHAPE_TOKEN_OFFSET + shape_id
                )
        padded = (BOUNDARY_TOKEN,) * (self.order - 1) + (*tokens, BOUNDARY_TOKEN)
        return [padded[i : i + self.order] for i in range(len(tokens) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.tokens)
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.followers.get(ngram[:-1])
        if not next_word_counts:
            return lower_order_prob
        discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in next_word_counts.items()
        }
        return (
            next_word_counts[ngram[-1]]
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * lower_order_prob
        ) / next_word_counts.total()

    def log_perplexity(self, text):
        probs = [
            self.probability(ngram) / self.members.get(ngram[-1], 1)
            for ngram in self.grams(text)
        ]
        return np.mean([-math.log(prob) for prob in probs])


def generate_skewed_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 60))
    )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(np.array([60, 20, 10, 5])) == pytest.approx(
        [0, 0.6, 1.1, 1.8]
    )
    assert estimate_discounts(np.array([9, 0, 0, 0])).tolist() == [
        0,
        *FALLBACK_DISCOUNTS,
    ]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_scores_match_reference_model(documents, order):
    train_rows = [(n, generate_skewed_text(n)) for n in range(150)]
    eval_rows = [
        *EDGE_CASE_ROWS[:-1],
        *((n, generate_skewed_text(n)) for n in range(140, 170)),
    ]
    model = train_model(
        select_texts(documents(train_rows)), order, tokens_per_shard=300
    )
    reference = ReferenceLanguageModel([text for _, text in train_rows], order)
    assert order == 2 or model.layout.parts.max() > 1
    assert model.counts.count() > 3 and model.layout.replicas.max() > 1

    context = reference.grams("w1 w2 w1")[2][:-1]
    assert sum(
        reference.probability((*context, token)) for token in reference.tokens
    ) == pytest.approx(1)
    assert sorted(model.score(select_texts(documents(eval_rows))).collect()) == [
        (
            doc_id,
            len(text.encode().split()),
            pytest.approx(reference.log_perplexity(text), abs=1e-3),
        )
        for doc_id, text in sorted(normalize_rows(eval_rows))
    ]


def test_vocabulary_includes_every_word_seen_twice(documents):
    lines = [
        " ".join(f"w{n:05}" for n in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    model = train_model(select_texts(documents(list(enumerate(lines * 2)))))
    # Deliberately corrupted inputs: the last line reversed, and out-of-vocabulary words of the
    # same shape.
    eval_texts = [
        lines[-1],
        " ".join(reversed(lines[-1].split())),
        lines[-1].replace("w", "q"),
    ]
    rows = sorted(
        model.score(select_texts(documents(list(enumerate(eval_texts))))).collect()
    )
    original_score, reversed_score, oov_score = scores = [
        row.log_perplexity for row in rows
    ]
    assert original_score + 5 < reversed_score < oov_score
    reference = ReferenceLanguageModel(lines * 2, order=3)
    assert scores == pytest.approx(
        [reference.log_perplexity(text) for text in eval_texts], abs=1e-3
    )


def test_scores_do_not_depend_on_number_of_passes(spark, sample_dir):
    texts_df = select_texts(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    model = train_model(texts_df.filter("doc_id % 2 = 0"))
    multi_pass_df = model.score(
        texts_df, bytes_per_pass=estimate_input_bytes(texts_df) // 2
    )
    assert sorted(multi_pass_df.collect()) == sorted(model.score(texts_df).collect())


def test_accuracy_on_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    predictions_df = classify_quality(
        docs_df, labels_df.filter("quality = 1 AND doc_id % 3 != 0")
    )
    held_out_rows = predictions_df.join(
        labels_df.filter("quality = 0 OR doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert np.mean([row.keep for row in held_out_rows if row.quality]) >= 0.97
    assert np.mean([row.keep for row in held_out_rows if not row.quality]) <= 0.1


def test_classifies_every_sample_document(spark, sample_dir, sample_texts):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == [doc_id for doc_id, _ in sample_texts]
    assert all(row.keep == (row.perplexity <= row.max_perplexity) for row in rows)


def test_perplexity_threshold_is_per_language(documents, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 10)
    texts = [
        (n, generate_text(n, 80, vocabulary=30 if n % 2 else 600)) for n in range(500)
    ]
    langs = ["plain" if n % 2 else None for n in range(500)]
    texts += [(n, generate_text(n, 80, vocabulary=600)) for n in (500, 501, 502)]
    docs_df = documents(texts, lang=[*langs, "plain", None, "unheard"])
    predictions_df = classify_quality(docs_df, docs_df.filter("doc_id < 500")).filter(
        "doc_id >= 500"
    )
    assert [row.keep for row in sorted(predictions_df.collect())] == [False, True, True]


def test_rejects_noisy_text_above_twice_the_quantile_and_keeps_clean_text(documents):
    clean_rows = [(n, generate_text(n, 80, vocabulary=30)) for n in range(400)]
    # Deliberately corrupted inputs: an increasing number of words is replaced with synthetic ones.
    corrupted_rows = [
        (400 + n, replace_random_words(generate_text(n, 200, vocabulary=30), n, n))
        for n in range(60)
    ]
    docs_df = documents(clean_rows + corrupted_rows)
    trusted_df = docs_df.filter("doc_id < 300")
    quantile = classify_quality(docs_df, trusted_df, headroom=1).first().max_perplexity
    rows = classify_quality(docs_df, trusted_df).collect()
    borderline_keep_flags = [
        row.keep for row in rows if 2 * quantile < row.perplexity < 3 * quantile
    ]
    assert borderline_keep_flags and not any(borderline_keep_flags)
    assert all(row.keep for row in rows if row.doc_id < 400)


def test_empty_trusted_set_drops_only_blank_documents(documents):
    docs_df = documents(EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(docs_df, docs_df.limit(0))
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        -7,
        4,
        4,
        5,
        8,
        2**62,
    ]


def test_empty_table(documents):
    assert classify_quality(documents([]), documents(EDGE_CASE_ROWS)).collect() == []
