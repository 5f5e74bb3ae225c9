"""Classify document quality by perplexity under a language model trained on trusted text.

One in five trusted documents is held out of training to estimate the perplexity of unseen good
text. Each language's threshold is twice a high quantile of its held-out perplexities.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlake.llm.kneser_ney import NGRAM_ORDER, train_model
from herdlake.llm.support.corpus import (
    select_with_id,
    filter_by_ids,
    select_texts,
    exclude_ids,
)
from herdlake.llm.support.execution import checkpoint_to_storage
from herdlake.operators.joins import lookup_join

QUANTILE = 0.99
# Multiplier applied to the quantile so the threshold covers the remaining tail of good text.
HEADROOM = 2.0
# Languages with fewer held-out documents fall back to the highest threshold of any language.
MIN_EXAMPLES = 30
_NUM_FOLDS = 5
# Round log perplexities up to this many bins per nat to bound the percentile aggregation state.
_BINS_PER_NAT = 100


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = QUANTILE,
    headroom: float = HEADROOM,
    order: int = NGRAM_ORDER,
) -> DataFrame:
    """Compare each document's perplexity with the threshold for its language.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``max_perplexity`` and ``keep``.

    ``trusted_ids`` identifies known-good documents, all of which are used. A null ``lang`` is
    treated as a separate language. Texts with no words are always rejected. If no trusted document
    is held out, there is no threshold and all other texts are kept. Duplicate rows are scored
    separately and, if trusted, counted each time.

    Null text is treated as empty, rows with a null id are dropped, other columns are ignored, and
    empty input returns no rows.
    """
    texts = select_texts(docs, F.col("lang").cast("string").alias("lang"))
    trusted_ids = select_with_id(trusted_ids)
    model = train_model(
        filter_by_ids(texts, trusted_ids.filter(~_is_held_out())), order
    )
    scores = model.score(texts).withColumn("language", F.struct("lang"))

    held_out_scores = filter_by_ids(
        scores.filter("n_words > 0"), trusted_ids.filter(_is_held_out())
    )
    quantiles = checkpoint_to_storage(_quantiles_by_language(held_out_scores, quantile))
    reliable_quantiles = quantiles.filter(F.col("examples") >= MIN_EXAMPLES).select(
        "language", "limit"
    )
    log_threshold = F.coalesce(
        "limit", quantiles.agg(F.max("limit")).scalar()
    ) + math.log(headroom)
    within_threshold = F.coalesce(F.col("log_perplexity") <= log_threshold, F.lit(True))
    return lookup_join(
        scores, reliable_quantiles, ["language"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        "lang",
        "n_words",
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(log_threshold).alias("max_perplexity"),
        ((F.col("n_words") > 0) & within_threshold).alias("keep"),
    )


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Drop documents the classifier rejects, along with any rows that share their ids."""
    return exclude_ids(docs, classify_quality(docs, trusted_ids).filter("NOT keep"))


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled good quality and not labelled toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def _is_held_out() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_FOLDS)) == 0


def _quantiles_by_language(scores: DataFrame, quantile: float) -> DataFrame:
    """Return the row count (``examples``) and log-perplexity quantile (``limit``) per language."""
    binned_score = F.ceil(F.col("log_perplexity") * _BINS_PER_NAT) / _BINS_PER_NAT
    return scores.groupBy("language").agg(
        F.count("*").alias("examples"),
        F.percentile(binned_score, quantile).alias("limit"),
    )
