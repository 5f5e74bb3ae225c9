"""Detect and redact credentials using known patterns and randomness tests.

Every long token in a key encoding is run through the ``randomness`` tests. A token is considered
safe only if the tests find structure in it. A false discovery would leak a secret, so the false
discovery rate is controlled with the Benjamini-Hochberg procedure over all tokens in the corpus.
The tests have more power on long tokens, so each encoding and length class has its own cut-off.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlake.llm.randomness import run_randomness_tests, infer_encoding
from herdlake.llm.support.corpus import sanitised_text
from herdlake.llm.support.execution import Batches, Columns, map_batches

# Known secret formats: (kind, regex, capture group, minimum length of that group).
PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"""([A-Za-z0-9+/_.=-]+))""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM_KIND = "random"
FALSE_DISCOVERY_RATE = 0.01
MASK = "[SECRET]"

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
# No encoding uses both "+/" and "-_", so if a match contains both, one pair acts as delimiters.
_URL_SAFE_PATTERN = re.compile(r"[A-Za-z0-9_-]{20,}")
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/]{20,}")
# Plain words and numbers, alone or joined together, are not treated as encoded data.
_WORD_PATTERN = r"[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++|[0-9]++"
_PLAIN_WORDS_PATTERN = re.compile(rf"[+/_-]*+(?:(?:{_WORD_PATTERN})(?:[+/_-]++|$))*+")
# P-values are rounded up to this grid for counting, making the procedure slightly conservative.
_P_VALUE_GRID = np.logspace(-15, 0, 301)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

# (encoding, length class), where the length class is the bit length of the token's length.
Stratum = tuple[str, int]
_Span = tuple[str, int, int]


class _ScoredToken(NamedTuple):
    row: int
    start: int
    end: int
    stratum: Stratum
    p_value: float


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``) for every row.

    Spans use end-exclusive code point offsets and may overlap. They are sorted by start, then by
    the order in which the kinds are declared. Null or empty text has no spans. Duplicate rows and
    rows without an id are included.

    Other columns are ignored, and empty input returns no rows.
    """
    cutoffs = fit_cutoffs(docs, rate)

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_find_secret_spans(texts, cutoffs), _SPANS_TYPE)

    return docs.select("doc_id", find_spans(sanitised_text()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rate: float = FALSE_DISCOVERY_RATE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with a single ``MASK``.

    All rows and columns are preserved, and ``length_column`` is updated to the new character count.
    Rows without secrets, including those with null text, are unchanged.
    """
    cutoffs = fit_cutoffs(docs, rate)

    @F.arrow_udf("string")
    def mask_secrets(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, _find_secret_spans(texts, cutoffs), strict=True)
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(masked, pa.string())

    masked_docs = docs.select(
        F.struct("*").alias("row"), mask_secrets(sanitised_text()).alias("masked")
    )
    column_updates = {"text": F.col("masked"), length_column: F.length("masked")}
    return masked_docs.select(
        [
            F.coalesce(column_updates.get(name, F.lit(None)), F.col("row")[name]).alias(
                name
            )
            for name in docs.columns
        ]
    )


def fit_cutoffs(
    docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> dict[Stratum, float]:
    """Return the largest p-value that marks a token as safe, per encoding and length class."""
    counts = map_batches(
        docs.select(sanitised_text().alias("text")),
        _count_p_values,
        "encoding string, length_class int, p_value double, n long",
    )
    histograms: dict[Stratum, dict[float, int]] = defaultdict(dict)
    totals = counts.groupBy("encoding", "length_class", "p_value").sum("n")
    for encoding, length_class, p_value, count in totals.collect():
        histograms[encoding, length_class][p_value] = count
    return {
        stratum: benjamini_hochberg_cutoff(histogram, rate)
        for stratum, histogram in histograms.items()
    }


def benjamini_hochberg_cutoff(histogram: Mapping[float, int], rate: float) -> float:
    """Return the Benjamini-Hochberg cut-off for a p-value histogram; 0 if none is significant."""
    p_values = np.array(sorted(histogram))
    ranks = np.cumsum([histogram[p_value] for p_value in p_values])
    return float(p_values[p_values <= rate * ranks / ranks[-1]].max(initial=0))


def _find_secret_spans(
    texts: pa.Array, cutoffs: Mapping[Stratum, float]
) -> list[list[_Span]]:
    spans_by_row: list[list[_Span]] = [[] for _ in range(len(texts))]
    for kind, pattern, group, min_length in PATTERNS:
        for row, match in _iter_matches(texts, pattern):
            if len(match[group]) >= min_length:
                spans_by_row[row].append((kind, *match.span()))
    pattern_spans = {
        (row, start, end)
        for row, spans in enumerate(spans_by_row)
        for _, start, end in spans
    }
    for row, start, end, stratum, p_value in _score_tokens(texts):
        if p_value > cutoffs.get(stratum, 0) and (row, start, end) not in pattern_spans:
            spans_by_row[row].append((RANDOM_KIND, start, end))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs. Rows are prefiltered in Arrow, much faster than in Python."""
    compiled = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _iter_candidates(token_match: re.Match) -> Iterator[re.Match]:
    """Yield the whole match if it fits an encoding, else its long parts, such as path segments."""
    if infer_encoding(token_match[0]):
        yield token_match
        return
    yield from _URL_SAFE_PATTERN.finditer(token_match.string, *token_match.span())
    # A base64 key can span segments, but lower-case names or plain words around a long segment
    # indicate a path.
    masked_token = _URL_SAFE_PATTERN.sub(
        lambda segment: "/" * len(segment[0]), token_match[0]
    )
    for part in _BASE64_PATTERN.finditer(token_match.string, *token_match.span()):
        remainder = masked_token[
            part.start() - token_match.start() : part.end() - token_match.start()
        ]
        if not (remainder.islower() or _PLAIN_WORDS_PATTERN.fullmatch(remainder)):
            yield part


def _score_tokens(texts: pa.Array) -> Iterator[_ScoredToken]:
    matches_by_encoding = defaultdict(list)
    for row, token_match in _iter_matches(texts, _TOKEN_PATTERN):
        for match in _iter_candidates(token_match):
            if not _PLAIN_WORDS_PATTERN.fullmatch(match[0]):
                matches_by_encoding[infer_encoding(match[0])].append((row, match))
    for encoding, matches in matches_by_encoding.items():
        p_values = run_randomness_tests([match[0] for _, match in matches], encoding)
        binned_p_values = _P_VALUE_GRID[
            np.searchsorted(_P_VALUE_GRID, p_values)
        ].tolist()
        for (row, match), p_value in zip(matches, binned_p_values, strict=True):
            yield _ScoredToken(
                row, *match.span(), (encoding, len(match[0]).bit_length()), p_value
            )


def _count_p_values(batches: Batches) -> Iterator[Columns]:
    tokens = (token for batch in batches for token in _score_tokens(batch["text"]))
    counts = Counter((*token.stratum, token.p_value) for token in tokens)
    if counts:
        yield *zip(*counts, strict=True), list(counts.values())


def _mask_spans(text: str, spans: list[_Span]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
