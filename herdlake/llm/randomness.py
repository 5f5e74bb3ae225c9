"""Statistical tests for whether strings were drawn uniformly at random from their alphabet."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from herdlake.llm.support.arrays import lengths_to_offsets, parent_indices

# Character classes of the encodings used for keys and tokens, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64_url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}
_ALPHABETS = {name: frozenset("".join(classes)) for name, classes in ENCODINGS.items()}
_TOKEN_BATCH_SIZE = 4096
_erfc = np.vectorize(math.erfc, otypes=[float])


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or ``None``."""
    return next(
        (name for name, chars in _ALPHABETS.items() if chars.issuperset(token)), None
    )


def run_randomness_tests(tokens: list[str], encoding: str) -> np.ndarray:
    """Return one p-value per token: roughly uniform for random strings, near 0 for structured ones.

    The result is the Sidak-corrected minimum p-value of four tests: chi-squared tests on symbols
    and on character classes, a runs test on the two halves of the alphabet, and serial correlation.
    """
    batches = (
        tokens[start : start + _TOKEN_BATCH_SIZE]
        for start in range(0, len(tokens), _TOKEN_BATCH_SIZE)
    )
    return np.concatenate(
        [_combined_p_values(batch, ENCODINGS[encoding]) for batch in batches]
    )


def _combined_p_values(tokens: list[str], char_classes: tuple[str, ...]) -> np.ndarray:
    alphabet = "".join(char_classes).encode()
    decode_table = bytes.maketrans(alphabet, bytes(range(len(alphabet))))
    values = np.frombuffer(
        "".join(tokens).encode().translate(decode_table), np.uint8
    ).astype(np.int64)
    lengths = np.array([len(token) for token in tokens])
    class_sizes = np.array([len(chars) for chars in char_classes])
    p_values = [
        _chi_square_test(values, lengths, np.ones(len(alphabet))),
        _chi_square_test(parent_indices(class_sizes)[values], lengths, class_sizes),
        _runs_test(values >= len(alphabet) // 2, lengths),
        _serial_correlation_test(values, lengths),
    ]
    return 1 - (1 - np.min(p_values, axis=0)) ** len(p_values)


def _chi_square_test(
    categories: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return Pearson's chi-squared p-values using the Wilson-Hilferty approximation."""
    shape = (len(lengths), len(weights))
    observed = np.bincount(
        parent_indices(lengths) * shape[1] + categories, minlength=math.prod(shape)
    ).reshape(shape)
    expected = np.outer(lengths, weights / weights.sum())
    dof = len(weights) - 1
    reduced_chi2 = ((observed - expected) ** 2 / expected).sum(axis=1) / dof
    variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (np.cbrt(reduced_chi2) - 1 + variance) / math.sqrt(variance)
    )


def _runs_test(is_high: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Test the null hypothesis that each successive symbol starts a new run with probability 0.5."""
    transitions = _sum_adjacent_pairs(is_high[1:] != is_high[:-1], lengths)
    num_pairs = lengths - 1
    return 2 * _normal_upper_tail(
        np.maximum(np.abs(transitions - num_pairs / 2) - 0.5, 0)
        / np.sqrt(num_pairs / 4)
    )


def _serial_correlation_test(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    starts = lengths_to_offsets(lengths)[:-1]
    centred = values - np.repeat(np.add.reduceat(values, starts) / lengths, lengths)
    sum_squares = np.add.reduceat(centred**2, starts)
    sum_lag_products = _sum_adjacent_pairs(centred[1:] * centred[:-1], lengths)
    correlation = np.divide(
        sum_lag_products,
        sum_squares,
        out=np.ones_like(sum_squares),
        where=sum_squares > 0,
    )
    return 2 * _normal_upper_tail(np.abs(correlation + 1 / lengths) * np.sqrt(lengths))


def _sum_adjacent_pairs(pair_values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum adjacent character pair values per token, excluding pairs that cross a token boundary."""
    offsets = lengths_to_offsets(lengths)
    masked_values = np.append(pair_values, 0.0)
    masked_values[offsets[1:] - 1] = 0
    return np.add.reduceat(masked_values, offsets[:-1])


def _normal_upper_tail(z: np.ndarray) -> np.ndarray:
    return _erfc(z / math.sqrt(2)) / 2
