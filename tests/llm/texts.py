"""Synthetic text data and helpers for tests."""

from __future__ import annotations

import random


def generate_text(seed: int, words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace `n_replacements` randomly chosen words in the text with new words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def normalize_rows(rows: list[tuple[int | None, str | None]]) -> list[tuple[int, str]]:
    """Drop rows with a null ID and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (None, "a row without an id"),
    (4, "Said twice, word for word"),
    (4, "Said twice, word for word"),
    (5, "SAID TWICE, word for word"),
    (-7, "Ünïcödé  梦 🙂 İß\x00 end\r\n"),
    (2**62, "one"),
    (8, generate_text(8, 30_000)),
]
