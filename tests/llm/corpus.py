"""Synthetic text generators and edge-case rows for the corpus tests."""

from __future__ import annotations

import random
from itertools import accumulate, product

SYLLABLES = {
    "en": ["th", "an", "er", "ing", "on", "re", "sh", "ed", "ly", "wh", "ea", "st"],
    "de": ["sch", "ein", "ung", "ver", "ä", "keit", "ge", "zu", "pf", "ß", "ie", "ch"],
    "ru": ["ст", "но", "ов", "ра", "ли", "ка", "пр", "ть", "же", "ни", "го", "ый"],
}

# The document schema, plus extra column names that collide with the operators' internal or output columns.
EDGE_CASE_SCHEMA = "doc_id long, text string, lang string"
CLASHING_COLUMNS = [
    "row",
    "node",
    "group",
    "label",
    "chunk",
    "gone",
    "document",
    "fingerprint",
    "topic",
    "found",
    "toxic",
    "spans",
    "leaks",
    "toxicity",
    "lang_pred",
    "n_tokens",
    "removed_lines",
    "kept",
    "start",
    "a.b",
]


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate a text of three-syllable words with a Zipf-like frequency distribution."""
    vocabulary = ["".join(parts) for parts in product(SYLLABLES[language], repeat=3)]
    cum_weights = list(accumulate(1 / rank for rank in range(10, len(vocabulary) + 10)))
    return " ".join(
        random.Random(seed).choices(vocabulary, cum_weights=cum_weights, k=num_words)
    )


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    """Replace a fraction of the words with unique out-of-vocabulary words."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = f"other{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \t\r\n ", "en"),
    (4, "12 345 !!! ...", "de"),
    (5, generate_text(5, 60), "en"),
    (5, generate_text(5, 60), "en"),
    (6, generate_text(5, 60), None),
    (7, generate_text(7, 40, "de"), "de"),
    (7, generate_text(8, 40, "de"), "de"),
    (None, generate_text(9, 30), "en"),
    (None, None, None),
    (-(2**63), "Word", "en"),
    (2**63 - 1, "😀 İstanbul 東京 a\0b  <|endoftext|>", "en"),
    (10, "\n".join(generate_text(line, 500) for line in range(100, 400)), "en"),
    (11, "ab" * 3000, "en"),
]
