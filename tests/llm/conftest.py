"""Small document tables with odd rows for the text operators."""

from __future__ import annotations

import random

import pytest

# Made up for the tests: nulls, blanks, NUL, control characters, several scripts, repeated rows.
ODD_TEXTS = [
    None, "", " ", "\n \n", "a", "a  b", " a\tb\x0bc ", "x\x1cy\x85z w", "nul\0nul a\0b", "日本語 テキスト και ελληνικά",
    "It's 1,234 'll  \n\n  done <|endoftext|>", "é" * 40, "same line\nsame line\nother\n\n\nother", "ab " * 400, "🙂 👩‍👩‍👧 ‼️",
    "ſecret = ABCDEFGHIJKLMNOP", "the quick brown fox the quick brown fox jumps",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """(doc_id, text) with gaps, a repeated row and clashing extra columns."""
    rows = [(i * 3, text, "x", 1) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[4], (1_000_003, "a  b", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def phrases(seed: int, n: int, words: int, vocabulary: int = 2000) -> list[str]:
    """Random word sequences, made up for the tests."""
    turn = random.Random(seed)
    known = ["".join(turn.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(turn.randint(2, 9))) for _ in range(vocabulary)]
    return [" ".join(turn.choice(known) for _ in range(words)) for _ in range(n)]
