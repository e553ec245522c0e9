"""Small documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import pytest

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards quietly mix potions near old stone towers".split()


def prose(seed: int, n: int) -> str:
    """``n`` words in an order that differs for every seed."""
    return " ".join(WORDS[(seed * 7 + i * (seed % 5 + 3) + i * i) % len(WORDS)] + str((seed * i) % 11) for i in range(n))


@pytest.fixture
def odd_documents(spark):
    """NULL, empty, blank, one-word, very long and repeated texts, and columns named like internal ones."""
    texts = [(1, None), (2, ""), (3, " \t\n\v "), (4, "word"), (5, "x" * 20_000), (6, prose(3, 30_000)), (7, prose(1, 80)),
             (7, prose(1, 80)), (8, prose(1, 80)), (9, "Ünï ©ode    \x1c日本語 🙂 é ΑΣ"), (10, "A\r\nB\n\nb  c")]
    rows = [(i, t, "en" if i % 2 else None, i, "z", "z", None) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long, `group` string, label string, n_words string")
