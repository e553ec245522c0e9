"""Counts equal plain ones, and garbled texts fall outside the bands of their language."""

import collections
import random
import re

from tests.llm.conftest import WORDS, prose
from worklens.llm import fertility


def plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_counts(spark, odd_documents):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b", "A", " ", " ", "\n", "é", "#", "|", "\r", "\x1c"], k=rng.randint(0, 60))) for _ in range(300)]
    rows = odd_documents.select("doc_id", "text", "lang", "id").union(
        spark.createDataFrame([(100 + i, t, "en", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, id long"))
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                 for r in fertility.judge_quality(rows).collect())
    want = [(r.doc_id, *plain_counts(r.text)) for r in rows.collect()]
    assert got == sorted((*w, w[1] < 50 or 100 * w[5] > 50 * w[1]) for w in want)
    assert fertility.judge_quality(rows.limit(0)).count() == 0


def test_verdicts(spark):
    rng = random.Random(8)
    clean = [" ".join(rng.choice(WORDS) + rng.choice(["", "", "s", ","]) for _ in range(rng.randint(60, 400))) for _ in range(80)]
    # Deliberately garbled: marks after every word, and letters at random.
    marked = [" ".join(w + "###" for w in rng.choices(WORDS, k=80)) for _ in range(4)]
    noise = [" ".join("".join(rng.choices("qxzkvwj0123456789", k=9)) for _ in range(80)) for _ in range(4)]
    rows = [(i, t, "en") for i, t in enumerate(clean)] + [(1000 + i, t, "en") for i, t in enumerate(marked + noise)] + [(2000, prose(2, 90), None)]
    kept = {r.doc_id for r in fertility.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == {*range(80), 2000}
