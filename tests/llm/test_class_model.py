"""Plain counts and base scores are exact; the class model is a distribution and predicts held-out text better."""

import collections
import math
import random
import re

from pyspark.sql import functions as F

from tests.llm.conftest import WORDS
from worklens.llm import class_model


def words(text):
    return re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_counts_and_base_scores(spark, odd_documents):
    rows = odd_documents.collect()
    held_out = F.col("doc_id") % 4 == 0
    counts = collections.Counter(t for r in rows if r.doc_id % 4 for t in [*words(r.text), None])
    total, kinds = sum(counts.values()), len(counts)
    scored = sorted(class_model.score_texts(odd_documents, held_out).collect())
    for got, row in zip(scored, sorted(rows, key=lambda r: r.doc_id), strict=True):
        tokens = [*words(row.text), None]
        base = sum(math.log10((counts[t] + .1) / (total + .1 * (kinds + 1))) for t in tokens)
        assert tuple(got)[:5] == (row.doc_id, row.doc_id % 4 == 0, len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(got.base_score, base, rel_tol=1e-9)
    assert class_model.score_texts(odd_documents.limit(0), held_out).count() == 0
    unseen = class_model.score_texts(odd_documents, F.lit(True)).collect()
    assert all(r.train_tokens == r.n_known == 0 and r.score < 0 for r in unseen)


def test_held_out_text_is_predicted_better(spark):
    rng = random.Random(6)
    # Two made-up languages: a text's words tell which words follow.
    halves = [[w + end for w in WORDS] for end in ("on", "ik")]
    texts = [(i, " ".join(rng.choices(halves[i % 2], k=60))) for i in range(400)]
    scored = class_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 10 == 0).where("held_out")
    base, score, tokens = scored.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert (score - base) / tokens > 0.2


def test_words_of_one_ending_are_clustered_by_themselves(spark):
    rng = random.Random(8)
    # Two made-up languages whose words all end alike, and one word so common that all others have a tiny share.
    halves = [[f"{half}{k}tion" for k in range(1_000)] for half in "ab"]
    texts = [(i, " ".join(rng.choices(halves[i // 10 % 2], k=60))) for i in range(1_000)] + [(1_001, "the " * 2_000_000)]
    scored = class_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 10 == 0).where("held_out")
    base, score, tokens = scored.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert (score - base) / tokens > 1.7
