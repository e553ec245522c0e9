"""Ranked search against a plain version that scores every document, and the bounds behind it."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from worklens.llm import hashing, ranked_search
from worklens.llm.ranked_search import build_index, slice_group, text_terms

from .conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(documents: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(_terms(text))) for i, text in documents]
    held = [(i, terms, sum(terms.values())) for i, terms in held if terms]
    n, total = len(held), sum(size for _, _, size in held)
    df = Counter(term for _, terms, _ in held for term in terms)
    out = []
    for query, text in queries:
        scores = []
        for i, terms, size in held:
            length = 100 - 50 + (50 * size * n) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * terms[t]) // (1000 * terms[t] + 20 * length))
                                for t in set(_terms(text)) if t in terms), i))
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


def test_hits_equal_the_plain_version(spark, data_dir, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 300)
    folder = os.path.join(data_dir, "sf0.01")
    given = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    queries = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").orderBy("item_id").limit(30)
    found = build_index(given.repartition(3)).search(queries, 20)
    assert sorted(map(tuple, found.collect())) == _expected(list(map(tuple, given.collect())), list(map(tuple, queries.collect())), 20)


def test_odd_documents_and_queries(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    asked = [(1, None), (2, ""), (3, "- !"), (4, "WORD word zebra"), (5, prose(1, 80)), (5, prose(1, 80)), (6, "é 日本語 b"), (7, "unheard")]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    index = build_index(odd_documents)
    assert sorted(map(tuple, index.search(queries, 3).collect())) == _expected(rows, asked, 3)
    assert index.search(queries.limit(0)).count() == 0
    assert build_index(odd_documents.limit(0)).search(queries).count() == 0


def test_bounds_are_never_below_scores():
    texts = [prose(seed, 5 + seed * 7 % 300) + " rare" * (seed % 20) for seed in range(200)]
    _, data, bounds = next(hashing.text_chunks(pa.array(texts)))
    codes, first = text_terms(data, bounds)
    slices = slice_group(*ranked_search._frequencies(codes, first), len(texts))
    asked = np.unique(text_terms(np.frombuffer(b"rare fox3 the1 stones absent", np.uint8), np.array([0, 28]))[0])
    queries = ranked_search.Queries(pa.array([0]), asked, np.zeros(len(asked), int), np.arange(len(asked)), np.arange(1, len(asked) + 1) * 900,
                                    len(codes), len(texts))
    n = np.diff(first)
    limit = ranked_search._bounds(slices, len(texts), queries.lengths(n), queries, queries.matrix())[0]
    exact = ranked_search._score(codes, first, queries, np.arange(len(texts)), np.zeros(len(texts), int))
    assert (limit >= exact).all() and exact.max() > 0 and (limit < 2.5 * np.maximum(exact, 1)).mean() > 0.95
