"""Near-duplicate classes equal those of a comparison of all pairs."""

import random
import re

import numpy as np

from tests.llm.conftest import WORDS, prose
from worklens.llm import near_duplicates as nd
from worklens.llm.components import component_labels


def shingle_set(text, width=5):
    words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def classes(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[:k] if x and 100 * len(x & y) >= 75 * len(x | y)]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sorted((i, len(s), label[i], label[i] == i) for i, s in sets)


def edited(rng, text, share):
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split(" "))


def test_all_pairs(spark, odd_documents):
    rng = random.Random(9)
    base = [prose(k, 120) for k in range(6)]
    texts = [edited(rng, rng.choice(base), rng.choice([0, .005, .01, .02, .04])) for _ in range(150)]
    texts += ["Same four words here", "same FOUR words  here", "same four words", base[0].upper()]
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()] + [(1000 - i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in nd.near_duplicates(frame).collect()) == classes(rows)


def test_no_documents(spark, odd_documents):
    assert nd.near_duplicates(odd_documents.limit(0)).count() == 0


def test_blocks_cover_all_pairs(spark):
    rows = spark.createDataFrame([(g, n, p) for g, n in ((1, 1), (2, 4), (3, 11)) for p in range(n)], "g long, n long, p long")
    cells = nd._cells(rows, "g", "n", "p", 4).toPandas()
    assert cells.groupby("cell").size().max() <= 8
    met = {(g, a, b) for _, c in cells.groupby("cell") for g in c.g for a in c.p for b in c.p}
    assert met == {(g, a, b) for g, n in ((1, 1), (2, 4), (3, 11)) for a in range(n) for b in range(n)}


def test_large_families_are_compared_exactly():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, 40)).astype(np.uint64) for _ in range(60)]
    near = nd._sets_overlap(50)([s.tobytes() for s in sets])
    for a in range(60):
        for b in range(60):
            both = len(set(sets[a].tolist()) & set(sets[b].tolist()))
            assert near[a, b] == (100 * both >= 50 * (len(sets[a]) + len(sets[b]) - both))


def test_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(0, 60)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)] + [(500, 500)]
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    rng.shuffle(edges)
    assert {r.node: r.label for r in component_labels(spark.createDataFrame(edges, "u long, v long")).collect()} == label
