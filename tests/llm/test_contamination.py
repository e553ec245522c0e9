"""Items are found wherever an equally long run of words is similar enough, and nowhere else."""

import random

import numpy as np

from tests.llm.conftest import prose
from worklens.llm import contamination as ct
from worklens.llm.hashing import hash_words


def test_items_in_documents(spark, odd_documents):
    rng = random.Random(2)
    items = [(i, prose(i + 20, n)) for i, n in enumerate([5, 6, 9, 15, 24, 38, 40, 59, 120, 300])]
    odd = [(90, None), (91, ""), (92, "too short an item")]
    texts, want = [], set()
    for k, (i, text) in enumerate(items * 6):
        words = text.upper().split() if k % 3 else text.split()
        if k >= 30 and len(words) >= 40:
            words[len(words) // 2] = "changed"
        filler = [f"f{rng.random()}" for _ in range(rng.randint(0, 80))]
        at = rng.randint(0, len(filler))
        texts.append((1000 + k, " ".join(filler[:at] + words + filler[at:])))
        want.add((1000 + k, i))
        # Half an item is not enough.
        texts.append((2000 + k, " ".join(filler + words[:len(words) // 2] + filler)))
    benchmark = spark.createDataFrame(items + odd, "item_id long, text string")
    rows = odd_documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in ct.find_leaks(rows, benchmark).collect()} == want
    assert ct.find_leaks(rows.limit(0), benchmark).count() == 0
    assert ct.find_leaks(rows, benchmark.limit(0)).count() == 0


def test_near_copy_of_an_item_that_fills_a_third(spark, monkeypatch):
    repeated = [f"w{k}" for k in range(59)]
    items = [(i, " ".join(repeated if i < 67 else [f"i{i}x{k}" for k in range(40)])) for i in range(200)]
    near = " ".join([*repeated[:29], "changed", *repeated[30:]])
    rows = spark.createDataFrame([(1, near), (2, items[150][1])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in ct.find_leaks(rows, benchmark).collect()}
    assert found.keys() == {*((1, i) for i in range(67)), (2, 150)}
    assert all(abs(found[1, i] - 50 / 60) < 1e-9 for i in range(67))
    # Similarities are the same in several passes.
    monkeypatch.setattr(ct, "PASS_CHARACTERS", 15_000)
    assert {(r.doc_id, r.item_id): r.similarity for r in ct.find_leaks(rows, benchmark).collect()} == found


def test_shared_shingles_count_over_the_whole_benchmark(spark):
    texts = ["a b c d e f", "A b c d e  f", "a b c d e g", "too short", None, "p q r s t"]
    got = ct.shingle_frequencies(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert (got.texts, got.count.tolist()) == (3, [2])


def test_tables_hold_all_prints_within_the_radius():
    rng = np.random.default_rng(1)
    index = ct.ItemIndex([(0, prose(4, 40))], 75)
    step, (own, *_) = next(iter(index.tables.items()))
    for bits in range(6):
        flips = [sum(1 << int(b) for b in rng.choice(64, bits, replace=False)) for _ in own]
        window, entry = index._near(own ^ np.array(flips, np.uint64), step)
        assert ({(i, i) for i in range(len(own))} <= set(zip(window.tolist(), entry.tolist()))) == (bits <= ct.RADIUS)


def test_similarity_of_equal_words():
    index = ct.ItemIndex([(0, prose(4, 40)), (1, prose(5, 40))], 75)
    data = np.frombuffer(prose(4, 40).encode(), np.uint8)
    code = hash_words(data, np.array([0, len(data)])).code
    assert index.similarity(0, code) == 1 and index.similarity(1, code) < 0.2
