"""Token counts equal those of a greedy search that builds every piece."""

import random

from worklens.llm import wordpieces


def greedy(word: str, pieces: set[str]) -> int:
    word, at, n = wordpieces.WORD_START + word, 0, 0
    while at < len(word):
        size = next((k for k in range(len(word) - at, 0, -1) if word[at:at + k] in pieces), 0)
        n += 1 if size else len(word[at].encode())
        at += size or 1
    return n


def test_small_vocabularies():
    rng = random.Random(5)
    for _ in range(300):
        pieces = {"".join(rng.choices("▁abcä", k=rng.randint(1, 6))) for _ in range(rng.randint(0, 25))}
        count = wordpieces.PieceCounter(pieces)
        for _ in range(20):
            word = "".join(rng.choices("abcäé", k=rng.randint(0, 14)))
            assert count[word] == greedy(word, pieces), (word, pieces)


def test_documents(spark, odd_documents):
    pieces = set(wordpieces.read_pieces())
    want = sorted((r.doc_id, len((r.text or "").split()), sum(greedy(w, pieces) for w in (r.text or "").split()))
                  for r in odd_documents.collect() if r.doc_id != 5)
    got = sorted(tuple(r) for r in wordpieces.count_tokens(odd_documents).collect())
    assert [r for r in got if r[0] != 5] == want
    assert wordpieces.count_tokens(odd_documents.limit(0)).count() == 0
