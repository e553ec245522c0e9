"""Encoding equals that of a widely used library, and decoding gives the bytes back."""

import base64
import random

import numpy as np
import tiktoken

from worklens.llm import byte_pairs as bp


def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bp.read_ranks().splitlines())}
    return tiktoken.Encoding("test", pat_str=bp.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts(monkeypatch):
    monkeypatch.setattr(bp, "REMEMBERED_WORDS", 50)
    coder, library, rng = bp.BytePairs(bp.read_ranks()), reference(), random.Random(1)
    parts = ["a", "The", "'s", "'ll", "don't", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", " ", "\x1c", "12", "é", "ß", "日本", "🙂", "...", "!",
             "aaaaaaa", "<|endoftext|>", "é", "²", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)]
    texts += ["a" * 5000, "ab" * 2500, "".join(rng.choices("abcdeno", k=3000)), "=" * 1001]
    for chunk in (texts[:700], texts[700:]):
        ids = coder.encode(chunk)
        assert ids == [np.array(library.encode_ordinary(t), "<u4").tobytes() for t in chunk]
        assert coder.decode(ids) == [t.encode() for t in chunk]


def test_documents(spark, odd_documents):
    encoded = bp.encode_texts(odd_documents)
    library = reference()
    want = sorted((r.doc_id, np.array(library.encode_ordinary(r.text or ""), "<u4").tobytes()) for r in odd_documents.collect())
    assert sorted((r.doc_id, bytes(r.ids)) for r in encoded.collect()) == want
    decoded = sorted((r.doc_id, bytes(r.bytes)) for r in bp.decode_ids(encoded).collect())
    assert decoded == sorted((r.doc_id, (r.text or "").encode()) for r in odd_documents.collect())
    assert bp.decode_ids(bp.encode_texts(odd_documents.limit(0))).count() == 0


def test_a_word_of_a_million_letters():
    # A made-up gene sequence.
    word = "".join(random.Random(2).choices("acgt", k=1_000_000))
    ids = bp.BytePairs(bp.read_ranks()).encode([f"{word} end"])
    assert ids == [np.array(reference().encode_ordinary(f"{word} end"), "<u4").tobytes()]
