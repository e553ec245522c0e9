"""Boundaries and ids read back as written, in near-minimal space."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from worklens.llm import token_files as tf


def test_elias_fano():
    rng = np.random.default_rng(7)
    for n in (0, 1, 2, 255, 256, 257, 3000):
        for most in (1, 3, 700, 1 << 33):
            values = np.sort(rng.integers(0, most, n))
            packed = tf.EliasFano.of(values).pack()
            read = tf.EliasFano.unpack(packed)
            assert len(read) == n and (read.all() == values).all()
            assert all(read[i] == values[i] for i in rng.integers(0, n, 50 if n else 0).tolist())
    ends = np.cumsum(rng.integers(1, 2000, 100_000))
    assert 8 * len(tf.EliasFano.of(ends).pack()) < 100_000 * (2.2 + np.ceil(np.log2(ends[-1] / 100_000)))


def test_documents(spark, odd_documents):
    library = Tokenizer.from_str(tf.read_tokenizer())
    library.encode_special_tokens = True
    files = tf.write_token_files(odd_documents)
    want, start = [], 0
    for row in sorted(odd_documents.collect(), key=lambda r: r.doc_id):
        ids = np.array(library.encode(row.text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in tf.read_token_files(files).collect()) == want
    first = tf.TokenFile(files.orderBy("first_id").first().path)
    assert first.document(0).tolist() == [2] and first.doc_ids()[0] == 1
    assert tf.read_token_files(tf.write_token_files(odd_documents.limit(0))).count() == 0


def test_marks_and_cases(spark):
    texts = ["It's. it's'. a.b c,, D!'s x''s DON'T. don't", "a\x1cb \xa0c", "É. É. é'll.", "<|endoftext|> <|endoftext|>.", "ΑΣ. 12.5% 3'd"]
    library = Tokenizer.from_str(tf.read_tokenizer())
    library.encode_special_tokens = True
    known = tf._WordIds(tf.read_tokenizer(), "H")
    for text in texts:
        words = text.encode().lower().split()
        known.learn(set(words))
        assert np.frombuffer(b"".join(map(known.get, words)), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, text
