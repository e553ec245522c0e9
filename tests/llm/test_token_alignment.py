"""Token alignment against a plain version that encodes whole texts and lists every link."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from worklens.llm import token_alignment
from worklens.llm.token_alignment import TokenizerPair, align_tokens, read_tokenizers

ODD = ["", None, " ", "a", "  two  spaces\n\n next \t tab ", "it's Ünïcode 日本語 🙂é ﬁ", "marks ▁ inside", "</s> <|endoftext|> <0x41>",
       "\x1c b \x85 c 　 d", "é" * 700, "acgt" * 3000, "A\r\n B\x00", "word word word-word", "word word word-word"]


def _expected(texts: list[str | None]) -> tuple[list[tuple], Counter]:
    """Rows in the order of the texts, and documents per pair."""
    pair = TokenizerPair(*read_tokenizers())
    held, rows = Counter(), []
    for text in texts:
        whole = " " + (text or "")
        a = pair.a.encode(whole, add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        sides = [b"".join(spelled[i] for i in ids) for spelled, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
        if not text or sides != [whole.encode()] * 2:
            rows.append(([], []))
            continue
        groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b and i < len(a):
                at_a, i = at_a + len(pair.a_bytes[a[i]]), i + 1
                groups[-1][0].append(a[i - 1])
            else:
                at_b, j = at_b + len(pair.b_bytes[b[j]]), j + 1
                groups[-1][1].append(b[j - 1])
            if at_a == at_b and (i < len(a) or j < len(b)):
                groups.append(([], []))
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        held.update(set(links))
        rows.append((groups, links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    out = []
    for groups, links in rows:
        out.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                    sum(held[link] == best[link[0]] for link in links), sum(held[link] for link in links),
                    ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)))
    return out, held


@pytest.mark.parametrize("blocks", [1, 7])
def test_documents_and_pairs_equal_the_plain_version(spark, data_dir, monkeypatch, blocks):
    monkeypatch.setattr(token_alignment, "_ROWS", 5)
    given = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).limit(60).toPandas().text.tolist()
    texts = ODD + given
    documents = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, block string, n int")
    made = align_tokens(documents.repartition(blocks), keep_groups=True)
    rows, held = _expected(texts)
    assert {r[0]: tuple(r)[1:] for r in made.documents().collect()} == dict(enumerate(rows))
    assert {(r.a, r.b): r.documents for r in made.pairs().collect()} == dict(held)


def test_no_documents_and_only_empty_ones(spark):
    nothing = spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id long, text string")
    out = align_tokens(nothing).documents().collect()
    assert len(out) == 3 and all(tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "") for r in out)
    empty = align_tokens(nothing.limit(0))
    assert empty.documents().count() == 0 and empty.pairs().count() == 0


def test_a_block_moves_as_one_compressed_value(spark):
    texts = [" ".join(f"w{i * k % 911}" for i in range(400)) for k in range(1, 40)]
    made = align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    assert made.blocks.columns == ["block", "regular", "pairs", "n", "body"]
    units = sum(len(text.split()) for text in texts)
    assert sum(len(r.body) for r in made.blocks.select("body").collect()) < 4 * units
