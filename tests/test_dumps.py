"""Text files read as numbered lines, also when Spark splits them, and keyword pairs."""

from collections import Counter
from itertools import combinations

from worklens.operators import corpus as cp
from worklens.plans import corpus as plan
from worklens.sources import dumps


def _lines(df):
    rows = df.collect()
    out = {(r.path, r.line_no): r.text for r in rows}
    assert len(out) == len(rows)
    return out


def test_lines_keep_their_characters_and_numbers(spark, tmp_path):
    folder = tmp_path / "in box+1"
    (folder / "monthly" / "a b").mkdir(parents=True)
    (folder / "yearly").mkdir()
    # Made-up lines; the third one is deliberately not valid UTF-8.
    (folder / "monthly" / "a b" / "x+y%.txt").write_bytes("﻿가|나\r\n\n".encode() + b"\xff\xfe\n" + b' "q"\t \nno end')
    (folder / "monthly" / "empty.txt").write_bytes(b"")
    (folder / "yearly" / "한글.txt").write_bytes("무료\n똠방각하\n".encode("cp949") + b"ab\x80\xff\n")
    assert _lines(plan.read_dump_files(spark, str(folder))) == {
        ("monthly/a b/x+y%.txt", 1): "﻿가|나\r", ("monthly/a b/x+y%.txt", 2): "", ("monthly/a b/x+y%.txt", 3): None,
        ("monthly/a b/x+y%.txt", 4): ' "q"\t ', ("monthly/a b/x+y%.txt", 5): "no end",
        ("yearly/한글.txt", 1): "무료", ("yearly/한글.txt", 2): "똠방각하", ("yearly/한글.txt", 3): None}


def test_split_files_are_numbered_through(spark, tmp_path):
    texts = {f"{name}.txt": [f"{name} {i} " + "가" * (i % 40) for i in range(n)] for name, n in (("long", 900), ("short", 3))}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = _lines(dumps.read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, start=1)}


def test_missing_folder_has_no_lines(spark, tmp_path):
    assert dumps.read_lines(spark, str(tmp_path / "none")).collect() == []


def test_keyword_pairs_equal_counted_combinations(spark, sf0001):
    small = spark.createDataFrame([(["주식", "종목", "추천"],), (["추천", "주식"],), (["one"],), ([],)], "noun array<string>")
    assert {(r.keyword_a, r.keyword_b): r["count"] for r in cp.keyword_pairs(small).collect()} == {
        ("주식", "추천"): 2, ("종목", "주식"): 1, ("종목", "추천"): 1}
    want = Counter(pair for r in plan.keyword_rich_messages(spark, sf0001).collect() for pair in combinations(sorted(r.noun), 2))
    assert {(r.keyword_a, r.keyword_b): r["count"] for r in plan.corpus_keyword_cooccurrence(spark, sf0001).collect()} == want
