"""Stems learned from a corpus, against a plain version, and the nouns they give."""

import math
from collections import Counter

import pytest

from worklens.operators import corpus as cp
from worklens.operators import stems as st
from worklens.plans import corpus as plan


def _expected(words):
    counts = Counter(words)
    begin = Counter()
    follow = {}
    for word, n in counts.items():
        for k in range(1, len(word) + 1):
            begin[word[:k]] += n
            follow.setdefault(word[:k], Counter())[word[k:k + 1]] += n
    out = {}
    for word, n in counts.items():
        values = []
        for k in range(2, len(word) + 1):
            p = word[:k]
            entropy = -sum(m / begin[p] * math.log(m / begin[p]) for m in follow[p].values())
            values.append((begin[p] / begin[word[0]]) ** (1 / (k - 1)) * entropy)
        best = max(values)
        out[word] = (n, word[:2 + max(i for i, v in enumerate(values) if v >= best - 1e-9)], best)
    return out


def _same(got, want):
    assert {r.word for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert (r["count"], r.stem) == want[r.word][:2] and r.score == pytest.approx(want[r.word][2], abs=1e-9)


def test_stems_equal_the_plain_version(spark, sf001):
    words = st.words_of(plan.strip_message_boilerplate(spark, sf001))
    _same(st.learn_stems(words).collect(), _expected([r.word for r in words.collect()]))


def test_long_and_repeated_words(spark):
    long = "가나다라" * 30
    words = [long + "은", long + "는", "x" * 50, "x" * 50, "한국", "한국", "𝄞𝄞a", "𝄞𝄞b", "전문가", "전문가는", "전문가를"]
    got = st.learn_stems(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    _same(got, _expected(words))
    assert {(r.stem, round(r.score, 9)) for r in got if r.word.startswith("전")} == {("전문가", round(math.log(3), 9))}


def test_nouns_that_end_like_a_particle_survive(spark):
    # Made-up messages.
    texts = ["전문가는 고양이를 제주도에서 보았습니다", "전문가의 고양이가 제주도로", "전문가를 고양이는 제주도는 고양이", "상담은 무료 스팸 신고", "무료 상담", "", "123 !!"]
    rows = [(None, None, None, None, t) for t in texts]
    docs = spark.createDataFrame(rows, "receive_time string, report_time string, spam_type string, ad_type string, content string")
    stripped = cp.strip_text(docs)
    made = cp.noun_features(stripped, stems=st.learn_stems(st.words_of(stripped))).collect()
    nouns = {r.content: r.noun for r in made}
    assert nouns[texts[0]] == nouns[texts[1]] == ["전문가", "고양이", "제주도"]
    assert nouns[texts[2]] == ["전문가", "고양이", "제주도"]
    assert nouns[texts[3]] == ["상담", "무료"] and nouns[texts[5]] == nouns[texts[6]] == []
    assert all(r.noun_count == len(r.noun) for r in made) and len(made) == len(texts)


def test_nouns_are_gathered_without_the_texts_of_their_messages(spark):
    rows = [("x", "대출 상담 대출"), ("y", "상담"), ("z", "...")]
    learned = st.learn_stems(spark.createDataFrame([("대출",), ("상담",)], "word string"))
    found = st.message_nouns(spark.createDataFrame(rows, "content string, process_text string"), learned)
    assert {r.content: r.noun for r in found.collect()} == {"x": ["대출", "상담"], "y": ["상담"]}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "content" in line]
