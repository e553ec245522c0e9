"""Corpus queries against DuckDB statements, brute-force Python versions and hand-computed cases."""

import re

import pytest

from worklens.functions import text as tx
from worklens.operators import corpus as op
from worklens.plans import corpus
from worklens.plans import corpus_sql as sql
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (corpus.label_counts, sql.LABEL_COUNTS),
    (corpus.ad_types_by_channel, sql.AD_TYPES_BY_CHANNEL),
    (corpus.dedupe_messages, sql.DEDUPE_MESSAGES),
    (corpus.unique_ad_type_counts, sql.UNIQUE_AD_TYPE_COUNTS),
    (corpus.messages_of_segment, sql.MESSAGES_OF_SEGMENT),
    (corpus.corpus_row_batches, sql.CORPUS_ROW_BATCHES),
    (corpus.consolidate_monthly_complaints, sql.CONSOLIDATE_MONTHLY_COMPLAINTS),
    (corpus.strip_message_boilerplate, sql.STRIP_MESSAGE_BOILERPLATE),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, query, statement):
    assert_same_rows(query(spark, sf001), statement, sf001)


def test_row_batches_are_contiguous_with_small_batches(spark, sf001):
    rows = corpus.corpus_row_batches(spark, sf001, size=7).groupBy("batch").count().collect()
    sizes = sorted((r.batch, r["count"]) for r in rows)
    assert [b for b, _ in sizes] == list(range(len(sizes)))
    assert all(n == 7 for _, n in sizes[:-1]) and 0 < sizes[-1][1] <= 7


_BOILER = re.compile(r'\[Web발신\]|\(광고\)|\[MMS\]|KISA\s*신고\s*메시지|무료거부\s*[0-9]+|[\n()?!"%~/,.^#$_-]'
                     r'|무료수신거부\s*[0-9]+|문자무료수신거부\s*[0-9]+')


def _keywords(text):
    seen = []
    for t in re.findall(r"[^\W_]+", text):
        if len(t) >= 2 and t not in tx.STOP_WORDS and t not in seen:
            seen.append(t)
    return seen


def test_keywords_match_plain_python(spark, sf001):
    got = {r.content: (r.process_text, list(r.noun), r.noun_count)
           for r in corpus.extract_message_keywords(spark, sf001).collect()}
    for content, (process_text, noun, count) in got.items():
        want_text = _BOILER.sub("", content).strip()
        assert process_text == want_text
        assert noun == _keywords(want_text)
        assert count == len(noun)


def test_term_counts_match_plain_python(spark, sf001):
    stripped = {r.content: r.process_text for r in corpus.strip_message_boilerplate(spark, sf001).collect()}
    want = []
    for content, text in stripped.items():
        counts = {}
        for t in re.findall(r"\w+", text.lower()):
            if len(t) >= 2:
                counts[t] = counts.get(t, 0) + 1
        want += [(content, t, n) for t, n in counts.items()]
    assert rows_of(corpus.message_term_counts(spark, sf001)) == sorted(want, key=repr)


def test_boilerplate_and_sentences_by_hand(spark):
    # Invented message in the shape of a reported spam text.
    df = spark.createDataFrame([("[Web발신](광고)오늘 추천|종목 무료거부 0800000000",), ("하나. 둘!! 셋\n넷",)], "content string")
    out = [r.p for r in df.select(tx.strip_boilerplate("content").alias("p")).collect()]
    assert out[0] == "오늘 추천|종목"
    sent = [list(r.s) for r in df.select(tx.sentences("content").alias("s")).collect()]
    assert sent[1] == ["하나.", "둘!!", "셋", "넷"]


def test_cp949_length(spark):
    tx.enable_legacy_charsets(spark)
    df = spark.createDataFrame([("안녕하세요",), ("abc",)], "content string")
    assert [r.n for r in df.select(tx.cp949_length("content").alias("n")).collect()] == [10, 3]


def test_tfidf_rows_have_unit_norm(spark, sf001):
    out = corpus.ad_type_term_tfidf(spark, sf001)
    norms = out.groupBy("ad_type").agg({"tfidf": "sum"}).collect()
    assert norms
    sq = out.selectExpr("ad_type", "tfidf * tfidf AS s").groupBy("ad_type").sum("s").collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in sq)


def test_dedupe_keeps_first_label(spark):
    df = spark.createDataFrame([("2022-11-01", "2022-11-02", "문자", "X", "same"),
                                ("2022-11-01", "2022-11-03", "문자", "Y", "same")],
                               "receive_time string, report_time string, spam_type string, ad_type string, content string")
    counts = rows_of(op.unique_label_counts(op.dedupe_messages(df)))
    assert counts == sorted([("X", False, 1), (None, True, 1)], key=repr)


def test_hangul_nouns_strip_particles_and_drop_predicates(spark):
    # Made-up sentence for the test: "Customers who register a loan get the stock event benefit."
    text = "고객님께 대출을 신청하세요 주식의 이벤트 혜택을 드립니다 광고 스팸 무료 아이 100 abc 대출이"
    df = spark.createDataFrame([(text,), ("",), (None,)], "t string")
    got = [r.n for r in df.select(tx.hangul_nouns("t").alias("n")).collect()]
    assert got[0] == ["고객님", "대출", "주식", "이벤트", "혜택", "광고", "무료", "아이"]
    assert got[1] == [] and got[2] is None


def test_tagged_nouns_keep_noun_tags_in_first_seen_order(spark):
    def tagger(text):
        # Made-up tagger for the test: the tag is written after a slash in each word.
        return [tuple(w.split("/")) for w in text.split()]
    df = spark.createDataFrame([("주식/NNG 사다/VV 삼성/NNP 주식/NNG 하나/NR 그/NP 가/JKS 나/NP",)], "t string")
    got = df.select(tx.tagged_nouns("t", tagger).alias("n")).first().n
    assert got == ["주식", "삼성", "하나"]


def test_noun_query_keeps_one_row_per_unique_message(spark, sf001):
    out = corpus.extract_message_nouns(spark, sf001)
    assert out.count() == corpus.dedupe_messages(spark, sf001).count()
    assert out.where("noun_count <> size(noun)").count() == 0


def test_category_terms_are_scored_without_the_messages(spark, sf001):
    scored = corpus.ad_type_term_tfidf(spark, sf001)
    assert "content" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_terms_are_counted_within_their_message(spark):
    rows = [("b", "to be or not to be"), ("b", "to be or not to be"), ("a", "a . b"), ("n", None)]
    counts = corpus.op.term_counts(spark.createDataFrame(rows, "content string, process_text string"))
    assert sorted(map(tuple, counts.collect())) == [("b", "be", 4), ("b", "not", 2), ("b", "or", 2), ("b", "to", 4)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
