"""Reported-spam corpus: cleaning of dump files, de-duplication, label counts, batches and text
features (boilerplate-free text, keywords, sentences, term counts, TF-IDF)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions import text as tx
from worklens.operators import ordering
from worklens.operators.stems import message_nouns
from worklens.sources.store import save_table

CORPUS = ["receive_time", "report_time", "spam_type", "ad_type", "content"]
REPORT_ORDER = ["report_time", "receive_time", "spam_type", "ad_type"]

# Kind value of a complaint in the dump files.
COMPLAINT = "민원"
# Report-time years accepted by the monthly cleaning.
REPORT_YEARS = ("2020", "2021", "2022")
# Leading text of a mobile number, which marks a misplaced field.
PHONE_PREFIX = "010"


# --- dump cleaning ---------------------------------------------------------------------------

def _field(arr, i):
    return F.get(arr, i)


def monthly_complaints(lines: DataFrame) -> DataFrame:
    """Cleans one month of UTF-8 dump lines (``path, line_no, line`` with ``line`` as text).

    Files with any line of more than six fields are skipped whole; kept complaint rows get
    normalised receive and report times; rows with a blank time or content are dropped.
    """
    fields = F.split("line", r"\|")
    rows = lines.withColumn("_f", fields)
    bad_files = rows.where(F.size("_f") > 6).select("path").distinct()
    rows = rows.join(bad_files, on="path", how="left_anti")
    rows = rows.select(*[_field(F.col("_f"), i).alias(n) for i, n in
                         enumerate(["kind", "receive", "report", "spam_type", "ad_type", "content"])])
    rows = rows.where(F.col("kind") == COMPLAINT)
    recv = F.col("receive")
    receive_time = (F.when(recv.isNull() | recv.startswith(PHONE_PREFIX), F.lit(""))
                    .otherwise(F.translate(F.when(F.length(recv) == 16, F.concat(recv, F.lit(":00"))).otherwise(recv),
                                           ".", "-")))
    rep = F.col("report")
    report_ok = F.substring(rep, 1, 4).isin(*REPORT_YEARS)
    report_time = F.when(rep.isNotNull() & report_ok, F.translate(rep, ".", "-")).otherwise(F.lit(""))
    cont = F.col("content")
    bad_content = cont.isNull() | F.substring(cont, 1, 4).isin(*REPORT_YEARS) | cont.startswith(PHONE_PREFIX)
    content = F.when(bad_content, F.lit("")).otherwise(cont)
    out = rows.select(receive_time.alias("receive_time"), report_time.alias("report_time"), "spam_type", "ad_type",
                      content.alias("content"))
    return out.where((F.col("receive_time") != "") & (F.col("report_time") != "") & (F.col("content") != ""))


def repair_yearly(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cuts decoded yearly dump lines at their first five pipes; returns (rows, rejects).

    The kind field is dropped, report-time dots become dashes, pipes are removed from the
    content and empty fields become NULL. Lines with fewer than five pipes are rejected.
    """
    cut = lines.withColumn("_f", F.split("line", r"\|", 6))
    ok = F.size("_f") == 6
    def nz(c):
        return F.nullif(c, F.lit(""))
    rows = cut.where(ok).select(
        nz(_field(F.col("_f"), 1)).alias("receive_time"),
        nz(F.translate(_field(F.col("_f"), 2), ".", "-")).alias("report_time"),
        nz(_field(F.col("_f"), 3)).alias("spam_type"),
        nz(_field(F.col("_f"), 4)).alias("ad_type"),
        nz(F.replace(_field(F.col("_f"), 5), F.lit("|"), F.lit(""))).alias("content"))
    rejects = cut.where(~ok).select("path", "line_no", "line")
    return rows, rejects


# --- corpus profiles -------------------------------------------------------------------------

def length_profile(docs: DataFrame) -> DataFrame:
    n = F.length("content")
    return docs.select(*docs.columns, n.alias("content_len"), (n == 400).alias("is_400"),
                       tx.cp949_length("content").alias("cp949_bytes"))


def label_counts(docs: DataFrame) -> DataFrame:
    """Rows per spam type and per ad type in one pass (grouping sets), NULL kept as a label."""
    g = docs.groupingSets([["spam_type"], ["ad_type"]], "spam_type", "ad_type").agg(
        F.count(F.lit(1)).alias("count"), F.grouping("spam_type").alias("_gs"))
    is_spam = F.col("_gs") == 0
    return g.select(F.when(is_spam, "spam_type").otherwise("ad_type").alias("label_kind"),
                    F.when(is_spam, F.col("spam_type")).otherwise(F.col("ad_type")).alias("label"), "count")


def labels_by_channel(docs: DataFrame) -> DataFrame:
    counts = docs.groupBy("spam_type", "ad_type").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("spam_type").orderBy(F.col("count").desc(), F.col("ad_type").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w))


def dedupe_messages(docs: DataFrame) -> DataFrame:
    """One row per exact content: the earliest report (report, receive, spam, ad type; NULLs last)."""
    return ordering.least_per_group(docs.select(*CORPUS), ["content"], REPORT_ORDER)


def unique_label_counts(unique: DataFrame) -> DataFrame:
    """Distinct texts per first-report ad type, plus a total row (``is_total``)."""
    g = unique.rollup("ad_type").agg(F.count(F.lit(1)).alias("count"), F.grouping("ad_type").alias("_g"))
    return g.select("ad_type", (F.col("_g") == 1).alias("is_total"), "count")


def batch_rows(docs: DataFrame, size: int = 100_000) -> DataFrame:
    """Consecutive batches of ``size`` rows in report order; no row lost or repeated."""
    order = [F.col(c).asc_nulls_last() for c in REPORT_ORDER + ["content"]]
    numbered = ordering.global_row_number(docs.select(*CORPUS), order, "_row")
    return numbered.withColumn("batch", F.floor(F.col("_row") / size).cast("int")).drop("_row")


def select_segment(docs: DataFrame, column: str, value) -> DataFrame:
    return docs.where(F.col(column) == F.lit(value))


# --- text features ---------------------------------------------------------------------------

def strip_text(unique: DataFrame) -> DataFrame:
    return unique.withColumn("process_text", tx.strip_boilerplate("content"))


def keyword_features(stripped: DataFrame, stop_words=tx.STOP_WORDS) -> DataFrame:
    nouns = tx.keywords("process_text", stop_words)
    return (stripped.withColumn("noun", nouns)
            .select(*CORPUS, F.length("content").alias("content_len"), "process_text", "noun",
                    F.size("noun").alias("noun_count")))


def noun_features(stripped: DataFrame, tagger=None, stop_words=tx.STOP_WORDS, stems: DataFrame | None = None) -> DataFrame:
    """Like :func:`keyword_features`, with ``noun`` holding the distinct nouns of ``process_text``.

    They come from ``tagger`` (``text -> [(word, tag)]``) when given, from the ``stems`` of
    :func:`worklens.operators.stems.learn_stems` when given, else from the rule-based Hangul stand-in.
    """
    if tagger is None and stems is not None:
        found = message_nouns(stripped, stems, stop_words)
        named = stripped.join(found, on="content", how="left").withColumn("noun", F.coalesce("noun", F.array().cast("array<string>")))
    else:
        named = stripped.withColumn("noun", tx.hangul_nouns("process_text", stop_words) if tagger is None
                                    else tx.tagged_nouns("process_text", tagger, stop_words))
    return named.select(*CORPUS, F.length("content").alias("content_len"), "process_text", "noun", F.size("noun").alias("noun_count"))


def keyword_rich(features: DataFrame, n: int = 5) -> DataFrame:
    return features.where(F.col("noun_count") >= n)


def keyword_frequency(rich: DataFrame) -> DataFrame:
    """Messages per keyword (noun lists are distinct per message, so this is a document frequency)."""
    return rich.select(F.explode("noun").alias("keyword")).groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))


def keyword_pairs(rich: DataFrame) -> DataFrame:
    """Messages per pair of keywords that stand in one noun list: ``keyword_a < keyword_b, count``."""
    lists = rich.select(F.array_sort("noun").alias("noun"))
    firsts = lists.select("noun", F.posexplode("noun").alias("_i", "keyword_a"))
    pairs = firsts.select("keyword_a", F.explode(F.slice("noun", F.col("_i") + 2, F.size("noun"))).alias("keyword_b"))
    return pairs.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("count"))


def top_keywords(rich: DataFrame, by: str = "ad_type", k: int = 100) -> DataFrame:
    counts = (rich.where(F.col(by).isNotNull()).select(by, F.explode("noun").alias("keyword"))
              .groupBy(by, "keyword").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy(by).orderBy(F.col("count").desc(), F.col("keyword").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def split_sentences(unique: DataFrame) -> DataFrame:
    return unique.select("content", F.posexplode(tx.sentences("content")).alias("position", "sentence"))


def term_counts(stripped: DataFrame, *labels: str) -> DataFrame:
    """``content, term, count`` over the boilerplate-free text, after the message's ``labels`` if any are named.

    Terms are counted within their message, as runs in the sorted list of its terms, so no aggregation or
    shuffle holds a message once per term.
    """
    listed = (stripped.groupBy(*labels, "content").agg(F.array_sort(F.flatten(F.collect_list(tx.terms("process_text")))).alias("_terms"))
              .where(F.size("_terms") > 0))
    begins = F.filter(F.sequence(F.lit(0), F.size("_terms") - 1), lambda i: (i == 0) | (F.get("_terms", i) != F.get("_terms", i - 1)))
    counts = F.transform("_begins", lambda i, at: F.struct(
        F.get("_terms", i).alias("term"), (F.coalesce(F.get("_begins", at + 1), F.size("_terms")) - i).cast("long").alias("count")))
    return listed.withColumn("_begins", begins).select(*labels, "content", F.inline(counts))


def _weighted(counts: DataFrame, doc: str) -> DataFrame:
    """Adds the unscaled ``weight`` to ``doc, term, tf``, which holds a term once per document."""
    n = counts.select(F.countDistinct(doc).alias("n"))
    df_t = counts.groupBy("term").agg(F.count(doc).alias("df"))
    return (counts.join(df_t, on="term").crossJoin(F.broadcast(n))
            .withColumn("weight", F.col("tf") * (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1)))


def tfidf(counts: DataFrame, doc: str) -> DataFrame:
    """Smoothed TF-IDF per (doc, term): ``tf * (ln((1+n)/(1+df)) + 1)``, L2-normalised per doc.

    ``counts`` holds ``doc, term, tf``. The number of documents and the per-term document counts
    are aggregates; the one-row document count is attached as a scalar.
    """
    w = _weighted(counts, doc)
    norms = w.groupBy(doc).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return (w.join(norms, on=doc).withColumn("tfidf", F.col("weight") / F.col("norm"))
            .drop("weight", "norm", "n", "df"))


def ad_type_tfidf(counts: DataFrame) -> DataFrame:
    """Terms of each ad type scored and ranked by TF-IDF, from ``ad_type, content, term, count``.

    The summed counts are stored: they are few against the messages, and plans made from their measured
    size broadcast no table that only looks small.
    """
    tf = save_table(counts.where(F.col("ad_type").isNotNull()).groupBy("ad_type", "term").agg(F.sum("count").alias("tf")), "ad-type-terms")
    scored = tfidf(tf, "ad_type")
    w = Window.partitionBy("ad_type").orderBy(F.col("tfidf").desc(), F.col("term").asc())
    return scored.withColumn("rank", F.row_number().over(w)).select("ad_type", "term", "tf", "tfidf", "rank")


def message_tfidf(counts: DataFrame) -> DataFrame:
    """Per-message TF-IDF entries ``content, term, count, w`` with messages as documents.

    The counts are stored, as scoring reads them several times. A message's terms meet in one task, so its
    norm takes no further join.
    """
    weighted = _weighted(save_table(counts.withColumnRenamed("count", "tf"), "message-terms"), "content")
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("content")))
    return weighted.select("content", "term", F.col("tf").alias("count"), (F.col("weight") / norm).alias("w"))
