"""Reported-spam corpus jobs: cleaning dumps into the corpus, de-duplication, profiles, keyword
features and term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions import text as tx
from worklens.operators import corpus as op
from worklens.operators import stems
from worklens.sources import dumps, tables
from worklens.sources.store import scratch_path


def _corpus(spark, root) -> DataFrame:
    return tables.read_table(spark, root, "spam_corpus")


def _unique(spark, root) -> DataFrame:
    return op.dedupe_messages(_corpus(spark, root))


def _features(spark, root) -> DataFrame:
    return op.keyword_features(op.strip_text(_unique(spark, root)))


def read_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lines of the dump files below ``folder``: ``monthly/`` in UTF-8, ``yearly/`` in CP949."""
    parts = [dumps.read_lines(spark, f"{folder}/{kind}", charset).withColumn("path", F.concat(F.lit(f"{kind}/"), "path"))
             for kind, charset in (("monthly", dumps.UTF8), ("yearly", tx.CP949))]
    return parts[0].unionByName(parts[1])


def consolidate_monthly_complaints(spark: SparkSession, root: str, month: str = "202211",
                                   out_path: str | None = None) -> DataFrame:
    """Cleans one month of pipe-delimited dump files into complaint rows and writes them by month."""
    lines = (tables.read_table(spark, root, "spam_dump_lines")
             .where(F.col("path").startswith(f"monthly/{month}/"))
             .select("path", "line_no", F.decode("line", "UTF-8").alias("line")))
    rows = op.monthly_complaints(lines)
    out = out_path or scratch_path(spark, "corpus", "monthly")
    rows.write.mode("overwrite").parquet(f"{out}/month={month}")
    return spark.read.parquet(out).where(F.col("month") == month).select(*op.CORPUS)


def consolidate_yearly_dumps(spark: SparkSession, root: str, prefix: str = "yearly/",
                             out_path: str | None = None) -> DataFrame:
    """Repairs CP949 yearly dump lines whose content holds pipes into one corpus table."""
    tx.enable_legacy_charsets(spark)
    lines = (tables.read_table(spark, root, "spam_dump_lines").where(F.col("path").startswith(prefix))
             .select("path", "line_no", F.decode("line", tx.CP949).alias("line")))
    rows, rejects = op.repair_yearly(lines)
    out = out_path or scratch_path(spark, "corpus", "yearly")
    rejects.write.mode("overwrite").parquet(out + "_rejects")
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def message_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per report: characters, whether exactly 400, and CP949 bytes of the content."""
    tx.enable_legacy_charsets(spark)
    return op.length_profile(_corpus(spark, root))


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reports per spam channel and per ad category."""
    return op.label_counts(_corpus(spark, root))


def ad_types_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Ad categories ranked by reports within each channel."""
    return op.labels_by_channel(_corpus(spark, root))


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """One report per exact message text, the earliest reported."""
    return _unique(spark, root)


def unique_ad_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct texts per first-report ad category, plus a total."""
    return op.unique_label_counts(_unique(spark, root))


def corpus_row_batches(spark: SparkSession, root: str, size: int = 100_000) -> DataFrame:
    """Every report with its batch number in report order, batches of ``size`` rows."""
    return op.batch_rows(_corpus(spark, root), size)


def messages_of_segment(spark: SparkSession, root: str, column: str = "ad_type", value: str = "주식") -> DataFrame:
    """All reports whose ``column`` equals ``value`` (default: the stock-tip category)."""
    return op.select_segment(_corpus(spark, root), column, value)


def strip_message_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated messages with tags, banners, opt-out phrases and punctuation removed."""
    return op.strip_text(_unique(spark, root))


def extract_message_keywords(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated messages with their distinct keywords in first-seen order."""
    return _features(spark, root)


def extract_message_nouns(spark: SparkSession, root: str, tagger=None) -> DataFrame:
    """De-duplicated messages with their distinct nouns in first-seen order.

    ``tagger`` is an optional Korean morphological analyser (``text -> [(word, tag)]``) whose
    common, proper, numeral and pronoun tags are kept. Without one, nouns are the stems that
    :func:`message_word_stems` learns from the same messages, predicate forms left out.
    """
    stripped = op.strip_text(_unique(spark, root))
    return op.noun_features(stripped, tagger, stems=None if tagger else message_word_stems(spark, root))


def message_word_stems(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the messages with its count and the stem that the corpus shows it to have."""
    return stems.learn_stems(stems.words_of(op.strip_text(_unique(spark, root))))


def keyword_rich_messages(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """De-duplicated messages with at least ``n`` distinct keywords."""
    return op.keyword_rich(_features(spark, root), n)


def spam_keyword_extraction(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Tokenising job: writes the keyword-rich message feature table and returns it."""
    out = out_path or scratch_path(spark, "corpus", "features")
    op.keyword_rich(_features(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def keyword_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Keywords by the number of keyword-rich messages containing them."""
    return op.keyword_frequency(op.keyword_rich(_features(spark, root)))


def corpus_keyword_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Keyword pairs by the number of keyword-rich messages that hold both."""
    return op.keyword_pairs(op.keyword_rich(_features(spark, root)))


def top_keywords_per_ad_type(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` keywords found in most keyword-rich messages of each ad category."""
    return op.top_keywords(op.keyword_rich(_features(spark, root)), "ad_type", k)


def split_message_sentences(spark: SparkSession, root: str) -> DataFrame:
    """One row per sentence of each de-duplicated message."""
    return op.split_sentences(_unique(spark, root))


def message_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bag-of-words counts per de-duplicated message."""
    return op.term_counts(op.strip_text(_unique(spark, root)))


def ad_type_term_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF scores and ranks of terms per ad category, each category one document."""
    return op.ad_type_tfidf(op.term_counts(op.strip_text(_unique(spark, root)), "ad_type"))
