"""Text expressions for reported messages: boilerplate removal, tokens, trimming, CP949 length."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Removed from a message before tokenising, in this order of preference at one position: carrier
# and ad tags, the report banner, opt-out phrases with their numbers, a newline or listed punctuation.
BOILERPLATE = (r'(?U)\[Web발신\]|\(광고\)|\[MMS\]|KISA\s*신고\s*메시지|무료거부\s*[0-9]+|[\n()?!"%~/,.^#$_-]'
               r'|무료수신거부\s*[0-9]+|문자무료수신거부\s*[0-9]+')

# Stop words dropped from keyword lists ("hello", "spam", "report").
STOP_WORDS = ("안녕하세요", "스팸", "신고")

# A keyword token: a maximal run of Unicode letters or decimal digits.
KEYWORD_TOKEN = r"[\p{L}\p{Nd}]+"

# A bag-of-words term: a maximal run of Unicode word characters.
WORD_RUN = r"(?U)\w+"

# Sentence boundary: after a run of . ! ? (not inside it), or at a newline.
SENTENCE_BREAK = r"(?<=[.!?])(?![.!?])|\n"

CP949 = "x-windows-949"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Removes leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def strip_boilerplate(c) -> Column:
    return trim_space(F.regexp_replace(_col(c), BOILERPLATE, ""))


def keywords(text, stop_words=STOP_WORDS, min_length: int = 2) -> Column:
    """Distinct tokens of ``min_length``+ characters in first-seen order, minus stop words."""
    tokens = F.regexp_extract_all(_col(text), F.lit(KEYWORD_TOKEN), F.lit(0))
    stops = F.array(*[F.lit(w) for w in stop_words])
    kept = F.filter(tokens, lambda t: (F.length(t) >= min_length) & ~F.array_contains(stops, t))
    return F.array_distinct(kept)


def terms(text, min_length: int = 2) -> Column:
    """Lower-cased word runs of ``min_length``+ characters, repeats kept, in text order."""
    runs = F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN), F.lit(0))
    return F.filter(runs, lambda t: F.length(t) >= min_length)


def sentences(text) -> Column:
    """Trimmed non-empty pieces of a text cut at sentence punctuation runs and newlines."""
    pieces = F.split(_col(text), SENTENCE_BREAK)
    return F.filter(F.transform(pieces, trim_space), lambda p: p != "")


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Lets ``encode``/``decode`` use Java charsets such as CP949 and replace unmappable characters."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def decode_or_null(spark: SparkSession, c, charset: str) -> Column:
    """Bytes as text, or NULL if they are not valid in ``charset`` (UTF-8, or one without U+FFFD)."""
    if charset.upper() == "UTF-8":
        text = _col(c).cast("string")
        return F.when(F.is_valid_utf8(text), text)
    enable_legacy_charsets(spark)
    text = F.decode(_col(c), charset)
    return F.when(~F.contains(text, F.lit("\ufffd")), text)


def cp949_length(c) -> Column:
    """Bytes of the text in CP949; a character CP949 cannot encode counts one byte."""
    return F.octet_length(F.encode(_col(c), CP949))


# Noun stand-in for Korean text when no morphological analyser is supplied. These are Korean
# particles (subject, topic, object, possessive, locative, directional, comitative, additive,
# delimiting) stripped from the end of a word when at least two characters remain, longest first.
PARTICLES = ("에서는", "으로는", "에게서", "에서", "에게", "께서", "으로", "까지", "부터", "보다", "처럼",
             "한테", "이나", "이랑", "에는", "로는", "은", "는", "이", "가", "을", "를", "의", "에", "로",
             "와", "과", "도", "만", "께", "랑")

# Verb and adjective endings (polite, formal, connective, copula): a word ending so is a predicate,
# not a noun.
PREDICATE_ENDINGS = ("습니다", "입니다", "합니다", "니다", "세요", "십시오", "하고", "하여", "해서", "하는",
                     "하면", "되는", "해요", "어요", "아요", "하기", "하다", "되다", "있다", "없다")

# Part-of-speech tags kept from a supplied tagger: common and proper nouns, numerals, pronouns.
NOUN_TAGS = ("NNG", "NNP", "NR", "NP")


def hangul_nouns(text, stop_words=STOP_WORDS, min_length: int = 2) -> Column:
    """Distinct noun-like Hangul words in first-seen order: predicates dropped, a trailing particle
    stripped, words shorter than ``min_length`` and stop words left out.

    A rule-based stand-in for a morphological analyser's noun tags; it does not tag parts of
    speech, so compound and irregular forms are kept or cut as written.
    """
    words = F.regexp_extract_all(_col(text), F.lit(r"\p{IsHangul}+"), F.lit(0))
    predicate = "(" + "|".join(PREDICATE_ENDINGS) + ")$"
    particle = r"^(.{2,}?)(" + "|".join(PARTICLES) + ")$"
    kept = F.filter(words, lambda w: ~w.rlike(predicate))
    stems = F.transform(kept, lambda w: F.regexp_replace(w, particle, "$1"))
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.array_distinct(F.filter(stems, lambda w: (F.length(w) >= min_length) & ~F.array_contains(stops, w)))


def tagged_nouns(text, tagger, stop_words=STOP_WORDS, min_length: int = 2, tags=NOUN_TAGS) -> Column:
    """Distinct nouns in first-seen order from a caller's tagger (``text -> [(word, tag), ...]``),
    applied to Arrow batches by a pandas UDF."""
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    wanted, stops = frozenset(tags), frozenset(stop_words)

    def nouns_of(value):
        seen: dict[str, None] = {}
        for word, tag in tagger(value or ""):
            if tag in wanted and len(word) >= min_length and word not in stops:
                seen.setdefault(word, None)
        return list(seen)

    @pandas_udf("array<string>")
    def run(batch):
        return pd.Series([nouns_of(v) for v in batch])

    return run(_col(text))
