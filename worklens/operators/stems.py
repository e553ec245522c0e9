"""Word stems learned from a corpus alone: where a noun ends and a particle or a joined word begins.

A prefix that belongs together is likely once it has begun (cohesion), and many different characters follow
it (branching entropy). The prefix of a word with the greatest product of the two is its stem. No list of
particles decides, so a noun that happens to end like one stays whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions import text as tx
from worklens.sources.store import save_table

# Scores this close count as equal.
TOLERANCE = 1e-9
# Longer words are looked at beyond this length only if another word begins with the same characters.
USUAL_LENGTH = 32


def words_of(stripped: DataFrame) -> DataFrame:
    """Every keyword token of two or more characters in ``process_text``, repeats kept: ``word``."""
    tokens = F.regexp_extract_all("process_text", F.lit(tx.KEYWORD_TOKEN), F.lit(0))
    return stripped.select(F.explode(tokens).alias("word")).where(F.length("word") >= 2)


def _prefixes(counts: DataFrame) -> DataFrame:
    """``word, count, n`` for the lengths ``n`` of all prefixes that more than this word might share."""
    head = F.substring("word", 1, USUAL_LENGTH)
    shared = (counts.where(F.length("word") > USUAL_LENGTH).groupBy(head.alias("head")).agg(F.count(F.lit(1)).alias("words"))
              .where("words > 1").select("head"))
    long = counts.where(F.length("word") > USUAL_LENGTH).withColumn("head", head)
    lengths = lambda end: F.explode(F.sequence(F.lit(2), end)).alias("n")
    usual = counts.select("word", "count", lengths(F.least(F.length("word"), F.lit(USUAL_LENGTH))))
    beyond = long.join(shared, on="head", how="left_semi").select(
        "word", "count", F.explode(F.sequence(F.lit(USUAL_LENGTH + 1), F.length("word"))).alias("n"))
    return usual.unionByName(beyond)


def learn_stems(words: DataFrame) -> DataFrame:
    """One row per distinct word: ``word, count, stem, score``.

    With ``N(p)`` the occurrences that begin with ``p``, a prefix of two or more characters scores
    ``(N(p) / N(first character)) ** (1 / (length - 1))`` times the entropy of what follows it, the end of the
    word being one possibility. Of prefixes with the greatest score the longest is the stem; a word whose
    prefixes are never followed by different characters is its own stem, with score 0. The result is
    stored, so that it can be used more than once.
    """
    counts = save_table(words.groupBy("word").agg(F.count(F.lit(1)).alias("count")), "word-counts")
    cut = _prefixes(counts).withColumn("prefix", F.expr("substring(word, 1, n)"))
    followers = cut.groupBy("prefix", F.expr("substring(word, n + 1, 1)").alias("next")).agg(F.sum("count").alias("m"))
    branching = (followers.groupBy("prefix").agg(F.sum("m").alias("n_prefix"), F.count(F.lit(1)).alias("ways"),
                                                 F.sum(F.col("m") * F.ln("m")).alias("s"))
                 .where("ways > 1")
                 .select("prefix", "n_prefix", (F.ln("n_prefix") - F.col("s") / F.col("n_prefix")).alias("entropy"),
                         F.substring("prefix", 1, 1).alias("initial")))
    initials = counts.groupBy(F.substring("word", 1, 1).alias("initial")).agg(F.sum("count").alias("n_initial"))
    cohesion = F.pow(F.col("n_prefix") / F.col("n_initial"), 1 / (F.length("prefix") - 1))
    scored = branching.join(initials, on="initial").select("prefix", (cohesion * F.col("entropy")).alias("value"))
    best = (cut.select("word", "n", "prefix").join(scored, on="prefix").groupBy("word")
            .agg(F.max("value").alias("score"), F.collect_list(F.struct("n", "value")).alias("all")))
    longest = F.array_max(F.transform(F.filter("all", lambda p: p["value"] >= F.col("score") - TOLERANCE), lambda p: p["n"]))
    found = best.where(F.col("score") > TOLERANCE).select("word", "score", longest.alias("n"))
    return save_table(counts.join(found, on="word", how="left").select(
        "word", "count", F.coalesce(F.expr("substring(word, 1, n)"), "word").alias("stem"), F.coalesce("score", F.lit(0.0)).alias("score")),
        "word-stems")


def noun_table(stems: DataFrame) -> DataFrame:
    """``word, noun`` for words whose noun differs from them.

    That is the stem, or for a word seen in one form only, the word without its particle if the rest
    occurs by itself.
    """
    rest = F.regexp_replace("word", r"^(.{2,}?)(" + "|".join(tx.PARTICLES) + ")$", "$1")
    alone = stems.where(F.col("score") == 0).select("word", rest.alias("noun")).where("noun <> word")
    known = stems.select(F.col("stem").alias("noun")).distinct()
    return (stems.where("stem <> word").select("word", F.col("stem").alias("noun"))
            .unionByName(alone.join(known, on="noun", how="left_semi").select("word", "noun")))


def message_nouns(stripped: DataFrame, stems: DataFrame, stop_words=tx.STOP_WORDS, min_length: int = 2) -> DataFrame:
    """``content, noun``: each message's distinct nouns in first-seen order, predicates and stop words left out.

    Messages without any noun have no row. They are stored with a number, which stands for the message at each of its words.
    """
    messages = save_table(stripped.select("content", "process_text").distinct().withColumn("id", F.monotonically_increasing_id()), "noun-messages")
    words = messages.select("id", F.posexplode(F.regexp_extract_all("process_text", F.lit(r"\p{IsHangul}+"), F.lit(0))).alias("at", "word"))
    words = words.where(~F.col("word").rlike("(" + "|".join(tx.PREDICATE_ENDINGS) + ")$"))
    nouns = (words.join(noun_table(stems), on="word", how="left").select("id", "at", F.coalesce("noun", "word").alias("noun"))
             .where((F.length("noun") >= min_length) & ~F.col("noun").isin(*stop_words)))
    first = nouns.groupBy("id", "noun").agg(F.min("at").alias("at"))
    lists = first.groupBy("id").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "noun"))), lambda p: p["noun"]).alias("noun"))
    return messages.join(lists, on="id").select("content", "noun")
