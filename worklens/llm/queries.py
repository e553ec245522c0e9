"""The corpus operators applied to whole tables of a folder: each function takes ``(spark, root)``.

``root`` holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text) as ``<name>.parquet``. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import byte_pairs, class_model, contamination, fertility, licences, near_duplicates
from worklens.llm import personal_data, quality_model, ranked_search, reply_trees, token_alignment, token_files, wordpieces

#: Least score of a text that is predicted to be good.
GOOD_SCORE = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document consists of or names in a line of its own."""
    return licences.scan_licences(_table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and longest-match tokens of each document."""
    return wordpieces.count_tokens(_table(spark, root, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests read back from formatted conversations, to check that formatting loses nothing.

    ``turns_sha256`` covers role, newline, text and newline of every turn, ``loss_sha256`` the text that
    training learns from.
    """
    made = reply_trees.format_conversations(reply_trees.linear_replies(turns))
    read = made.select("tree", "formatted", reply_trees.read_turns(F.col("formatted")).alias("turns"),
                       reply_trees.read_loss_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of each document, at 75 % of shared five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of each document: counts of the four basic kinds, a digest of their spans, all spans."""
    basic = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    own = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(own(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
                        F.sha2(joined(own(*basic)).cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"),
                        F.col("spans.score").alias("scores"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, tokeniser fertility and verdict of each document."""
    return fertility.judge_quality(_table(spark, root, "documents"))


def byte_pair_digests(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of each document and the bytes they decode to, as digests."""
    encoded = byte_pairs.encode_texts(_table(spark, root, "documents"))
    ids = encoded.select(F.struct("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                  F.sha2("ids", 256).alias("ids_sha256")).alias("key"), "ids")
    return byte_pairs.decode_ids(ids, "key").select("key.*", F.sha2("bytes", 256).alias("decoded_sha256"))


def class_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document by a class model; a tenth of the documents is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return class_model.score_texts(_table(spark, root, "documents"), held_out)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, one row per document and item."""
    return contamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files and lists each document's place and checksum, read from the files."""
    return token_files.read_token_files(token_files.write_token_files(_table(spark, root, "documents")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is a good text; labels of a quarter of the documents are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    trusted = _table(spark, root, "labels").where((F.col("quality") == 1) & ~held_out)
    scores = quality_model.score_quality(_table(spark, root, "documents"), trusted, held_out)
    return scores.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def token_alignment_digests(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how common its pairs of tokens are."""
    return token_alignment.align_tokens(_table(spark, root, "documents")).documents().withColumnRenamed("groups", "groups_sha256")


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return ranked_search.build_index(_table(spark, root, "documents")).search(_table(spark, root, "benchmark"), 50)
