"""A corpus cleaned in five stages, from raw documents to token ids.

Each stage is a function of ``(spark, docs, root)`` that works on all rows the one before it kept; ``root``
is the folder of input tables. The first four return the columns of their input, the last one adds ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import byte_pairs, contamination, fertility, near_duplicates, personal_data
from worklens.sources.store import shared_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents whose length, repetition and tokeniser fertility are those of prose."""
    rejected = fertility.judge_quality(docs).where("not kept").select("doc_id")
    return docs.join(rejected, on="doc_id", how="left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of every near-duplicate class; of rows with the same id, one."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, on="doc_id", how="left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    leaks = contamination.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), on="doc_id", how="left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data in texts by its kind and updates the length where there is one."""
    out = personal_data.redact_personal_data(docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Byte-level BPE ids of every document: ``doc_id, n_tokens, ids`` (see :mod:`worklens.llm.byte_pairs`)."""
    encoded = byte_pairs.encode_texts(docs)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``documents``, each written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
