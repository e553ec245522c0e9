"""Text files in any character set as tables of numbered lines, however large a file is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.functions import text as tx
from worklens.sources.store import path_exists, save_table

UTF8 = "UTF-8"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_LINES = "path string, line_no int, text string"


def _relative_path(spark: SparkSession, folder: str):
    """The path of the row's file below ``folder``, from the escaped address that Spark gives it."""
    raw = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getRawPath().rstrip("/")
    address = F.col("_metadata.file_path")
    below = address.substr(F.instr(address, raw) + len(raw) + 1, F.length(address))
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, folder: str, charset: str = UTF8) -> DataFrame:
    """Every line of every file below ``folder``: ``path`` (relative), ``line_no`` (from 1), ``text``.

    Only a line feed ends a line; all other characters stay. A line that is not valid in ``charset`` has a
    NULL text. An empty file has no lines, and a missing folder no files. Names that begin with ``_`` or
    ``.`` are hidden from Spark's readers and are left out.

    Spark splits large files at line ends. The lines are written once with the start of their split, so that
    their numbers hold if a task runs again; a line's number is its place in the split plus the lines of
    the splits before it.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], _LINES)
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    lines = save_table(read.select(
        _relative_path(spark, folder).alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("file_size"), F.monotonically_increasing_id().alias("id"),
        F.col("value").cast("binary").alias("bytes")), "file-lines")
    splits = lines.groupBy("path", "start").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.first("file_size").alias("file_size"),
        F.sum(F.octet_length("bytes") + 1).alias("size"))
    file = Window.partitionBy("path")
    before = file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # The reader drops a byte order mark at the start of a file; the file is then larger than its lines.
    splits = splits.select("path", "start", "first_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           (F.first("file_size").over(file) - F.sum("size").over(file) >= 2).alias("marked"))
    numbered = lines.join(splits, on=["path", "start"]).withColumn("line_no", (F.col("id") - F.col("first_id") + F.col("before") + 1).cast("int"))
    whole = F.when(F.col("marked") & (F.col("line_no") == 1), F.concat(F.lit(_BYTE_ORDER_MARK), "bytes")).otherwise(F.col("bytes"))
    return numbered.select("path", "line_no", tx.decode_or_null(spark, whole, charset).alias("text"))
