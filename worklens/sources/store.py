"""The report store: named collections of rows, one partition per report period.

A collection lives at ``<store>/<collection>/period=<yyyy-MM-dd>/``. Writing a period replaces
that period's folder only, also with no rows at all, so a re-run or a restart of a weekly job leaves
each collection holding the period once. The store root is a shared folder: the session setting
``spark.worklens.store`` if present, else a ``worklens-store`` folder beside the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_CONF = "spark.worklens.store"
CHECKPOINT_CONF = "spark.checkpoint.dir"
PERIOD_COL = "period"


def _conf(spark: SparkSession, key: str):
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh folder of its own; a cluster
    session without it is an error, since executors need a folder they all see.
    """
    value = _conf(spark, CHECKPOINT_CONF)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    value = tempfile.mkdtemp(prefix="worklens-checkpoint-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the shared folder."""
    return shared_dir(spark)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under a new folder of the shared checkpoint folder and reads it back.

    Like ``checkpoint()`` this cuts the lineage (a lost executor costs one step, not the whole
    history), and the re-read table carries its measured size, so size estimates of iterative
    plans do not compound from one step to the next.
    """
    import uuid
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_root(spark: SparkSession, root: str | None = None) -> str:
    if root:
        return root.rstrip("/")
    value = _conf(spark, STORE_CONF)
    if value:
        return value.rstrip("/")
    value = shared_dir(spark) + "/worklens-store"
    spark.conf.set(STORE_CONF, value)
    return value


class ReportStore:
    """Collections written by the weekly jobs, addressed by name and period."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = store_root(spark, root)

    def path(self, collection: str) -> str:
        return f"{self.root}/{collection}"

    def write(self, df: DataFrame, collection: str, period: _dt.date, mode: str = "replace") -> None:
        """Write ``df`` as the given period of a collection.

        ``mode='replace'`` overwrites only that period; ``mode='append'`` adds to it.
        """
        folder = f"{self.path(collection)}/{PERIOD_COL}={period.isoformat()}"
        df.write.mode("overwrite" if mode == "replace" else "append").parquet(folder)

    def exists(self, collection: str) -> bool:
        """Whether any period of the collection has been written."""
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        pattern = jvm.org.apache.hadoop.fs.Path(self.path(collection) + f"/{PERIOD_COL}=*/*.parquet")
        found = pattern.getFileSystem(jsc.hadoopConfiguration()).globStatus(pattern)
        return found is not None and len(found) > 0

    def read(self, collection: str, period: _dt.date | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(collection))
        if period is not None:
            df = df.where(F.col(PERIOD_COL) == F.lit(period))
        return df

    def read_rows(self, collection: str, period: _dt.date) -> DataFrame:
        """The stored rows of one period, without the period column."""
        return self.read(collection, period).drop(PERIOD_COL)

    def summary(self, collections: list[str], period: _dt.date) -> DataFrame:
        """One row per collection: ``collection, date, rows`` as held by the store for the period."""
        parts = []
        for name in collections:
            if self.exists(name):
                counted = self.read(name, period).agg(F.count(F.lit(1)).alias("rows"))
            else:
                counted = self.spark.range(1).select(F.lit(0).cast("long").alias("rows"))
            parts.append(counted.select(F.lit(name).alias("collection"), F.lit(period).alias("date"), "rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the store for job-owned tables (rejects, topics, checkpoints, exports)."""
    return "/".join([store_root(spark)] + [p.strip("/") for p in parts])
