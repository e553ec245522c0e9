"""Inputs of one weekly run, read once and shared by the report families."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens import config
from worklens.config import Period
from worklens.sources import tables


DATA_FIELDS = ("documentId", "formName", "docStatus", "prevCompletedAt", "code", "postId")


@contextmanager
def kept(frame: DataFrame) -> Iterator[DataFrame]:
    """Keeps a reduced frame on the executors while several collections are written from it."""
    frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()


class WeekInputs:
    """Week-filtered logs and the roster snapshot for ``as_of``.

    Frames are lazy; ``persist()`` keeps the tenant's rows and the columns that reports use, for a run
    that feeds many reports from one scan, and ``release()`` frees them.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=None, activity: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.period = Period.of(as_of)
        self._activity = activity
        self._persisted: list[DataFrame] = []

    @cached_property
    def activity(self) -> DataFrame:
        if self._activity is not None:
            return self._activity
        return tables.read_week(self.spark, self.root, "activity_log", self.period)

    @cached_property
    def access(self) -> DataFrame:
        return tables.read_week(self.spark, self.root, "access_log", self.period)

    @cached_property
    def roster(self) -> DataFrame:
        return tables.read_snapshot(self.spark, self.root, self.period.snapshot_day)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)

    def persist(self) -> "WeekInputs":
        data = F.struct(*[F.col(f"data.{field}") for field in DATA_FIELDS]).alias("data")
        os = F.struct(F.struct(F.col("ua.os.family").alias("family")).alias("os")).alias("ua")
        used = {
            "activity": self.activity.where(F.col("companyId") == config.TENANT)
            .select("companyId", "userId", "userName", "appName", "action", "time", "userAgent", data),
            "access": self.access.where(F.col("user") != "-")
            .select("logtype", "user", "method", "path", "code", "time", os),
            "roster": self.roster,
        }
        for name, df in used.items():
            self.__dict__[name] = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
        return self

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
