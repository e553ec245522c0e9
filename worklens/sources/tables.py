"""Scans of the input tables under a data root.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder, possibly partitioned by its
day column). Scans use declared schemas and plain ``where`` filters, so Catalyst pushes the day
predicates into the Parquet reader (partition pruning for ``logDay=...`` folders, row-group
skipping otherwise) and prunes unused columns, nested ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.config import Period
from worklens.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Whole table with its declared schema (or the file schema for tables without one)."""
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_days(spark: SparkSession, root: str, name: str, start, end, day_col: str = "logDay") -> DataFrame:
    """Rows of a daily log whose landing day lies in ``[start, end]``."""
    return read_table(spark, root, name).where(F.col(day_col).between(F.lit(start), F.lit(end)))


def read_week(spark: SparkSession, root: str, name: str, period: Period) -> DataFrame:
    """The report week's daily folders of a log table (late rows count under their folder)."""
    return read_days(spark, root, name, period.start, period.end)


def read_snapshot(spark: SparkSession, root: str, day, distinct: bool = True) -> DataFrame:
    """Roster snapshot of one day; exact repeated rows are kept once unless ``distinct=False``."""
    df = read_table(spark, root, "roster_daily").where(F.col("snapshotDay") == F.lit(day))
    return df.distinct() if distinct else df
