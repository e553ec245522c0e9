"""Shapes shared by the report families: roster memberships, headcounts, stamps and rates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens import config

PERSON = ["userId", "userName", "position", "deptName", "deptId", "deptPath"]
DEPT = ["deptName", "deptId", "deptPath"]


def memberships(roster: DataFrame) -> DataFrame:
    """Person and department fields of each roster row (a user may have several rows)."""
    return roster.select(*PERSON)


def membership_counts(roster: DataFrame) -> DataFrame:
    """Roster rows per user: how many times a left join to the roster repeats that user's events."""
    return roster.groupBy("userId").agg(F.count(F.lit(1)).alias("memberships"))


def stamp(df: DataFrame, period_stamp: _dt.date) -> DataFrame:
    """Adds ``type='week'`` and ``date`` = the period stamp."""
    return df.withColumn("type", F.lit("week")).withColumn("date", F.lit(period_stamp))


def not_blank(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def known_dept(c: str = "deptName") -> Column:
    """Department name present: neither NULL nor the text 'null'."""
    return F.col(c).isNotNull() & (F.col(c) != config.NULL_TEXT)


def per_head(counts: DataFrame, roster: DataFrame, key: str, distinct_users: bool,
             extra_filter: Column | None = None) -> DataFrame:
    """Adds ``cmpr`` = count / headcount, the headcount taken from the roster per ``key``.

    ``distinct_users`` counts distinct ``userId``; otherwise roster rows. The headcount table has
    one row per key, a few thousand at most per company, so the join broadcasts under AQE.
    """
    r = roster if extra_filter is None else roster.where(extra_filter)
    agg = F.countDistinct("userId") if distinct_users else F.count(F.lit(1))
    heads = r.groupBy(key).agg(agg.alias("_heads"))
    return (counts.join(heads, on=key, how="left")
            .withColumn("cmpr", F.try_divide(F.col("count").cast("double"), F.col("_heads").cast("double")))
            .drop("_heads"))
