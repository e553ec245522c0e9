"""Ordering helpers: least row per group with NULLs last, and a distributed global row number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.sources.store import ensure_checkpoint_dir

_ROW_BITS = 33


def nulls_last_key(*cols: str) -> Column:
    """A struct whose ascending order is the given columns' ascending order with NULLs last."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)


def least_per_group(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """One row per group: the least by ``order`` (ascending, NULLs last).

    A single aggregation with map-side partial minima, so a group holding a large share of all
    rows is reduced on every partition before the shuffle. Columns outside ``group`` and ``order``
    are taken from the same least row.
    """
    rest = [c for c in df.columns if c not in group and c not in order]
    key = nulls_last_key(*order, *rest)
    best = df.groupBy(*group).agg(F.min(key).alias("_k"))
    return best.select(*group, *[F.col(f"_k.{c}").alias(c) for c in order + rest]).select(*df.columns)


def global_row_number(df: DataFrame, order: list[Column], name: str = "row") -> DataFrame:
    """Adds a 0-based row number in the total order ``order`` without a single-partition window.

    The sorted rows get partition-local ids, are checkpointed so the ids stay fixed if a task is
    retried, and each partition's offset is the running total of the earlier partitions' counts
    (a table with one row per partition, broadcast back).
    """
    ensure_checkpoint_dir(df.sparkSession)
    mask = (1 << _ROW_BITS) - 1
    ided = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ided = ided.withColumn("_part", F.shiftright("_mid", _ROW_BITS))
    counts = ided.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = ided.join(F.broadcast(offsets), on="_part", how="inner")
    return out.withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(mask))).drop("_part", "_mid", "_off")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` with NULL equal to NULL, keeping the left's key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def rank_rows(df: DataFrame, order: list[Column], ties: list[str], name: str = "rank",
              partition: list[str] | None = None, method: str = "rank") -> DataFrame:
    """Adds a 1-based rank like SQL's ``row_number``, ``rank`` or ``dense_rank`` window functions,
    without gathering a whole partition (or the whole frame) into one task.

    ``order`` is the ranking order; ``ties`` names the columns whose equal values share a rank
    (``rank``/``dense``); ``partition`` restarts the numbering per value. Rows are numbered in the
    global order ``partition, order`` by :func:`global_row_number`; a partition's numbers are then
    shifted by the first number of that partition, and tied rows take the first number of their tie.
    """
    partition = partition or []
    full = [F.col(p).asc_nulls_first() for p in partition] + list(order)
    if method == "dense":
        keys = partition + ties
        distinct = df.select(*keys).distinct()
        numbered = global_row_number(distinct, [F.col(p).asc_nulls_first() for p in partition] + list(order), "_row")
    else:
        keys = partition + ties if method == "rank" else None
        numbered = global_row_number(df, full, "_row")
    if partition:
        starts = numbered.groupBy(*partition).agg(F.min("_row").alias("_start"))
        numbered = _null_safe_join(numbered, starts, partition).withColumn("_row", F.col("_row") - F.col("_start"))
        numbered = numbered.drop("_start")
    if method == "row":
        return numbered.withColumn(name, (F.col("_row") + 1).cast("int")).drop("_row")
    if method == "rank":
        firsts = numbered.groupBy(*keys).agg(F.min("_row").alias("_first"))
        out = _null_safe_join(numbered.drop("_row"), firsts, keys)
        return out.withColumn(name, (F.col("_first") + 1).cast("int")).drop("_first")
    if method == "dense":
        out = _null_safe_join(df, numbered, keys)
        return out.withColumn(name, (F.col("_row") + 1).cast("int")).drop("_row")
    raise ValueError(f"unknown rank method {method!r}")
