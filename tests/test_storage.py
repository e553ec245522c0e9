"""Re-runs, appends and exports leave exactly the rows they should."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from worklens.plans import approval
from worklens.sources import tables
from worklens.sources.store import ReportStore


def test_empty_rerun_replaces_the_period(spark, tmp_path):
    store, day, other = ReportStore(spark, str(tmp_path)), dt.date(2024, 1, 22), dt.date(2024, 1, 15)
    rows = spark.range(3)
    store.write(rows, "c", day)
    store.write(rows, "c", other)
    store.write(rows.limit(0), "c", day)
    assert store.read_rows("c", day).count() == 0 and store.read_rows("c", other).count() == 3
    store.write(rows, "c", day, mode="append")
    assert [r["rows"] for r in store.summary(["c"], day).collect()] == [3]


def test_leaderboard_does_not_depend_on_earlier_runs(spark, sf0001, tmp_path):
    want = sorted(map(str, approval.approver_rank_change(spark, sf0001).collect()))
    approval.backfill_approver_leaderboard(spark, sf0001)
    for _ in range(2):
        approval.weekly_approver_leaderboard(spark, sf0001, store_root=str(tmp_path))
        rows = ReportStore(spark, str(tmp_path)).read_rows(approval.LEADERBOARD, dt.date(2024, 1, 22))
        assert sorted(map(str, rows.collect())) == want


def test_a_stored_period_replaces_that_of_the_history_table(spark, sf0001, tmp_path):
    store, day = ReportStore(spark, str(tmp_path)), dt.date(2024, 1, 8)
    given = tables.read_table(spark, sf0001, "rank_history")
    store.write(given.where(F.col("date") == F.lit(day)).limit(1), approval.LEADERBOARD, day)
    history = approval.rank_history(spark, sf0001, store)
    assert history.where(F.col("date") == F.lit(day)).count() == 1
    assert history.count() == 1 + given.where(F.col("date") != F.lit(day)).count()
