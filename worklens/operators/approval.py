"""Approval workflow reports: drafts per weekday, form, user, position and department; outcomes per
day; approval speed per approver, per form and overall; approver ranks and rank changes.

Events are reduced before they meet the roster: drafts to counts per (user, weekday, form),
approvals to sums per (user, day, document). The roster join then multiplies small aggregates
instead of raw events, and a hot account is combined map-side before any shuffle. Each event
still counts once per roster membership of its user, as the reports define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens import config
from worklens.functions import times
from worklens.operators import common, events, ordering


# --- event selection -------------------------------------------------------------------------

def approval_log(activity: DataFrame, tenant: int = config.TENANT, app: str = config.APPROVAL_APP) -> DataFrame:
    """Draft and approval events with only the fields that the reports use, in the layout of the activity log."""
    data = F.struct(*[F.col(f"data.{f}") for f in ("documentId", "formName", "docStatus", "prevCompletedAt")])
    return (events.app_events(activity, app, tenant)
            .where(F.col("action").isin(config.DRAFT_ACTION, config.APPROVAL_ACTION))
            .select("companyId", "appName", "action", "userId", "time", data.alias("data")))


def drafts(activity: DataFrame, tenant: int = config.TENANT, app: str = config.APPROVAL_APP) -> DataFrame:
    """Draft events with a readable time: ``userId, day, formName, documentId``."""
    df = events.app_events(activity, app, tenant).where(F.col("action") == config.DRAFT_ACTION)
    df = events.with_event_time(df)
    return df.select("userId", times.weekday_name("eventDate").alias("day"),
                     F.col("data.formName").alias("formName"), F.col("data.documentId").alias("documentId"))


def approvals(activity: DataFrame, tenant: int = config.TENANT, app: str = config.APPROVAL_APP) -> DataFrame:
    """Approval events with a readable time: ``userId, eventDate, docStatus, documentId, seconds``.

    ``seconds`` is the wall-clock time from ``data.prevCompletedAt`` to the event, NULL when the
    previous completion is missing or unreadable.
    """
    df = events.app_events(activity, app, tenant).where(F.col("action") == config.APPROVAL_ACTION)
    df = events.with_event_time(df)
    seconds = times.wall_clock_seconds("time") - times.wall_clock_seconds("data.prevCompletedAt")
    return df.select("userId", "eventDate", F.col("data.docStatus").alias("docStatus"),
                     F.col("data.documentId").alias("documentId"), seconds.alias("seconds"))


def draft_counts(drafts_df: DataFrame) -> DataFrame:
    """Drafts per (user, weekday, form)."""
    return drafts_df.groupBy("userId", "day", "formName").agg(F.count(F.lit(1)).alias("n"))


def with_memberships(counts: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join to the roster: one row per membership, one row with NULL roster fields if unknown."""
    return counts.join(common.memberships(roster), on="userId", how="left")


# --- draft reports ---------------------------------------------------------------------------

def drafts_per_weekday(joined: DataFrame, period_stamp) -> DataFrame:
    out = joined.groupBy("day").agg(F.sum("n").alias("count"))
    return common.stamp(out, period_stamp)


def drafts_per_form_weekday(joined: DataFrame, period_stamp) -> DataFrame:
    out = joined.groupBy("day", "formName").agg(F.sum("n").alias("count"))
    return common.stamp(out, period_stamp)


def drafts_per_user(joined: DataFrame, period_stamp) -> DataFrame:
    out = (joined.where(common.not_blank("userName"))
           .groupBy("userId", "userName", "deptName", "deptId", "deptPath", "position")
           .agg(F.sum("n").alias("count")))
    return common.stamp(out, period_stamp)


def drafts_per_position(joined: DataFrame, roster: DataFrame, period_stamp) -> DataFrame:
    counts = (joined.where(common.not_blank("position"))
              .groupBy("position").agg(F.sum("n").alias("count")))
    out = common.per_head(counts, roster, "position", distinct_users=True)
    return common.stamp(out.select("position", "count", "cmpr"), period_stamp)


def drafts_per_department(joined: DataFrame, roster: DataFrame, period_stamp) -> DataFrame:
    counts = (joined.where(F.col("deptName").isNotNull())
              .groupBy("deptName", "deptId", "deptPath").agg(F.sum("n").alias("count")))
    out = common.per_head(counts, roster, "deptName", distinct_users=False)
    return common.stamp(out.select("deptName", "deptId", "deptPath", "count", "cmpr"), period_stamp)


# --- approval reports ------------------------------------------------------------------------

def _weighted(approvals_df: DataFrame, roster: DataFrame, keys: list[str], aggs: list) -> DataFrame:
    """Aggregates approvals by ``userId`` + keys and attaches each user's membership count."""
    reduced = approvals_df.groupBy("userId", *keys).agg(*aggs)
    m = common.membership_counts(roster)
    return (reduced.join(m, on="userId", how="left")
            .withColumn("memberships", F.coalesce("memberships", F.lit(1))))


def approval_outcomes_per_day(approvals_df: DataFrame, roster: DataFrame) -> DataFrame:
    """Per event day: ``complete`` (NULL when none) and ``withdraw`` (0 when none) approvals."""
    w = _weighted(approvals_df, roster, ["eventDate"], [
        F.count_if(F.col("docStatus") == "COMPLETE").alias("c"),
        F.count_if(F.col("docStatus") == "RETURN").alias("r"),
    ])
    out = (w.groupBy(F.col("eventDate").alias("date"))
           .agg(F.sum(F.col("c") * F.col("memberships")).alias("complete"),
                F.sum(F.col("r") * F.col("memberships")).alias("withdraw")))
    return (out.where((F.col("complete") + F.col("withdraw")) > 0)
            .select("date", F.nullif("complete", F.lit(0)).alias("complete"), "withdraw"))


def approval_speed_per_user(approvals_df: DataFrame, roster: DataFrame, period_stamp) -> DataFrame:
    """Mean minutes per approver and membership over positive durations."""
    positive = approvals_df.where(F.col("seconds") > 0)
    reduced = positive.groupBy("userId").agg(F.sum("seconds").alias("s"), F.count(F.lit(1)).alias("k"))
    joined = reduced.join(common.memberships(roster), on="userId", how="left")
    out = (joined.groupBy("userName", "userId", "position", "deptName", "deptId", "deptPath")
           .agg((F.sum("s") / F.sum("k") / 60.0).alias("averageSpeed"),
                F.sum(F.when(F.col("userName").isNotNull(), F.col("k")).otherwise(0)).alias("count")))
    return common.stamp(out, period_stamp)


def approval_speed_per_form(approvals_df: DataFrame, drafts_df: DataFrame, roster: DataFrame,
                            period_stamp) -> DataFrame:
    """Mean minutes per form for documents drafted in the same week, non-positive durations kept."""
    forms = drafts_df.select("documentId", "formName").distinct().where(F.col("formName").isNotNull())
    w = _weighted(approvals_df, roster, ["documentId"], [
        F.sum("seconds").alias("s"), F.count("seconds").alias("timed"), F.count(F.lit(1)).alias("k")])
    joined = w.join(forms, on="documentId", how="inner")
    m = F.col("memberships")
    out = (joined.groupBy("formName")
           .agg((F.sum(F.col("s") * m) / F.sum(F.col("timed") * m) / 60.0).alias("averageSpeed"),
                F.sum(F.col("k") * m).alias("count")))
    return common.stamp(out, period_stamp)


def approval_speed_overall(speed_per_user: DataFrame, period_stamp) -> DataFrame:
    """Unweighted mean of the per-approver means and the sum of their counts; one row."""
    out = speed_per_user.agg(F.avg("averageSpeed").alias("averageSpeed"), F.sum("count").alias("count"))
    return common.stamp(out, period_stamp)


# --- leaderboard -----------------------------------------------------------------------------

RANK_COLUMNS = ["userId", "userName", "position", "averageSpeed", "count", "type", "date", "totalRank", "posRank"]


def approver_ranks(speed_per_user: DataFrame) -> DataFrame:
    """Fastest first: ``totalRank`` numbers all approvers, ``posRank`` is a dense rank per position.

    The input holds one row per approver; both ranks are numbered by a range-partitioned sort
    with per-partition offsets, so no single task holds all approvers.
    """
    base = speed_per_user.drop("deptName", "deptId", "deptPath").distinct()
    total = [F.col("averageSpeed").asc_nulls_last(), F.col("userId").asc(),
             F.col("userName").asc_nulls_first(), F.col("position").asc_nulls_first()]
    ranked = ordering.rank_rows(base, total, [], "totalRank", method="row")
    ranked = ordering.rank_rows(ranked, [F.col("averageSpeed").asc_nulls_last()], ["averageSpeed"], "posRank",
                                partition=["position"], method="dense")
    return ranked.select(*RANK_COLUMNS)


def latest_prior_period(history: DataFrame, period) -> DataFrame:
    """All history rows of the most recent stored stamp among as_of minus 14, 21, 28, 35, 42 days."""
    candidates = history.where(F.col("date").isin(period.previous_stamps()))
    chosen = candidates.agg(F.max("date").alias("_chosen"))
    return candidates.join(F.broadcast(chosen), F.col("date") == F.col("_chosen"), "left_semi")


CHANGE_COLUMNS = ["position", "userId", "userName", "averageSpeed", "count", "type", "date", "totalRank",
                  "posRank", "cmprTotalRank", "cmprPosRank", "cmprSpeed", "memCount", "posMemCount",
                  "deptId", "deptName", "deptPath"]


def approver_rank_change(ranks: DataFrame, speed_per_user: DataFrame, prior: DataFrame,
                         roster: DataFrame) -> DataFrame:
    """This week's ranks against the prior period, with headcounts and each department membership."""
    p = (prior.select("userId", F.col("averageSpeed").alias("_pSpeed"), F.col("posRank").alias("_pPos"),
                      F.col("totalRank").alias("_pTotal")).distinct())
    has_prior = F.col("_pTotal").isNotNull() & (F.col("count") > 0)
    cur = (ranks.join(p, on="userId", how="left")
           .withColumn("cmprTotalRank", F.when(has_prior, F.col("totalRank") - F.col("_pTotal"))
                       .otherwise(F.col("totalRank")).cast("int"))
           .withColumn("cmprPosRank", F.when(has_prior, F.col("posRank") - F.col("_pPos"))
                       .otherwise(F.col("posRank")).cast("int"))
           .withColumn("cmprSpeed", F.round(F.when(has_prior, F.col("averageSpeed") - F.col("_pSpeed"))
                                            .otherwise(F.col("averageSpeed")), 0))
           .withColumn("averageSpeed", F.round("averageSpeed", 2))
           .drop("_pSpeed", "_pPos", "_pTotal"))
    mem = roster.agg(F.count(F.lit(1)).alias("memCount"))
    pos = roster.groupBy("position").agg(F.count(F.lit(1)).alias("posMemCount"))
    depts = speed_per_user.select("userId", "userName", "position", *common.DEPT).distinct()
    keyed = (cur.join(pos, on="position", how="inner")
             .crossJoin(F.broadcast(mem)))
    d = depts.select(F.col("userId").alias("_u"), F.col("userName").alias("_n"), F.col("position").alias("_p"),
                     *common.DEPT)
    out = keyed.join(d, (keyed.userId == d._u) & keyed.userName.eqNullSafe(d._n) & keyed.position.eqNullSafe(d._p),
                     "inner")
    return out.select(*CHANGE_COLUMNS)


def history_rows(rank_change: DataFrame) -> DataFrame:
    """Leaderboard rows in the stored history layout."""
    return rank_change.select("userId", "userName", "position", "averageSpeed", "posRank", "totalRank",
                              "type", "date").distinct()
