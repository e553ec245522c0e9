"""Approval reports against DuckDB statements and hand-computed cases."""

import datetime as dt

import pytest
from pyspark.sql import Row

from worklens.plans import approval as plan
from worklens.plans import approval_sql as sql
from worklens.operators import approval as ap
from worklens.sources import schemas
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (plan.drafts_per_weekday, sql.DRAFTS_PER_WEEKDAY),
    (plan.drafts_per_form_weekday, sql.DRAFTS_PER_FORM_WEEKDAY),
    (plan.drafts_per_user, sql.DRAFTS_PER_USER),
    (plan.drafts_per_position, sql.DRAFTS_PER_POSITION),
    (plan.drafts_per_department, sql.DRAFTS_PER_DEPARTMENT),
    (plan.approval_outcomes_per_day, sql.APPROVAL_OUTCOMES_PER_DAY),
    (plan.approval_speed_per_user, sql.APPROVAL_SPEED_PER_USER),
    (plan.approval_speed_per_form, sql.APPROVAL_SPEED_PER_FORM),
    (plan.approval_speed_overall, sql.APPROVAL_SPEED_OVERALL),
    (plan.latest_prior_rank_period, sql.LATEST_PRIOR_RANK_PERIOD),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, query, statement):
    assert_same_rows(query(spark, sf001), statement, sf001)


def _activity(spark, rows):
    full = []
    for r in rows:
        d = dict(companyId=4, userId=1, userName="u", deptName=None, position=None, appName="APPROVAl",
                 action="APPROVAL", userAgent="web", time="2024-01-22 09:00:00 +0900", data=None,
                 logDay=dt.date(2024, 1, 22))
        d.update(r)
        full.append(d)
    return spark.createDataFrame(full, schemas.ACTIVITY)


def _roster(spark, rows):
    base = dict(key="1", deptId="d1", userId=1, deptName="D1", companyId=4, deptPath="root", loginId="u1",
                domainName="x", dutyName="m", position="P", time="t", source="s", userName="u",
                snapshotDay=dt.date(2024, 1, 29))
    return spark.createDataFrame([{**base, **r} for r in rows], schemas.ROSTER)


def _payload(**kw):
    d = dict(documentId=None, formName=None, drafterName=None, prevCompletedAt=None, docStatus=None,
             apprStatus=None, code=None, postId=None)
    d.update(kw)
    return d


def test_speed_user_and_form_keep_their_own_duration_rules(spark):
    # Durations 10, 30 and -10 minutes on one form: per user 20 (count 2), per form 10 (count 3).
    acts = [dict(action="DRAFT", data=_payload(documentId=7, formName="F"))]
    for minutes in (10, 30, -10):
        prev = dt.datetime(2024, 1, 22, 9, 0) - dt.timedelta(minutes=minutes)
        acts.append(dict(data=_payload(documentId=7, docStatus="COMPLETE",
                                       prevCompletedAt=prev.strftime("%Y-%m-%dT%H:%M:%S.000+09:00"))))
    activity = _activity(spark, acts)
    roster = _roster(spark, [{}])
    appr = ap.approvals(activity)
    per_user = ap.approval_speed_per_user(appr, roster, dt.date(2024, 1, 22)).collect()
    assert [(r.averageSpeed, r["count"]) for r in per_user] == [(20.0, 2)]
    per_form = ap.approval_speed_per_form(appr, ap.drafts(activity), roster, dt.date(2024, 1, 22)).collect()
    assert [(r.formName, r.averageSpeed, r["count"]) for r in per_form] == [("F", 10.0, 3)]


def test_two_memberships_count_twice_and_outcome_nulls(spark):
    activity = _activity(spark, [dict(action="DRAFT", data=_payload(documentId=1, formName="F")),
                                 dict(data=_payload(documentId=1, docStatus="RETURN"))])
    roster = _roster(spark, [dict(key="1"), dict(key="2", deptId="d2", deptName="D2")])
    joined = ap.with_memberships(ap.draft_counts(ap.drafts(activity)), roster)
    assert [r["count"] for r in ap.drafts_per_weekday(joined, dt.date(2024, 1, 22)).collect()] == [2]
    out = ap.approval_outcomes_per_day(ap.approvals(activity), roster).collect()
    assert [(r.complete, r.withdraw) for r in out] == [(None, 2)]


def test_ranks_and_changes(spark):
    speed = spark.createDataFrame(
        [Row(userName=f"u{i}", userId=i, position="P", deptName="D", deptId="d", deptPath="", averageSpeed=s,
             count=1, type="week", date=dt.date(2024, 1, 22)) for i, s in ((1, 5.0), (2, 5.0), (3, 9.0))])
    ranks = ap.approver_ranks(speed)
    assert rows_of(ranks.select("userId", "totalRank", "posRank")) == [(1, 1, 1), (2, 2, 1), (3, 3, 2)]
    prior = spark.createDataFrame([Row(userId=3, averageSpeed=4.0, posRank=1, totalRank=5)])
    roster = _roster(spark, [dict(userId=i, key=str(i)) for i in (1, 2, 3)])
    change = ap.approver_rank_change(ranks, speed, prior, roster)
    got = {r.userId: (r.cmprTotalRank, r.cmprSpeed, r.memCount, r.posMemCount) for r in change.collect()}
    assert got == {1: (1, 5.0, 3, 3), 2: (2, 5.0, 3, 3), 3: (-2, 5.0, 3, 3)}
