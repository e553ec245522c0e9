"""Weekly approval report and approver leaderboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.config import Period
from worklens.operators import approval as ap
from worklens.plans.inputs import WeekInputs, kept
from worklens.sources import tables
from worklens.sources.store import ReportStore, scratch_path

APPROVAL_COLLECTIONS = {
    "apvlUsePerDay": "drafts_per_weekday",
    "apvlFormPerDay": "drafts_per_form_weekday",
    "apvlDraftUserCount": "drafts_per_user",
    "apvlDraftPosCount": "drafts_per_position",
    "apvlDraftDeptCount": "drafts_per_department",
    "apvlCmplWdraw": "approval_outcomes_per_day",
    "apvlSpeed": "approval_speed_per_user",
    "apvlSpeedForm": "approval_speed_per_form",
    "apvlSpeedAvg": "approval_speed_overall",
}


class ApprovalReports:
    """All approval outputs of one week, sharing the selected draft and approval events."""

    def __init__(self, inputs: WeekInputs):
        self.inputs = inputs
        self.stamp = inputs.period.stamp
        self.roster = inputs.roster
        self.log = ap.approval_log(inputs.activity)
        self.drafts = ap.drafts(self.log)
        self.approvals = ap.approvals(self.log)
        self.draft_joined = ap.with_memberships(ap.draft_counts(self.drafts), self.roster)

    def drafts_per_weekday(self):
        return ap.drafts_per_weekday(self.draft_joined, self.stamp)

    def drafts_per_form_weekday(self):
        return ap.drafts_per_form_weekday(self.draft_joined, self.stamp)

    def drafts_per_user(self):
        return ap.drafts_per_user(self.draft_joined, self.stamp)

    def drafts_per_position(self):
        return ap.drafts_per_position(self.draft_joined, self.roster, self.stamp)

    def drafts_per_department(self):
        return ap.drafts_per_department(self.draft_joined, self.roster, self.stamp)

    def approval_outcomes_per_day(self):
        return ap.approval_outcomes_per_day(self.approvals, self.roster)

    def approval_speed_per_user(self):
        return ap.approval_speed_per_user(self.approvals, self.roster, self.stamp)

    def approval_speed_per_form(self):
        return ap.approval_speed_per_form(self.approvals, self.drafts, self.roster, self.stamp)

    def approval_speed_overall(self):
        return ap.approval_speed_overall(self.approval_speed_per_user(), self.stamp)

    def approver_ranks(self):
        return ap.approver_ranks(self.approval_speed_per_user())

    def approver_rank_change(self, history: DataFrame, speed: DataFrame | None = None):
        prior = ap.latest_prior_period(history, self.inputs.period)
        speed = speed or self.approval_speed_per_user()
        return ap.approver_rank_change(ap.approver_ranks(speed), speed, prior, self.roster)

    def write_all(self, store: ReportStore) -> list[str]:
        with kept(self.log):
            for collection, method in APPROVAL_COLLECTIONS.items():
                store.write(getattr(self, method)(), collection, self.stamp)
        return list(APPROVAL_COLLECTIONS)


def _reports(spark, root, as_of) -> ApprovalReports:
    return ApprovalReports(WeekInputs(spark, root, as_of))


def drafts_per_weekday(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Drafts of the report week per weekday, once per roster membership of the drafter."""
    return _reports(spark, root, as_of).drafts_per_weekday()


def drafts_per_form_weekday(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Drafts of the report week per weekday and form name."""
    return _reports(spark, root, as_of).drafts_per_form_weekday()


def drafts_per_user(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Drafts per drafter and department membership, for drafters with a roster name."""
    return _reports(spark, root, as_of).drafts_per_user()


def drafts_per_position(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Drafts per job position, with drafts per distinct roster user of the position."""
    return _reports(spark, root, as_of).drafts_per_position()


def drafts_per_department(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Drafts per department, with drafts per roster row of the same department name."""
    return _reports(spark, root, as_of).drafts_per_department()


def approval_outcomes_per_day(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Completed and returned approvals per event day."""
    return _reports(spark, root, as_of).approval_outcomes_per_day()


def approval_speed_per_user(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Mean approval minutes per approver and membership over positive durations."""
    return _reports(spark, root, as_of).approval_speed_per_user()


def approval_speed_per_form(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Mean approval minutes per form for documents drafted the same week."""
    return _reports(spark, root, as_of).approval_speed_per_form()


def approval_speed_overall(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unweighted mean of the approvers' mean speeds and the total of their counts."""
    return _reports(spark, root, as_of).approval_speed_overall()


def approver_ranks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """This week's approvers ranked by mean speed, overall and within position."""
    return _reports(spark, root, as_of).approver_ranks()


def rank_history(spark: SparkSession, root: str, store: ReportStore | None = None) -> DataFrame:
    """Stored leaderboard history: the periods this store has written, and those of the given history table
    that it has not."""
    hist = tables.read_table(spark, root, "rank_history")
    if store is not None and store.exists(LEADERBOARD):
        written = ap.history_rows(store.read(LEADERBOARD).drop("period"))
        hist = hist.join(written.select("date").distinct(), on="date", how="left_anti").unionByName(written)
    return hist


def latest_prior_rank_period(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All stored leaderboard rows of the latest earlier period (up to five weekly stamps back)."""
    return ap.latest_prior_period(tables.read_table(spark, root, "rank_history"), Period.of(as_of))


def approver_rank_change(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Leaderboard with rank and speed changes against the latest earlier stored period."""
    return _reports(spark, root, as_of).approver_rank_change(tables.read_table(spark, root, "rank_history"))


def weekly_approval_report(spark: SparkSession, root: str, as_of=None, store_root: str | None = None,
                           inputs: WeekInputs | None = None) -> DataFrame:
    """Writes the nine approval collections for the week and returns ``collection, date, rows``."""
    store = ReportStore(spark, store_root)
    reports = ApprovalReports(inputs or WeekInputs(spark, root, as_of))
    names = reports.write_all(store)
    return store.summary(names, reports.stamp)


LEADERBOARD = "homeApvlRank"
PERIOD_RANGE = "infoDateRange"


def report_period_range(spark: SparkSession, period: Period) -> DataFrame:
    """One row: first and last day of the report week, stamped."""
    return spark.range(1).select(F.lit(period.start).alias("startDate"), F.lit(period.end).alias("endDate"),
                                 F.lit("week").alias("type"), F.lit(period.stamp).alias("date"))


def run_leaderboard(spark: SparkSession, reports: ApprovalReports, history: DataFrame, store: ReportStore,
                    speed: DataFrame | None = None) -> list[str]:
    """Writes the leaderboard; ``speed`` is the week's speed per approver where it has been stored already."""
    period = reports.inputs.period
    with kept(speed or reports.approval_speed_per_user()) as speed:
        store.write(reports.approver_rank_change(history, speed), LEADERBOARD, period.stamp)
    store.write(report_period_range(spark, period), PERIOD_RANGE, period.stamp)
    return [LEADERBOARD, PERIOD_RANGE]


def weekly_approver_leaderboard(spark: SparkSession, root: str, as_of=None, store_root: str | None = None,
                                inputs: WeekInputs | None = None) -> DataFrame:
    """Ranks this week's approvers against the latest earlier period and writes the leaderboard."""
    store = ReportStore(spark, store_root)
    reports = ApprovalReports(inputs or WeekInputs(spark, root, as_of))
    names = run_leaderboard(spark, reports, rank_history(spark, root, store), store)
    return store.summary(names, reports.stamp)


def backfill_approver_leaderboard(spark: SparkSession, root: str, weeks=("2024-01-22", "2024-01-29"),
                                  snapshot_as_of=None, store_root: str | None = None) -> DataFrame:
    """Runs the leaderboard for each week, oldest first, each comparing with the history so far.

    Every week uses the roster snapshot of ``snapshot_as_of`` (default: the last week's as_of);
    each week's rows are written to the leaderboard collection before the next week reads it. Without
    ``store_root`` that collection lies apart from the weekly run's, which compares with its own history.
    """
    ordered = sorted(Period.of(w) for w in weeks)
    snap = Period.of(snapshot_as_of or ordered[-1].as_of).snapshot_day
    store = ReportStore(spark, store_root or scratch_path(spark, "leaderboard-backfill"))
    base = tables.read_table(spark, root, "rank_history")
    written = []
    for period in ordered:
        roster = tables.read_snapshot(spark, root, snap)
        inputs = WeekInputs(spark, root, period.as_of)
        inputs.__dict__["roster"] = roster
        reports = ApprovalReports(inputs)
        history = base
        if written:
            stored = store.read(LEADERBOARD).where(F.col("period").isin(written)).drop("period")
            history = history.unionByName(ap.history_rows(stored))
        store.write(reports.approver_rank_change(history), LEADERBOARD, period.stamp)
        written.append(period.stamp)
    return store.read(LEADERBOARD).where(F.col("period").isin(written)).drop("period")
