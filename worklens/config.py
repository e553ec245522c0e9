"""Defaults shared by the jobs: report period, tenant, application names and local time zone."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Report date used when a caller gives none; every job also takes ``as_of``.
DEFAULT_AS_OF = _dt.date(2024, 1, 29)

# Tenant whose logs feed the reports.
TENANT = 4

# Application and action spellings as they appear in the activity log.
# The approval app really is spelled with a lower-case final "l".
APPROVAL_APP = "APPROVAl"
DRAFT_ACTION = "DRAFT"
APPROVAL_ACTION = "APPROVAL"
EHR_APP = "EHR"
BOARD_APP = "BOARD"
CLOCK_IN = "defaultClockIn"
CLOCK_OUT = "defaultClockOut"
BOARD_ACTIONS = ("RECOMMEND", "READ_CONTENT", "CREATE_CONTENT")

# The nine applications of the adoption reports, in report column order.
ADOPTION_APPS = ("APPROVAl", "ASSET", "WORKS", "BOARD", "CALENDAR", "MAIL", "CHAT", "EHR", "REPORT")

# Days in a report week; adoption rates divide by it.
WEEK_DAYS = 7

# Offset of the company's local time from UTC (the logs are written at +09:00).
LOCAL_UTC_OFFSET_SECONDS = 9 * 3600
LOCAL_UTC_OFFSET_TEXT = "+0900"

# Text that stands for a missing department name in some roster rows.
NULL_TEXT = "null"


def as_date(value) -> _dt.date:
    """Accept a date, a datetime or ISO text and return a date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


@dataclass(frozen=True, order=True)
class Period:
    """One weekly report period.

    The week is ``[as_of - 7 days, as_of)``; results are stamped ``type='week'`` and
    ``date = as_of - 7``; the roster snapshot of ``as_of`` itself describes departments.
    """

    as_of: _dt.date

    @classmethod
    def of(cls, as_of=None) -> "Period":
        return cls(as_date(as_of))

    @property
    def start(self) -> _dt.date:
        return self.as_of - _dt.timedelta(days=7)

    @property
    def end(self) -> _dt.date:
        """Last day of the week, inclusive."""
        return self.as_of - _dt.timedelta(days=1)

    @property
    def stamp(self) -> _dt.date:
        return self.start

    @property
    def snapshot_day(self) -> _dt.date:
        return self.as_of

    def previous_stamps(self, weeks: int = 5) -> list[_dt.date]:
        """Stamps of earlier periods, most recent first: as_of minus 14, 21, ... days."""
        return [self.as_of - _dt.timedelta(days=7 * (i + 2)) for i in range(weeks)]
