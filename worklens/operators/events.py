"""Selecting and timing application events of the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens import config
from worklens.functions import times


def with_event_time(activity: DataFrame, time_col: str = "time") -> DataFrame:
    """Adds ``eventTime`` (instant), ``localSecs``, ``eventDate`` (local date); drops unreadable times."""
    return (activity
            .withColumn("eventTime", times.parse_log_time(time_col))
            .where(F.col("eventTime").isNotNull())
            .withColumn("localSecs", times.local_seconds("eventTime"))
            .withColumn("eventDate", times.local_date("localSecs")))


def app_events(activity: DataFrame, app: str, tenant: int = config.TENANT) -> DataFrame:
    """Events of one tenant and one application (exact, case-sensitive names)."""
    return activity.where((F.col("companyId") == tenant) & (F.col("appName") == app))
