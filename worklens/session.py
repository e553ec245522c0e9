"""Session settings the jobs are written for, and a session builder that applies them.

Adaptive query execution re-plans joins and shuffle partition counts from measured sizes; its
skew-join split matters here because one shared front-desk login can hold a large share of all
activity rows. The checkpoint folder must be shared by all executors: the cluster names it in
``spark.checkpoint.dir``; only a local session without it gets a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Timestamps are instants; local days come from the configured UTC offset, not the session zone.
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies :data:`SETTINGS` to a running session, leaving values the cluster already set."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def build(app_name: str = "worklens", master: str | None = None) -> SparkSession:
    """A session with :data:`SETTINGS`; ``master`` only for local runs (clusters pass it on submit)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master).config("spark.ui.enabled", "false")
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
