"""Runnable jobs: each public function takes ``(spark, root, ...)`` and returns a DataFrame.

``root`` is the folder holding the input tables as ``<name>.parquet``. Weekly jobs write their
collections to the report store (see ``worklens.sources.store``) and return one summary row per
collection; the other functions return the report rows themselves.
"""
