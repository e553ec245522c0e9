"""worklens: Spark-native weekly analytics over groupware activity logs and reported spam messages.

The package is a set of DataFrame -> DataFrame operators (``worklens.operators``), readers and
writers (``worklens.sources``), column helpers (``worklens.functions``), runnable jobs
(``worklens.plans``) and Structured Streaming ingestion (``worklens.streaming``).
"""

__all__ = ["config"]
