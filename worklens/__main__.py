"""Command line: ``python -m worklens <job> --root <tables folder> [--as-of yyyy-MM-dd] [--show N]``.

``<job>`` is any function of ``worklens.plans`` taking ``(spark, root)``, e.g. ``weekly.weekly_report_run``
or ``corpus.spam_keyword_extraction``. The result is written to ``--out`` as Parquet, or its first
rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from worklens import session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="worklens")
    parser.add_argument("job", help="module.function under worklens.plans, e.g. weekly.weekly_report_run")
    parser.add_argument("--root", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--as-of", default=None, help="report date for weekly jobs (yyyy-MM-dd)")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"worklens.plans.{module_name}"), func_name)
    spark = session.build(f"worklens {args.job}", args.master)
    kwargs = {"as_of": args.as_of} if args.as_of else {}
    result = job(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    spark.stop()


if __name__ == "__main__":
    main()
