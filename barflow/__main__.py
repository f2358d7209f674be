"""Run one named job: ``python -m barflow JOB TABLES_DIR OUTPUT``.

Also usable with ``spark-submit``.  The job reads the Parquet tables in
``TABLES_DIR`` and its result is written to ``OUTPUT`` as Parquet (or shown
with ``--show``).  ``python -m barflow --list`` lists the jobs.

``morning_refresh`` with ``--store FOLDER`` is the daily run: it refreshes up to
``--as-of`` (today, if not given) and goes on from what earlier runs left there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from barflow.plans import queries
from barflow.session import build_session


def available_jobs() -> dict:
    """Every public ``(spark, tables_dir)`` function of :mod:`barflow.plans.queries`."""
    jobs = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, write or show its result."""
    parser = argparse.ArgumentParser(prog="barflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    parser.add_argument("--master", default=None, help="Spark master when not using spark-submit")
    parser.add_argument("--store", help="folder where daily runs of morning_refresh keep their tables")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="day of the daily run (default: today)")
    parser.add_argument("--batch-time", type=dt.datetime.fromisoformat, help="insert time of its rows (default: now)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir or not (args.output or args.show):
        parser.error("give a job from --list, a tables folder, and an output path or --show N")
    if (args.store or args.as_of or args.batch_time) and not (args.store and args.job == "morning_refresh"):
        parser.error("--as-of and --batch-time need --store, which goes with morning_refresh only")
    spark = build_session(args.master) if args.master else build_session_from_submit()
    if args.store:
        result = queries.daily_run(spark, args.tables_dir, args.store, args.as_of or dt.date.today(),
                                   args.batch_time or dt.datetime.now())
    else:
        result = jobs[args.job](spark, args.tables_dir)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


def build_session_from_submit():
    """The session ``spark-submit`` configured (master and resources come from it)."""
    from pyspark.sql import SparkSession

    from barflow.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName("barflow")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
