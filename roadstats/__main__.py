"""Command line: run the crash report or one job and write its result.

    spark-submit --py-files roadstats.zip roadstats/__main__.py \
        report --manifest m.yaml --work W --out OUT
    spark-submit --py-files roadstats.zip roadstats/__main__.py \
        job speeding_makes --data EXPORT_DIR --out OUT
    python -m roadstats list

``job`` names are the functions of :mod:`roadstats.plans.jobs`; each reads
the export folder (one Parquet file per table), and its result is written
as Parquet to ``--out``, replacing earlier output.
"""

from __future__ import annotations

import argparse
import inspect

from roadstats.plans import jobs
from roadstats.plans.report import run_report
from roadstats.session import build_session


def _job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadstats")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="clean the tables a manifest names and write the report")
    rep.add_argument("--manifest", required=True)
    rep.add_argument("--work", required=True, help="folder for the clean tables")
    rep.add_argument("--out", required=True, help="folder for the report table")
    job = sub.add_parser("job", help="run one job over an export folder")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--data", required=True)
    job.add_argument("--out", required=True)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return
    spark = build_session()
    if args.command == "report":
        run_report(spark, args.manifest, args.work, args.out)
    else:
        getattr(jobs, args.name)(spark, args.data).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
