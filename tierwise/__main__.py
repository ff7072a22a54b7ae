"""Run one job from the command line.

    python -m tierwise JOB DATA_DIR [--set NAME=VALUE ...] [--output PATH] [--show N]

JOB is a job name such as ``tier_summary`` or ``reactivation_audience``
(``python -m tierwise --list`` prints them). The result is written as Parquet
to ``--output`` (replacing earlier output there) and/or its first rows shown.

``--set`` gives a job's own options, such as the run date of an audience
(``--set as_of=2026-09-01``) or the filters of the customer explorer
(``--set tiers=Priority,Suppress --set driver=seasonal --set min_score=0.1``).
Jobs on a delivered file take its path as DATA_DIR.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from tierwise.jobs import JOBS

# Options that are not text.
OPTION_TYPES = {
    "as_of": dt.date.fromisoformat,
    "min_score": float,
    "tiers": lambda names: [n for n in names.split(",") if n],
}


def job_options(job: str, settings: list[str]) -> dict[str, object]:
    """The ``NAME=VALUE`` settings as arguments of a job; ValueError where they do not fit it."""
    known = inspect.signature(JOBS[job]).parameters.values()
    # The first two are the session and the data folder.
    optional = {p.name: p for p in list(known)[2:]}
    found = {}
    for setting in settings:
        name, sign, value = setting.partition("=")
        if not sign or name not in optional:
            raise ValueError(f"{job} has no option {name}; it has: {', '.join(optional) or 'none'}")
        found[name] = OPTION_TYPES.get(name, str)(value)
    missing = [n for n, p in optional.items() if p.default is p.empty and n not in found]
    if missing:
        raise ValueError(f"{job} also needs --set {'=... --set '.join(missing)}=...")
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tierwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the warehouse tables, or a delivered file")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job name and a data folder")
    try:
        options = job_options(args.job, args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"tierwise-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
