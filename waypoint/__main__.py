"""Run one job from the command line.

    python -m waypoint <job> <data_dir> [--show N] [--output PATH]

``<job>`` is a job of :mod:`waypoint.jobs` or :mod:`waypoint.operator_jobs` (see
``--list``); ``<data_dir>`` holds the raw tables as Parquet. The answer is printed (first
``N`` rows) or written as Parquet to ``PATH``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from waypoint import jobs, operator_jobs
from waypoint.session import build_session


def available() -> dict:
    found = {}
    for module in (operator_jobs, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
                if [p.name for p in params[:2]] == ["spark", "data_dir"] and not extra_required:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m waypoint", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the answer as Parquet here instead of printing it")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    spark = build_session(f"waypoint-{args.job}")
    answer = registry[args.job](spark, args.data_dir)
    if args.output:
        answer.write.mode("overwrite").parquet(args.output)
    else:
        answer.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
