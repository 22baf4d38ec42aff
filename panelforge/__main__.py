"""Command line: run one job over a landing folder.

    python -m panelforge <job> <landing_dir> [--show N] [--master local[8]]

Prints the job's row count and its first rows. Jobs that store tables (the
ingest, the selections, the streams) write them under the landing's table
root in the session's warehouse directory.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from panelforge.plans import jobs
from panelforge.session import build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelforge", description="Run a panelforge job over a landing folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("landing_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = getattr(jobs, args.job)(spark, args.landing_dir)
    print(f"{args.job}: {df.count()} rows")
    df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
