"""Command line: ``python -m ledgerlens <analysis> <tables_dir> [out_dir] [--target DIR]``.

Runs one analysis over a tables folder and prints it, or writes it as
Parquet to ``out_dir``.  Loads and streams keep their tables and progress in
the target folder, and a later run with the same folder goes on from there.
``python -m ledgerlens --list`` lists analyses.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlens.catalog import describe, job, jobs
from ledgerlens.session import build_session


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        for name in jobs():
            print(f"{name:42s} {describe(name)}")
        return 0
    parser = argparse.ArgumentParser(prog="ledgerlens")
    parser.add_argument("analysis")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--target")
    args = parser.parse_args(argv)
    run_job = job(args.analysis)
    if args.target and "target" not in inspect.signature(run_job).parameters:
        parser.error(f"{args.analysis} keeps no tables of its own; name an out_dir instead")
    spark = build_session()
    result = run_job(spark, args.tables_dir, **({"target": args.target} if args.target else {}))
    if args.out_dir:
        result.write.mode("overwrite").parquet(args.out_dir)
    else:
        result.show(50, truncate=False)
    return 0


def run() -> None:
    """Console entry point."""
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    run()
