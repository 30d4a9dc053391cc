"""Run one sales job from the command line and store its result.

    python -m salesline JOB INPUT_FOLDER OUTPUT_PATH [--format parquet|csv] [--master local[8]]

INPUT_FOLDER holds the input tables as Parquet folders; the result is
written to OUTPUT_PATH. ``python -m salesline --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesline.plans import cleaning, enrichment, exports, profiling, quotes, reports, warehouse
from salesline.session import build_session
from salesline.sources.csv import write_csv


def jobs() -> dict:
    """Every (spark, folder) job of the plans modules, by name."""
    found = {}
    for module in (profiling, cleaning, enrichment, warehouse, reports, quotes, exports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.folder or not args.out:
        parser.error("give a job name from --list, an input folder and an output path")
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
