"""Run one job from the command line.

    python -m kirana JOB FOLDER [--show N] [--output PATH]

FOLDER holds the raw tables as ``<name>.parquet``. Without ``--output`` the
first ``--show`` rows are printed; with it the whole result is written as
Parquet to PATH (replacing earlier output). ``python -m kirana --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kirana.plans import catalog, exports, sales, tables
from kirana.session import build_session


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in (sales, catalog, tables, exports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "folder"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            )
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kirana", description="Run one kirana job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session()
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
