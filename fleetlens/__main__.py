"""Run one job from the command line.

    python -m fleetlens list
    python -m fleetlens <job> <data_dir> [--out PATH] [--show N]

The job's result is written as Parquet to ``--out`` (replacing it) or shown.
Session settings (master, memory, shuffle partitions, checkpoint folder)
come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlens.plans import checks, dashboard, faults, fleet, history, incremental, loads, maintenance, marts, nightly, operations, restatement, staging, status

MODULES = [staging, marts, history, checks, status, loads, incremental, faults, fleet, nightly, operations, restatement, maintenance, dashboard]


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    from fleetlens.session import build_session

    spark = build_session(f"fleetlens-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
