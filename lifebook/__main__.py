"""Run one job over a folder of raw tables and publish its result.

    python -m lifebook JOB RAW_DIR OUT_DIR [--master local[8]] [--conf key=value ...]
    spark-submit lifebook/__main__.py JOB RAW_DIR OUT_DIR

JOB is the name of a ready-made job in `lifebook.plans` (for example claim_cases,
uw_at_risk, publish_claim_layers).  The result is committed as table JOB under OUT_DIR and
its committed folder is printed; `--list` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lifebook.plans import claims, overview, pipelines, retrieval, streams, underwriting

MODULES = (claims, underwriting, overview, pipelines, retrieval, streams)


def jobs() -> dict:
    """Public functions of (spark, path) in the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "path"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lifebook", description="Run a lifebook job and publish its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--as-of", default=None, help="report date YYYY-MM-DD (default 2026-07-20)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.raw_dir and args.out_dir) or args.job not in available:
        parser.error(f"give JOB RAW_DIR OUT_DIR with JOB one of: {', '.join(sorted(available))}")

    from lifebook.session import build_session
    from lifebook.sources import tables

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app_name=f"lifebook-{args.job}", **conf)
    if args.as_of:
        spark.conf.set("lifebook.as_of", args.as_of)
    folder = tables.publish(available[args.job](spark, args.raw_dir), args.out_dir, args.job)
    print(folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
