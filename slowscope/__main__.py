"""Command line: run the ingest, any report, or a compaction on a dataset folder.

    python -m slowscope ingest <raw> <dataset> [--base <dataset>]
    python -m slowscope report <name> <dataset> [--out <folder>] [--show N]
    python -m slowscope compact <dataset>
    python -m slowscope list

``<raw>`` is a folder (or file) of server log files, plain, compressed or in
zip/tar archives, or a folder holding a ``log_lines`` table. Reports are the
``(spark, dataset_dir)`` functions of ``slowscope.plans.reports`` and
``slowscope.plans.jobs``; with ``--out`` the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from slowscope.plans import jobs, reports


def _runners() -> dict:
    found = {}
    for module in (reports, jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "dataset_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="slowscope")
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    p_ingest = sub.add_parser("ingest")
    p_ingest.add_argument("raw")
    p_ingest.add_argument("dataset")
    p_ingest.add_argument("--base", default=None)
    p_report = sub.add_parser("report")
    p_report.add_argument("name")
    p_report.add_argument("dataset")
    p_report.add_argument("--out", default=None)
    p_report.add_argument("--show", type=int, default=20)
    p_compact = sub.add_parser("compact")
    p_compact.add_argument("dataset")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_runners())))
        return 0

    from slowscope.session import build_session

    spark = build_session(args.master)
    if args.command == "ingest":
        from slowscope.plans.ingest import ingest

        from slowscope.sources.logfiles import read_raw_logs

        ingest(spark, read_raw_logs(spark, args.raw), args.dataset, base_dir=args.base).show(truncate=False)
    elif args.command == "compact":
        from slowscope.plans.ingest import compact

        print(compact(spark, args.dataset))
    else:
        runners = _runners()
        if args.name not in runners:
            print(f"unknown report {args.name!r}; see 'list'", file=sys.stderr)
            return 2
        result = runners[args.name](spark, args.dataset)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
