"""Command line: run one job over a folder of raw tables.

    python -m shoplens list
    python -m shoplens run dau_by_hour --tables /data/shop --set day=2026-02-10 --show 24
    python -m shoplens run sale_detail --tables /data/shop --out /warehouse/sale_detail_export
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens.plans.catalog import JOBS
from shoplens.session import build_session


def _parse_value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and their parameters")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="job parameter, e.g. day=2026-02-10 or keyword='red kettle'")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="also write the result as Parquet to this new folder")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            params = [p for p in inspect.signature(JOBS[name]).parameters.values()
                      if p.default is not inspect.Parameter.empty]
            described = ", ".join(f"{p.name}={p.default!r}" for p in params)
            doc = (inspect.getdoc(JOBS[name]) or "").splitlines()
            print(f"{name}({described})" + (f"\n    {doc[0]}" if doc else ""))
        return 0

    params = {}
    for item in args.set:
        key, _, value = item.partition("=")
        params[key] = _parse_value(value)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
