"""Command line: run a named job or a SQL file over a table folder and write the result.

Examples::

    python -m freightlens.cli job customer_automation_candidates --tables /data/tables --out cands.csv
    python -m freightlens.cli sql my_query.sql --tables /data/tables --param start=2025-02-03 \\
        --param end=2025-06-13 --limit 1000 --out result.parquet
    python -m freightlens.cli pipeline --tables /data/tables --out /shared/runs/2025-06-16

Output is Parquet when the path ends in ``.parquet`` and CSV (lists as JSON
text) otherwise. Run it with ``spark-submit`` on a cluster.
"""

from __future__ import annotations

import argparse

from freightlens.plans import queries
from freightlens.session import build_session
from freightlens.sources.sinks import write_by_suffix
from freightlens.sources.sql_files import export_sql


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="freightlens")
    sub = ap.add_subparsers(dest="cmd", required=True)
    j = sub.add_parser("job", help="run a named job")
    j.add_argument("name")
    s = sub.add_parser("sql", help="run a SQL file with {name} parameters")
    s.add_argument("path")
    s.add_argument("--param", action="append", default=[], help="name=value")
    s.add_argument("--limit", type=int, default=None)
    r = sub.add_parser("pipeline", help="write every production output of one run into a new folder")
    for p in (j, s, r):
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        p.add_argument("--out", required=True)
        p.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    fn = None
    if args.cmd == "job":
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            ap.error(f"unknown job {args.name}")
    mode = "errorifexists"
    if args.cmd == "job":
        write_by_suffix(fn(spark, args.tables), args.out, mode)
    elif args.cmd == "pipeline":
        from freightlens.plans.exports import run_pipeline

        run_pipeline(spark, args.tables, args.out)
    else:
        params = dict(p.split("=", 1) for p in args.param)
        export_sql(spark, args.path, args.tables, params, args.limit, args.out, mode)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
