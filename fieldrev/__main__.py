"""Command line: list the named queries, or run one and write or show its result.

    python -m fieldrev list
    python -m fieldrev run ticket_fact_monthly --data /data/extracts --out /data/out/fact
    python -m fieldrev run revenue_gap_by_geounit --data /data/extracts --show 20
"""

from __future__ import annotations

import argparse

from fieldrev.catalog import QUERIES
from fieldrev.session import build_session
from fieldrev.sources import write_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fieldrev")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("--data", required=True, help="folder holding the raw Parquet tables")
    run.add_argument("--out", help="write the result as Parquet here (replacing earlier output)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, for runs outside a cluster launcher")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    result = QUERIES[args.name](spark, args.data)
    if args.out:
        write_table(result, args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
