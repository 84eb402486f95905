"""Command line: run the stage jobs or any query, for example under spark-submit.

    python -m shoplake stages --source /data/landing --lake /data/lake --run-date 20260115
    python -m shoplake query revenue_by_category --source /data/landing --output /out/rev
    python -m shoplake list

``stages`` runs landing to bronze, bronze to silver and silver to gold for one run date
(resuming after the last committed stage unless ``--no-resume``) and prints the row
counts. ``query`` runs one job of ``shoplake.jobs`` and shows its first rows, or writes
the whole result as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplake import jobs
from shoplake.plans import stages
from shoplake.session import build_session


def _queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplake")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("stages", help="run landing to gold for one run date")
    run.add_argument("--source", required=True, help="folder holding the landed tables")
    run.add_argument("--lake", required=True, help="root folder of the lake tables")
    run.add_argument("--database", default="shoplake", help="catalog database for the tables")
    run.add_argument("--run-date", type=int, default=None, help="yyyymmdd, default today (UTC)")
    run.add_argument("--no-resume", action="store_true", help="rerun every stage")
    run.add_argument("--keep-unmatched", action="store_true",
                     help="keep lines without a catalogue product and unreviewed products")

    query = sub.add_parser("query", help="run one query")
    query.add_argument("name")
    query.add_argument("--source", required=True, help="folder holding the landed tables")
    query.add_argument("--output", default=None, help="write the result here as Parquet")
    query.add_argument("--rows", type=int, default=20, help="rows to show without --output")

    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_queries().items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
            print(f"{name:38s} {summary}")
        return 0
    spark = build_session(args.master)
    if args.command == "stages":
        lake = stages.Lake(args.lake, database=args.database)
        counts = stages.landing_to_gold(
            spark, stages.read_landing(spark, args.source), lake, run_date=args.run_date,
            resume=not args.no_resume, how="left" if args.keep_unmatched else "inner",
        )
        stages.register_tables(spark, lake)
        counts.show(50, truncate=False)
        return 0
    fn = _queries().get(args.name)
    if fn is None:
        parser.error(f"unknown query {args.name!r}; see 'list'")
    result = fn(spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
