"""Command line: run the full refresh, or one query, over a landing folder.

    python -m carelake refresh <landing folder> <warehouse folder> [--run-id ID]
    python -m carelake query <name> <landing folder> [--show N]

On a cluster, submit ``carelake/__main__.py`` with ``spark-submit`` (shipping the
package with ``--py-files``) and the same arguments.
"""

from __future__ import annotations

import argparse

from carelake.plans import jobs, refresh
from carelake.session import build_session
from carelake.sources.storage import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carelake")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("refresh", help="landing -> Bronze -> Silver -> Gold, then one audit run")
    run.add_argument("landing")
    run.add_argument("warehouse")
    run.add_argument("--run-id", default=None)
    run.add_argument("--format", default="parquet", help="landing format: parquet or csv")
    one = commands.add_parser("query", help="run one query and print its first rows")
    one.add_argument("name")
    one.add_argument("landing")
    one.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"carelake-{args.command}")
    if args.command == "refresh":
        rows = refresh.full_refresh(spark, args.landing, Warehouse(spark, args.warehouse),
                                    run_id=args.run_id, fmt=args.format)
        rows.show(truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.landing).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
