"""Command line: keep a warehouse current, ask for a dashboard, or run one ready-made query.

    python -m playstats refresh LANDING WAREHOUSE [--publish DEST] [--incremental]
    python -m playstats export LANDING WAREHOUSE
    python -m playstats dashboard WAREHOUSE [--start DAY] [--end DAY] [--k K] [--n N] [--output FOLDER]
    python -m playstats query NAME LANDING [--output FOLDER] [--show N]

``LANDING`` holds the landed tables (``scrobble_records``, ``export_records``, ``api_pages``);
``WAREHOUSE`` is the folder of the stored tables. With ``spark-submit`` the cluster's session
settings apply; run directly, a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from playstats.operators.panels import dashboard_panels
from playstats.plans import jobs, queries
from playstats.sources import TableStore, read_export_records, read_scrobble_records


def query_names() -> list[str]:
    """Names of the ready-made ``(spark, root)`` queries."""
    helpers = {"plays_from_landing", "raw_spotify_from_landing"}
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in helpers
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playstats")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load new runs, stage plays, rebuild summaries")
    refresh.add_argument("landing")
    refresh.add_argument("warehouse")
    refresh.add_argument("--publish", help="folder to copy every table to")
    refresh.add_argument("--incremental", action="store_true", help="append new plays only")
    refresh.add_argument("--tz", default="Europe/Berlin")
    export = sub.add_parser("export", help="replace the export in a warehouse by a newer one")
    export.add_argument("landing")
    export.add_argument("warehouse")
    panel = sub.add_parser("dashboard", help="every panel for a range of days, from stored plays")
    panel.add_argument("warehouse")
    panel.add_argument("--start", help="first day, yyyy-MM-dd")
    panel.add_argument("--end", help="last day, yyyy-MM-dd")
    panel.add_argument("--k", type=int, help="length of the rankings")
    panel.add_argument("--n", type=int, help="artists in the trend and the race")
    query = sub.add_parser("query", help="run one query over a landing folder")
    query.add_argument("name", choices=query_names())
    query.add_argument("landing")
    for command in (panel, query):
        command.add_argument("--output", help="write the result as Parquet to this new folder")
        command.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"playstats-{args.command}").getOrCreate()
    if args.command == "refresh":
        store = TableStore(spark, args.warehouse)
        counts = jobs.refresh(
            store,
            read_scrobble_records(spark, args.landing),
            read_export_records(spark, args.landing),
            dest=args.publish,
            tz=args.tz,
            incremental=args.incremental,
        )
        counts.show(truncate=False)
        return 0
    if args.command == "export":
        changes = jobs.apply_export(
            TableStore(spark, args.warehouse), read_export_records(spark, args.landing)
        )
        changes.where("plays_before != plays_after").show(truncate=False)
        return 0
    if args.command == "dashboard":
        plays = jobs.read_plays(TableStore(spark, args.warehouse))
        result = dashboard_panels(plays, args.start, args.end, args.k, args.n)
    else:
        result = getattr(queries, args.name)(spark, args.landing)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
