"""Command line: export the catalogue reports, or refresh a report store.

    python -m marquee export --tables DIR --out DIR [--format tsv|parquet] [--reports a,b]
    python -m marquee refresh --tables DIR --store DIR

``export`` binds the seven catalogue tables once (``<table>.tsv`` dumps or
``<table>.parquet``), computes the reports and writes each as a headered CSV
folder ``<out>/<report>``, replacing earlier output.  ``refresh`` merges the
rating change feed into the ratings and brings a report store up to date.
Run it under ``spark-submit`` to use a cluster; the session's settings come
from there.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marquee.plans import refresh
from marquee.plans.export import REPORTS, export_reports
from marquee.sources.catalog_io import load_parquet_catalog, load_tsv_catalog


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    export = commands.add_parser("export", help="write every report as a headered CSV folder")
    export.add_argument("--tables", required=True, help="folder with the seven catalogue tables")
    export.add_argument("--out", required=True, help="folder that receives one CSV folder per report")
    export.add_argument("--format", choices=("tsv", "parquet"), default="tsv", help="table file format")
    export.add_argument("--reports", default="", help="comma-separated report names (default: all)")
    store = commands.add_parser("refresh", help="merge the change feed and refresh a report store")
    store.add_argument("--tables", required=True, help="folder with the catalogue and rating_changes Parquet")
    store.add_argument("--store", required=True, help="report store folder (created on first use)")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"marquee {args.command}").getOrCreate()
    if args.command == "export":
        load = load_tsv_catalog if args.format == "tsv" else load_parquet_catalog
        cat = load(spark, args.tables)
        names = [n for n in args.reports.split(",") if n] or list(REPORTS)
        unknown = sorted(set(names) - set(REPORTS))
        if unknown:
            print(f"unknown reports: {', '.join(unknown)}", file=sys.stderr)
            return 2
        folders = export_reports(cat, args.out, {n: REPORTS[n] for n in names})
        for name in names:
            print(f"{name}\t{folders[name]}")
    else:
        summary = refresh.reports_incremental_refresh(spark, args.tables, out_dir=args.store)
        for row in summary.collect():
            print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
