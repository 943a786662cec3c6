"""Command line: run the weekly refresh or one ingest over a landing root.

    spark-submit --master <cluster> -m carbonlake refresh --landing /data/landing --warehouse /data/warehouse
    python -m carbonlake ingest emissions --landing ... --warehouse ... [--strict]
    python -m carbonlake marts --warehouse ...
    python -m carbonlake rejected --landing ... --warehouse ...
    python -m carbonlake merge --landing ... --warehouse ...
    python -m carbonlake compact --warehouse ...
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from carbonlake.operators import reports
from carbonlake.plans import ingest, refresh, upsert
from carbonlake.plans.workspace import dead_letter_for
from carbonlake.session import build_session
from carbonlake.sources.landing import read_source
from carbonlake.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    now = dt.datetime.now(dt.UTC)
    parser = argparse.ArgumentParser(prog="carbonlake")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="lookup, ingests, marts, history, quality gate, forecasts")
    i = sub.add_parser("ingest", help="validate, quarantine and load one landing table")
    i.add_argument("table", choices=["installations", "emissions", "allowances"])
    i.add_argument("--strict", action="store_true", help="refuse the batch if any line fails")
    m = sub.add_parser("marts", help="rebuild the marts from the stored tables")
    j = sub.add_parser("rejected", help="count the rejected lines per table and error, those of earlier loads included")
    u = sub.add_parser("merge", help="merge newly landed allowance lines into the merged allowances")
    c = sub.add_parser("compact", help="fold the merged allowance lines into one snapshot")
    for p in (r, i, j, u):
        p.add_argument("--landing", required=True)
    for p in (r, i, u):
        p.add_argument("--fallback", help="folder to read a landing table from when --landing lacks it")
        p.add_argument("--run-ts", default=now.strftime("%Y-%m-%d %H:%M:%S"), help="UTC time stamped on the rows; now by default")
    for p in (r, i, m, j, u, c):
        p.add_argument("--warehouse", required=True)
    r.add_argument("--as-of", default=now.strftime("%Y-%m-%d"), help="date that years are judged by; today by default")
    r.add_argument("--fail-on-quality", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    wh = Warehouse(spark, args.warehouse)
    merged = wh.path("raw", "allowances_merged")
    if args.command == "refresh":
        out = refresh.refresh_all(spark, args.landing, wh, args.run_ts, args.as_of, args.fail_on_quality, args.fallback)
        result = {row.name: row.row_count for row in out.collect()}
    elif args.command == "ingest":
        n = ingest.ingest_table(spark, args.landing, args.table, wh, dead_letter_for(spark, args.landing, wh),
                                args.run_ts, "raise" if args.strict else "quarantine", args.fallback)
        result = {args.table: n}
    elif args.command == "rejected":
        rows = dead_letter_for(spark, args.landing, wh).read()
        result = [row.asDict() for row in reports.rejection_summary(rows).collect()]
    elif args.command == "merge":
        result = {"allowances": upsert.merge_landed(read_source(spark, args.landing, "allowances", args.fallback), merged,
                                                    dead_letter_for(spark, args.landing, wh), args.run_ts)}
    elif args.command == "compact":
        result = {"allowances": upsert.compact_allowances(spark, merged)}
    else:
        result = {row.mart: row.row_count for row in refresh.build_marts(spark, wh).collect()}
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
