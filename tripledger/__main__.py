"""Command line: run the pipeline, print a run report, or show a warehouse table.

    python -m tripledger run --zones Z.csv --trips T.parquet --warehouse ROOT --run-name NAME
    python -m tripledger report --warehouse ROOT [--run-name NAME]
    python -m tripledger show --warehouse ROOT --table gold.daily_trip_summary
"""

from __future__ import annotations

import argparse
import sys

from tripledger.operators.marts import DEFAULT_MIN_ROUTE_TRIPS
from tripledger.operators.rules import DEFAULT_PERIOD


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tripledger", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="stage, load, gate, build silver and gold for one named run")
    run.add_argument("--zones", required=True, help="zone lookup: headed CSV or Parquet")
    run.add_argument("--trips", required=True, help="trip file or folder (Parquet)")
    run.add_argument("--warehouse", required=True, help="warehouse root on shared storage")
    run.add_argument("--run-name", default=None, help="scheduler run name; its UUID keys the audit")
    run.add_argument("--period-start", default=str(DEFAULT_PERIOD[0]))
    run.add_argument("--period-end", default=str(DEFAULT_PERIOD[1]))
    run.add_argument("--min-trips", type=int, default=DEFAULT_MIN_ROUTE_TRIPS)
    run.add_argument("--id-type", choices=("int", "bigint"), default="int",
                     help="type of trip and issue ids; bigint for more than 2^31 trips")
    run.add_argument("--resume", action="store_true", help="skip stages that already succeeded in this run")

    report = sub.add_parser("report", help="per-run report from the audit trail")
    report.add_argument("--warehouse", required=True)
    report.add_argument("--run-name", default=None)

    show = sub.add_parser("show", help="print rows of a published table")
    show.add_argument("--warehouse", required=True)
    show.add_argument("--table", required=True)
    show.add_argument("--rows", type=int, default=20)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    from tripledger.plans import medallion
    from tripledger.session import build_session
    from tripledger.sources.warehouse import Warehouse

    spark = build_session(master=args.master)
    if args.command == "run":
        run_name = args.run_name or medallion.manual_run_name()
        summary = medallion.run_from_files(
            spark, args.zones, args.trips, args.warehouse, run_name,
            (args.period_start, args.period_end), args.min_trips, resume=args.resume, id_type=args.id_type)
        summary.show(truncate=False)
        medallion.report(Warehouse(spark, args.warehouse), run_name).show(truncate=False)
    elif args.command == "report":
        medallion.report(Warehouse(spark, args.warehouse), args.run_name).show(truncate=False)
    else:
        Warehouse(spark, args.warehouse).read(args.table).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
