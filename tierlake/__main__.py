"""Command line for the main jobs, for ``spark-submit`` or ``python -m tierlake``.

Examples::

    spark-submit -m tierlake layered-refresh --landing /lake/landing --store /lake --as-of 2027-01-01
    python -m tierlake replay-changes --store /lake --updates /lake/landing/customer_updates.parquet
    python -m tierlake deliver-logs --source /incoming/logs --dest /lake/logs --every "1 minute"
    python -m tierlake report airport_traffic_top --source /lake/landing --out /lake/reports/top
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from tierlake import DEFAULT_RUN_DATE
from tierlake.plans import analytics, ingest, layered, logs, merging, publishing, quality
from tierlake.sources.layers import TableStore
from tierlake.sources.tables import CUSTOMER_UPDATES, ENTITY_TABLES, LOG_RECORDS, table_path
from tierlake.streaming import delivery

REPORTS = {
    "customers_per_age_band": analytics.customers_per_age_band,
    "credit_band_by_provider": analytics.credit_band_by_provider,
    "vehicle_band_by_make": analytics.vehicle_band_by_make,
    "airline_customer_reach": analytics.airline_customer_reach,
    "airport_traffic_top": analytics.airport_traffic_top,
    "customer_360": analytics.customer_360,
    "hot_customer_keys": analytics.hot_customer_keys,
    "null_profile_landing": quality.null_profile_landing,
    "duplicate_landing_rows": quality.duplicate_landing_rows,
    "orphan_child_rows": quality.orphan_child_rows,
    "log_route_counts": logs.log_route_counts,
}


def _landing(root: str) -> dict[str, str]:
    return {t: table_path(root, t) for t in ENTITY_TABLES}


def main(argv=None) -> None:
    """Parse the command line and run one job in the launcher's session."""
    parser = argparse.ArgumentParser(prog="tierlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("layered-refresh", help="landing -> bronze -> silver -> gold")
    p.add_argument("--landing", required=True, help="folder holding <table>.parquet snapshots")
    p.add_argument("--store", required=True, help="root folder of the layer tables")
    p.add_argument("--as-of", type=date.fromisoformat, default=DEFAULT_RUN_DATE)
    p.add_argument("--resume", action="store_true", help="keep tables this run already committed")
    p.add_argument("--format", default="parquet")

    p = sub.add_parser("replay-changes", help="apply a change batch day by day to a stored table")
    p.add_argument("--store", required=True)
    p.add_argument("--updates", required=True)
    p.add_argument("--table", default="customers")

    p = sub.add_parser("validate-landing", help="split landing tables into accepted and quarantined rows")
    p.add_argument("--landing", required=True)
    p.add_argument("--store", required=True)

    p = sub.add_parser("publish", help="catalog the gold marts and export one item per customer")
    p.add_argument("--store", required=True)
    p.add_argument("--database", default=publishing.GOLD_DATABASE)

    p = sub.add_parser("deliver-logs", help="stream packed log records to text and error folders")
    p.add_argument("--source", required=True)
    p.add_argument("--dest", required=True)
    p.add_argument("--checkpoint")
    p.add_argument("--glob", default="*.parquet", help="names of the record files in --source")
    p.add_argument("--every", help="processing-time trigger; default: drain available input and stop")

    p = sub.add_parser("report", help="run a report over landing tables and write it as Parquet "
                                      "to a new folder")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tierlake {args.command}").getOrCreate()

    if args.command == "layered-refresh":
        store = TableStore(spark, args.store)
        written = layered.run_layered_refresh(spark, store, _landing(args.landing), args.as_of,
                                              resume=args.resume, fmt=args.format)
        layered.table_counts(store, written).show(truncate=False)
    elif args.command == "replay-changes":
        store = TableStore(spark, args.store)
        updates = spark.read.schema(CUSTOMER_UPDATES).parquet(args.updates)
        print("applied", merging.replay_daily(store, args.table, updates))
    elif args.command == "validate-landing":
        store = TableStore(spark, args.store)
        for t in ENTITY_TABLES:
            ingest.validate_landing(store, t, ingest.read_checked(spark, args.landing, t))
    elif args.command == "publish":
        store = TableStore(spark, args.store)
        publishing.publish_gold(spark, store, args.database)
        publishing.export_serving(store)
    elif args.command == "deliver-logs":
        stream = delivery.read_stream(spark, args.source, LOG_RECORDS, args.glob)
        query = delivery.deliver_logs(stream, args.dest, args.checkpoint or f"{args.dest}/_checkpoint",
                                      processing_time=args.every)
        query.awaitTermination()
    elif args.command == "report":
        REPORTS[args.name](spark, args.source).write.parquet(args.out)


if __name__ == "__main__":
    main()
