"""Command line: run the pipeline's jobs against real folders.

    python -m hourtally hourly-job --events ROOT --key 2024-01-01-11:00 --origin prod-app --work WORK
    python -m hourtally backfill   --events ROOT --first "2024-01-01 00:00:00" --last "2024-01-01 23:00:00" --work WORK
    python -m hourtally ingest     --events ROOT --first-day 2024-01-01 --last-day 2024-01-31 --work WORK
    python -m hourtally publish    --stage STAGE --work WORK
    python -m hourtally stream     --events ROOT --work WORK [--once]

``--events`` is the folder that holds the origins' day folders' parent (the
object keys are relative to it).  ``--work`` holds the lake, stage, ledger and
checkpoints unless given separately.  Origins default to the configured four.
"""

from __future__ import annotations

import argparse
import sys

from hourtally.schemas import DEFAULT_LISTING_ROOT, DEFAULT_ORIGINS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hourtally")
    p.add_argument("command", choices=["hourly-job", "backfill", "ingest", "publish", "stream"])
    p.add_argument("--events", help="root of the delivered event files")
    p.add_argument("--work", required=True, help="folder for lake, stage, ledger and checkpoints")
    p.add_argument("--origins", default=",".join(DEFAULT_ORIGINS))
    p.add_argument("--listing-root", default=DEFAULT_LISTING_ROOT)
    p.add_argument("--key", help="partition key yyyy-MM-dd-HH:mm")
    p.add_argument("--origin")
    p.add_argument("--first", help="first data hour 'yyyy-MM-dd HH:00:00'")
    p.add_argument("--last", help="last data hour 'yyyy-MM-dd HH:00:00'")
    p.add_argument("--first-day")
    p.add_argument("--last-day")
    p.add_argument("--stage", help="stage folder to publish from")
    p.add_argument("--table", default="rollup_daily_activity")
    p.add_argument("--once", action="store_true", help="stream until caught up, then stop")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import functions as F

    from hourtally.session import build_session
    from hourtally.sources.lines import read_event_lines
    from hourtally.sources.listing import list_objects, origins_frame

    spark = build_session()
    origins = origins_frame(spark, args.origins.split(","), args.listing_root)
    work = args.work.rstrip("/")
    lake, stage, ledger = f"{work}/lake", args.stage or f"{work}/stage", f"{work}/ledger"
    table_location = f"{work}/table"

    def lines(folder: str = ""):
        return read_event_lines(spark, f"{args.events.rstrip('/')}/{args.listing_root.rstrip('/')}{folder}", root=args.events)

    if args.command == "hourly-job":
        from hourtally.plans.hourly import resolve_partition_key, run_hourly_job

        day_folder = f"/{args.origin}/{resolve_partition_key(args.key)[0]}"
        prefix = f"{args.listing_root.rstrip('/')}{day_folder}/".lstrip("/")
        listing = list_objects(spark, f"{args.events.rstrip('/')}/{prefix}")
        listing = listing.withColumn("object_key", F.concat(F.lit(prefix), "object_key"))
        run_hourly_job(spark, args.key, args.origin, lines(day_folder), origins, lake, stage, ledger, args.table,
                       table_location=table_location, listing=listing).show(truncate=False)
    elif args.command == "backfill":
        from hourtally.plans.hourly import backfill_slices

        names = [args.origin] if args.origin else None
        backfill_slices(spark, lines(), origins, lake, stage, ledger, args.first, args.last, names, args.table,
                        table_location=table_location).show(truncate=False)
    elif args.command == "ingest":
        from hourtally.plans.ingest import ingest_events

        ingest_events(spark, lines(), list_objects(spark, args.events), origins, lake, args.first_day,
                      args.last_day).where("status <> 'empty'").show(truncate=False)
    elif args.command == "publish":
        from hourtally.plans.publish import publish_rollup
        from hourtally.sources.stage import stage_manifest

        publish_rollup(spark, stage_manifest(spark, stage), ledger, args.table, table_location).show(truncate=False)
    elif args.command == "stream":
        from hourtally.streaming.events import StreamTargets, run_event_stream

        targets = StreamTargets(lake_root=f"{work}/stream-lake", quarantine_root=f"{work}/quarantine",
                                rejected_root=f"{work}/rejected", rollup_stage_root=f"{work}/stream-stage")
        query = run_event_stream(spark, args.events, origins, f"{work}/stream-checkpoint", targets,
                                 available_now=args.once)
        if not args.once:
            query.awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
