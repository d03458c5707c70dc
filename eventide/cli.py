"""Command line: run a publishing job, a live streaming job, or show a query's result.

    python -m eventide jobs
    python -m eventide run hot_items --data /data/shop --out /results
    python -m eventide stream hot_items --source /landing/behavior_log --out /live \
        --delay "10 minutes"
    python -m eventide load order_log --source /landing/order_log --out /live
    python -m eventide show hot_pages --data /data/shop -n 20

``run`` executes a job that writes its tables (and side outputs) under
``--out``; ``stream`` starts a streaming job over a landing folder of raw
Parquet files (with ``--text``, CSV or log files), with a micro-batch and
checkpoint about every second, and runs until stopped; ``load`` does the same to
publish a CSV feed as a typed table with a quarantine; ``show`` prints the first rows of a query.  The session comes
from ``spark-submit`` settings when launched there, else a local one.
"""

from __future__ import annotations

import argparse
import json

from eventide.functions.durations import to_millis
from eventide.plans import ads, items, orders, pages, payments, traffic
from eventide.session import build_session
from eventide.sources import ingest
from eventide.sources.tables import stream_raw
from eventide.sources.text_feeds import TEXT_FEEDS
from eventide.streaming import jobs as streams
from eventide.streaming.alerts import start_alert_feed
from eventide.streaming.replay import StreamRun
from eventide.streaming.sinks import print_outputs
from eventide.streaming.text_feeds import start_text_feed

def _counts(build, name: str):
    return lambda raw, delay, out, trigger: streams.start_counts(build(raw, delay), out, name, trigger)


def _start_alerts(clicks, orders, receipts, delay, out, trigger):
    return start_alert_feed(clicks, orders, receipts, (delay, delay, delay), out, trigger)


# Streaming jobs: the raw feeds each reads, and how to start it on their streams.
STREAM_JOBS = {
    "page_views": (["behavior_log"], _counts(streams.page_views_counts, "page_views")),
    "unique_visitors": (["behavior_log"], _counts(streams.unique_visitors_counts, "unique_visitors")),
    "unique_visitors_bitmap": (["behavior_log"], _counts(streams.unique_visitors_bitmap_counts,
                                                         "unique_visitors_bitmap")),
    "hot_items": (["behavior_log"], lambda raw, delay, out, trigger:
                  streams.start_hot_items(raw, delay, out, trigger=trigger)),
    "hot_items_changelog": (["behavior_log"], lambda raw, delay, out, trigger:
                            streams.start_hot_items_changelog(raw.sparkSession, raw, delay, out,
                                                              trigger=trigger)),
    "channel_stats": (["market_events"], _counts(streams.channel_stats_counts, "channel_stats")),
    "hot_pages": (["access_log"], lambda raw, delay, out, trigger: streams.start_hot_pages(
        raw, delay, out, trigger=trigger)),
    "ad_click_cap": (["ad_click_log"], lambda raw, delay, out, trigger, **cap: streams.start_click_cap(
        raw, delay, out, trigger=trigger, **cap)),
    "ad_clicks_by_province": (["ad_click_log"], streams.start_capped_province_counts),
    "order_timeouts": (["order_log"], lambda raw, delay, out, trigger:
                       streams.start_order_timeouts(raw, delay, out, trigger=trigger)),
    "reconcile_payments": (["order_log", "receipt_log"], lambda orders, receipts, delay, out, trigger:
                           streams.start_reconciliation(orders, receipts, delay, delay, out, trigger=trigger)),
    "alerts": (["ad_click_log", "order_log", "receipt_log"], _start_alerts),
}
CAPPED_JOBS = ("ad_click_cap", "ad_clicks_by_province")


def start_stream(spark, args: argparse.Namespace, trigger: dict) -> StreamRun:
    """Start the streaming job that the arguments name, and print its results if asked to."""
    tables, start = STREAM_JOBS[args.job]
    folders = [args.source] if len(tables) == 1 else [f"{args.source}/{table}" for table in tables]
    raw = [stream_raw(spark, folder, table, args.text) for folder, table in zip(folders, tables, strict=True)]
    cap = {"per_ad": False, "reset_offset_hours": None} if args.per_user else {}
    run = start(*raw, to_millis(args.delay), args.out, trigger, **cap)
    if args.print:
        run.queries += print_outputs(spark, run, args.out, trigger)
    return run


JOBS = {
    "ingest_behavior_log": ingest.publish_behavior_log,
    "ingest_access_log": ingest.publish_access_log,
    "ingest_ad_click_log": ingest.publish_ad_click_log,
    "ingest_order_log": ingest.publish_order_log,
    "ingest_receipt_log": ingest.publish_receipt_log,
    "ingest_market_events": ingest.publish_market_events,
    "hot_items": items.write_hot_items,
    "hot_pages": pages.write_hot_pages,
    "page_views": traffic.write_page_views,
    "ad_clicks_by_province": ads.write_ad_clicks_by_province,
    "order_timeouts": orders.write_order_timeouts,
    "reconcile_payments": payments.write_reconciliation,
}

QUERIES = {
    "hot_items": items.hot_items_query,
    "hot_items_list": items.hot_items_list_query,
    "hot_categories": items.hot_categories_query,
    "hot_pages": pages.hot_pages_query,
    "hot_ips": pages.hot_ips_query,
    "page_views": traffic.page_views_query,
    "unique_visitors": traffic.unique_visitors_query,
    "hourly_traffic_summary": traffic.hourly_traffic_summary_query,
    "daily_traffic_summary": traffic.daily_traffic_summary_query,
    "ad_blacklist": ads.ad_blacklist_query,
    "hot_ads": ads.hot_ads_query,
    "order_timeouts": orders.order_timeouts_query,
    "daily_order_summary": orders.daily_order_summary_query,
    "reconcile_payments": payments.reconcile_payments_query,
    "reconciliation_by_channel": payments.reconciliation_by_channel_query,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list jobs and queries")
    run = sub.add_parser("run", help="run a publishing job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="folder for the written tables")
    stream = sub.add_parser("stream", help="run a streaming job until stopped")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("--source", required=True,
                        help="landing folder of raw files; for jobs over several feeds, one folder of each name in it")
    stream.add_argument("--text", action="store_true", help="the files are CSV or log text")
    stream.add_argument("--out", required=True, help="folder for sinks and checkpoints")
    stream.add_argument("--delay", required=True,
                        help="allowed event-time disorder, e.g. '10 minutes'")
    stream.add_argument("--per-user", action="store_true",
                        help="cap clicks per user over all ads, without a daily reset")
    stream.add_argument("--print", action="store_true", help="print results as they come, each under its label")
    load = sub.add_parser("load", help="publish a CSV feed until stopped")
    load.add_argument("table", choices=TEXT_FEEDS)
    load.add_argument("--source", required=True, help="landing folder of CSV files")
    load.add_argument("--out", required=True, help="folder for tables and checkpoints")
    show = sub.add_parser("show", help="print the first rows of a query")
    show.add_argument("query", choices=sorted(QUERIES))
    show.add_argument("--data", required=True)
    show.add_argument("-n", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "jobs":
        print("jobs:", ", ".join(sorted(JOBS)))
        print("streaming jobs:", ", ".join(sorted(STREAM_JOBS)))
        print("queries:", ", ".join(sorted(QUERIES)))
        return
    spark = build_session("eventide")
    if args.command == "run":
        print(json.dumps(JOBS[args.job](spark, args.data, args.out), default=str))
    elif args.command == "stream":
        if args.per_user and args.job not in CAPPED_JOBS:
            parser.error(f"--per-user is for {' and '.join(CAPPED_JOBS)}")
        run = start_stream(spark, args, streams.LIVE_TRIGGER)
        print(json.dumps(run.outputs))
        spark.streams.awaitAnyTermination()
    elif args.command == "load":
        run = start_text_feed(spark, args.source, args.table, args.out, streams.LIVE_TRIGGER)
        print(json.dumps(run.outputs))
        spark.streams.awaitAnyTermination()
    else:
        QUERIES[args.query](spark, args.data).show(args.n, truncate=False)


if __name__ == "__main__":
    main()
