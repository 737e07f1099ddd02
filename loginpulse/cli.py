"""Command line for the streaming stages and the batch reports.

Run with ``spark-submit`` (or ``python -m loginpulse`` on a local session):

    python -m loginpulse clean --bootstrap-servers kafka:9092 --topic-in logins.raw \\
        --topic-out logins.clean --checkpoint hdfs:///ck/clean
    python -m loginpulse stats --source-folder /lake/logins.clean --sink-folder /lake/logins.stats \\
        --checkpoint hdfs:///ck/stats --window "30 seconds" --slide "10 seconds" --watermark "1 minute"
    python -m loginpulse dashboard --source-folder /lake/logins.stats --states /dim/us_states.parquet \\
        --tables-out /serve/dashboard --checkpoint hdfs:///ck/dashboard
    python -m loginpulse report login_stats_exact --tables /data/logins --out /reports/login_stats

Streaming stages read Kafka (``--bootstrap-servers`` and ``--topic-in``) or a
Parquet folder in Kafka's row schema (``--source-folder``), and publish to
Kafka (``--topic-out``) or a folder (``--sink-folder``).  ``--once`` drains
what is available and stops; otherwise the query runs until stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loginpulse.plans import activity, dashboard, logins, topics, windows
from loginpulse.schemas import CLEAN_LOGIN_FILE, RAW_LOGIN_FILE
from loginpulse.sources.topics import TopicSink, TopicSource, kafka_sink_options, kafka_source_options
from loginpulse.streaming import jobs
from loginpulse.streaming.jobs import DashboardTables, Trigger

#: Batch reports runnable by name: each takes (spark, tables_dir).
REPORTS = {
    "login_stats_exact": windows.login_stats_exact,
    "login_stats_batch": windows.login_stats_batch,
    "login_stats_tumbling": windows.login_stats_tumbling,
    "raw_to_stats": windows.raw_to_stats,
    "cleaned_logins": logins.cleaned_logins,
    "login_quarantine": logins.login_quarantine,
    "event_time_bounds": logins.event_time_bounds,
    "field_profile": logins.field_profile,
    "locale_audit": logins.locale_audit,
    "arrival_lag_by_partition": logins.arrival_lag_by_partition,
    "visits_by_locale": dashboard.visits_by_locale,
    "visit_totals": dashboard.visit_totals,
    "state_map_table": dashboard.state_map_table,
    "unmapped_locales": dashboard.unmapped_locales,
    "running_visits": dashboard.running_visits,
    "latest_record": dashboard.latest_record,
    "stats_dedup": dashboard.stats_dedup,
    "visits_timeline": dashboard.visits_timeline,
    "state_window_series": dashboard.state_window_series,
    "stats_quarantine": dashboard.stats_quarantine,
    "stats_reconciliation": dashboard.stats_reconciliation,
    "unique_users_by_state": activity.unique_users_by_state,
    "device_type_mix": activity.device_type_mix,
    "app_version_adoption": activity.app_version_adoption,
    "top_users": activity.top_users,
    "multi_device_users": activity.multi_device_users,
    "shared_ips": activity.shared_ips,
    "shared_devices": activity.shared_devices,
    "user_activity_summary": activity.user_activity_summary,
    "late_logins": activity.late_logins,
    "topic_catalog": topics.topic_catalog,
    "partition_offsets": topics.partition_offsets,
    "topic_throughput": topics.topic_throughput,
    "duplicate_messages": topics.duplicate_messages,
    "topic_freshness": topics.topic_freshness,
    "login_quality_summary": topics.login_quality_summary,
}


def _source(args) -> TopicSource:
    if args.source_folder:
        return TopicSource.from_folder(args.source_folder, max_files_per_trigger=args.max_files_per_trigger)
    if not (args.bootstrap_servers and args.topic_in):
        raise SystemExit("give --source-folder, or --bootstrap-servers and --topic-in")
    opts = kafka_source_options(
        args.bootstrap_servers,
        args.topic_in,
        starting_offsets=args.starting_offsets,
        max_offsets_per_trigger=args.max_offsets_per_trigger,
        min_partitions=args.min_partitions,
    )
    return TopicSource(kafka=opts)


def _sink(args) -> TopicSink:
    if args.sink_folder:
        return TopicSink(folder=args.sink_folder, topic=args.topic_out)
    if not (args.bootstrap_servers and args.topic_out):
        raise SystemExit("give --sink-folder, or --bootstrap-servers and --topic-out")
    return TopicSink(kafka=kafka_sink_options(args.bootstrap_servers, args.topic_out))


def _stream_args(p: argparse.ArgumentParser, sink: bool = True) -> None:
    p.add_argument("--bootstrap-servers")
    p.add_argument("--topic-in")
    p.add_argument("--source-folder")
    p.add_argument("--starting-offsets", help="earliest, latest or a Kafka offsets JSON")
    p.add_argument("--max-offsets-per-trigger", type=int)
    p.add_argument("--min-partitions", type=int)
    p.add_argument("--max-files-per-trigger", type=int)
    if sink:
        p.add_argument("--topic-out")
        p.add_argument("--sink-folder")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    p.add_argument("--once", action="store_true", help="drain available input, then stop")
    p.add_argument("--trigger", help="processing-time trigger such as '10 seconds'")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="loginpulse", description=__doc__.split("\n\n")[0])
    sub = top.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="raw logins to clean logins")
    _stream_args(clean)
    clean.add_argument("--schema", default=RAW_LOGIN_FILE, help="raw payload schema file")
    stats = sub.add_parser("stats", help="clean logins to window statistics")
    _stream_args(stats)
    stats.add_argument("--schema", default=CLEAN_LOGIN_FILE, help="clean payload schema file")
    stats.add_argument("--window", default=jobs.WINDOW)
    stats.add_argument("--slide", default=jobs.SLIDE)
    stats.add_argument("--watermark", default=jobs.WATERMARK)
    stats.add_argument("--max-ahead", help="leave out logins timed later than this after their arrival, such as '20 minutes'")
    stats.add_argument("--max-behind", help="leave out logins timed earlier than this before their arrival")
    dash = sub.add_parser("dashboard", help="window statistics to dashboard tables")
    _stream_args(dash, sink=False)
    dash.add_argument("--states", required=True, help="Parquet table of locale, state_name")
    dash.add_argument("--tables-out", required=True, help="folder for the dashboard tables")
    report = sub.add_parser("report", help="run a batch report over a tables folder")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True, help="folder holding the topic tables and us_states")
    report.add_argument("--out", required=True, help="Parquet folder to write")
    return top


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"loginpulse-{args.command}").getOrCreate()
    if args.command == "report":
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    trigger = Trigger(available_now=args.once, processing_time=args.trigger)
    if args.command == "clean":
        query = jobs.start_clean_logins(spark, _source(args), _sink(args), args.checkpoint, schema_location=args.schema, trigger=trigger)
    elif args.command == "stats":
        query = jobs.start_login_stats(
            spark, _source(args), _sink(args), args.checkpoint, schema_location=args.schema,
            window=args.window, slide=args.slide, watermark=args.watermark,
            max_ahead=args.max_ahead, max_behind=args.max_behind, trigger=trigger,
        )
    else:
        states = spark.read.parquet(args.states)
        query = jobs.start_dashboard_feed(spark, _source(args), states, DashboardTables(args.tables_out), args.checkpoint, trigger=trigger)
    query.awaitTermination()
    return 0 if query.exception() is None else 1


if __name__ == "__main__":
    sys.exit(main())
