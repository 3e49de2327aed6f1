"""Command-line interface: one subcommand per deployment job, plus two for ad hoc queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from carrylens.alerts.delivery import Receipts, deliver_alerts
from carrylens.alerts.outbox import Outbox
from carrylens.alerts.push import PhonePush
from carrylens.catalog import QUERIES
from carrylens.config import Config, validate_max_age
from carrylens.functions.clock import MINUTE, resolve_now
from carrylens.ingest.feeds import canonicalize_feeds
from carrylens.lake.backfill import merge_backfill
from carrylens.lake.compaction import compact_closed_days
from carrylens.lake.mirror import sync_mirror
from carrylens.operators.frames import union_by_name
from carrylens.plans.cycle import run_cycle
from carrylens.plans.dashboard import build_dashboard
from carrylens.plans.dataset import write_anomaly_dataset
from carrylens.plans.report import summarize_reports_by_venue, write_reports
from carrylens.radar import live
from carrylens.radar.sql_api import register_sql
from carrylens.session import build_session
from carrylens.sources.history import History
from carrylens.sources.inputs import FEED_TABLES, SCHEMAS, Inputs, load_config_table
from carrylens.sources.landing import POLLS_WITH_CORRUPT_RECORD_SCHEMA
from carrylens.streaming.boards import AnomalyWatch, LiveBoard
from carrylens.streaming.ingestion import FeedJoiner, PollCollector
from carrylens.streaming.job import StreamingJob, read_file_stream
from carrylens.streaming.summaries import Summaries
from carrylens.streaming.venues import HealthReport, UptimeMonitor
from carrylens.streaming.windows import BreakevenAlerts, WindowAlerts, WindowSpreads

WATCH_JOBS = {
    job.name: job
    for job in (
        LiveBoard,
        AnomalyWatch,
        UptimeMonitor,
        HealthReport,
        WindowSpreads,
        WindowAlerts,
        BreakevenAlerts,
        Summaries,
    )
}

type Arguments = argparse.Namespace


def collect(spark: SparkSession, args: Arguments) -> None:
    """Append new polls from a landing directory to the funding history."""
    polls = read_file_stream(
        spark, args.landing_dir, POLLS_WITH_CORRUPT_RECORD_SCHEMA, args.format
    )
    _run_job(PollCollector(spark, args.config), [polls], args.follow)


def join_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally join new files from the three raw feed directories."""
    inputs = Inputs(spark, args.tables_dir)
    feeds = [
        read_file_stream(spark, inputs.pattern(name), SCHEMAS[name])
        for name in FEED_TABLES
    ]
    return _run_job(FeedJoiner(spark, args.config), feeds, args.follow).read()


def watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update a live table from changes to the funding history."""
    return _run_job(WATCH_JOBS[args.job](spark, args.config), [], args.follow).read()


def board(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the widest tradable spreads in the current ticks of the raw feeds."""
    snapshot = live.live_snapshot(
        Inputs(spark, args.tables_dir).feeds(), args.config.venues
    )
    return live.spread_board(snapshot, args.config.gates)


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare live spreads with each pair's history, or show a symbol's rows with --history."""
    config = replace(args.config, **_get_provided_args(args, "venues", "max_age_min"))
    feeds = Inputs(spark, args.tables_dir).feeds()
    view = build_dashboard(feeds, config, symbol=args.symbol, now=args.now)
    return view.history if args.history else view.spreads


def cycle(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest new ticks from the raw feeds and write the resulting alerts to the outbox."""
    inputs = Inputs(spark, args.tables_dir)
    fees, costs = (
        (
            load_config_table(spark, args.config, name)
            if getattr(args.config, name)
            else inputs.read(name)
        )
        for name in ("venue_fees", "pair_costs")
    )
    return run_cycle(inputs.feeds(), fees, costs, args.config, now=args.now)


def deliver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Send pending alerts from the cycle job and the alert stream as push notifications."""
    outbox_alerts = Outbox(spark, args.config.outbox_dir).read()
    alerts = union_by_name(
        [outbox_alerts, BreakevenAlerts(spark, args.config).alerts()]
    )
    receipts = Receipts(spark, args.config.receipts_dir)
    cutoff = None
    if args.expire_after_min is not None:
        cutoff = resolve_now(args.now) - args.expire_after_min * MINUTE
    return deliver_alerts(
        alerts, receipts, PhonePush.from_environment(), expire_before=cutoff
    )


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the freshness, anomaly and breakeven reports, and summarize them by venue."""
    return summarize_reports_by_venue(
        write_reports(spark, args.config, now=args.now), args.config.venues
    )


def dataset(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the research table with one record per anomaly in the history."""
    return write_anomaly_dataset(spark, args.config)


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert re-fetched raw feeds into the funding history."""
    updates = canonicalize_feeds(Inputs(spark, args.tables_dir).feeds())
    return merge_backfill(History(spark, args.config.history_dir), updates)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact closed day partitions of the history and all log tables into a few sorted files."""
    jobs = [
        job(spark, args.config)
        for job in (PollCollector, FeedJoiner, *WATCH_JOBS.values())
    ]
    alert_tables = [
        Outbox(spark, args.config.outbox_dir),
        Receipts(spark, args.config.receipts_dir),
    ]
    for table in [log for job in jobs for log in job.logs] + alert_tables:
        for day in compact_closed_days(table, now=args.now):
            print(f"{day}: compacted {table.folder.root}")


def mirror(spark: SparkSession, args: Arguments) -> None:
    """Incrementally replicate the funding history to a mirror."""
    copied = sync_mirror(
        History(spark, args.config.history_dir), History(spark, args.mirror_dir)
    )
    for day, row_count in sorted(copied.items()):
        print(f"{day}: {row_count} rows copied")


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement with the funding history and radar table functions registered."""
    register_sql(History(spark, args.config.history_dir).read(), now=args.now)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query on a directory of input tables or a deployment's data directory."""
    options = _get_provided_args(args, "symbol", "venues", "max_age_min", "data_dir")
    if unknown := sorted(options.keys() - signature(QUERIES[args.name]).parameters):
        raise SystemExit(f"{args.name} takes no {' or '.join(unknown)}")
    return QUERIES[args.name](spark, args.tables_dir, **options)


def _get_provided_args(args: Arguments, *names: str) -> dict:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _run_job(
    job: StreamingJob, streams: Sequence[DataFrame], follow: bool
) -> StreamingJob:
    job.start(*streams, until_caught_up=not follow).awaitTermination()
    return job


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _config(path: str) -> Config:
    try:
        return Config.from_toml(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _max_age(text: str) -> float:
    try:
        return validate_max_age(float(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_ARGUMENTS = {
    "--config": {
        "type": _config,
        "default": "carrylens.toml",
        "help": "the deployment's TOML file",
    },
    "--data-dir": {"help": "where a query that sends alerts keeps its receipts"},
    "--expire-after-min": {
        "type": float,
        "help": "record older alerts as expired, unsent",
    },
    "--follow": {
        "action": "store_true",
        "help": "keep running at the configured cadence",
    },
    "--format": {
        "default": "json",
        "choices": ["json", "parquet"],
        "help": "of the landed files",
    },
    "--history": {
        "action": "store_true",
        "help": "show the stored rows of the --symbol",
    },
    "--max-age-min": {"type": _max_age, "help": "older rows are not current"},
    "--now": {"type": datetime.fromisoformat, "help": "evaluate as of this UTC time"},
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {
        "type": int,
        "default": 40,
        "help": "rows to print when there is no --output",
    },
    "--symbol": {"help": "only this symbol"},
    "--venues": {"nargs": "+", "help": "only these venues"},
    "job": {"choices": WATCH_JOBS},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of those that 'list' prints",
    },
}

_OUTPUT_OPTIONS = ("--output", "--show")
_FILTER_OPTIONS = ("--symbol", "--venues", "--max-age-min")

_COMMANDS = {
    collect: ("landing_dir", "--config", "--format", "--follow"),
    join_feeds: ("tables_dir", "--config", "--follow", *_OUTPUT_OPTIONS),
    watch: ("job", "--config", "--follow", *_OUTPUT_OPTIONS),
    board: ("tables_dir", "--config", *_OUTPUT_OPTIONS),
    dashboard: (
        "tables_dir",
        "--config",
        "--now",
        "--history",
        *_FILTER_OPTIONS,
        *_OUTPUT_OPTIONS,
    ),
    cycle: ("tables_dir", "--config", "--now", *_OUTPUT_OPTIONS),
    deliver: ("--config", "--now", "--expire-after-min", *_OUTPUT_OPTIONS),
    report: ("--config", "--now", *_OUTPUT_OPTIONS),
    dataset: ("--config", *_OUTPUT_OPTIONS),
    backfill: ("tables_dir", "--config", *_OUTPUT_OPTIONS),
    compact: ("--config", "--now"),
    mirror: ("mirror_dir", "--config"),
    sql: ("statement", "--config", "--now", *_OUTPUT_OPTIONS),
    query: ("name", "tables_dir", "--data-dir", *_FILTER_OPTIONS, *_OUTPUT_OPTIONS),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "carrylens", description="Funding-rate analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = _get_docstring_summary(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result or write it to Parquet."""
    args = _parser().parse_args(argv)
    if args.run is None:
        for name, function in QUERIES.items():
            print(f"{name:28}{_get_docstring_summary(function)}")
        return

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("carrylens").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output, compression="zstd")
    else:
        result.show(args.show, truncate=False)
