"""Command-line interface to run the service or one of its stages, maintain a store, or run a job by name."""

from __future__ import annotations

import argparse
import inspect
import json
import signal
import typing
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.operators import dashboard
from minutebook.plans import verification
from minutebook.plans.catalog import discover_jobs
from minutebook.session import build_session
from minutebook.sources.event_log import IntakeLog, send_to_kafka, stream_kafka
from minutebook.sources.feeds import FileFeed
from minutebook.sources.store import CLAIMS, ROLLUP_DELTAS, ROLLUPS, Store
from minutebook.sources.tables import SCHEMAS
from minutebook.streaming.counter import LogCounter
from minutebook.streaming.gauge import FolderBacklog, LagGauge, broker_backlog
from minutebook.streaming.redrive import redrive
from minutebook.streaming.runner import RunMode, consume
from minutebook.streaming.service import (
    Service,
    ServiceSettings,
    ingest_files,
    run_service,
)

# Maps each verification job to the column that must be true in every row for exit status 0.
CHECK_RESULT_COLUMNS = {
    verification.exactness_audit: "passed",
    verification.exactness_scenarios: "passed",
    verification.ingest_load_report: "is_exact",
}

STORE_ACTIONS = (
    "totals",
    "top",
    "timeseries",
    "audit",
    "compact",
    "expire",
    "unused",
    "reset",
)
SERVICE_REPORTS = ("snapshot", "trend", "lag", "metrics")
MAX_DISPLAY_ROWS = 40
FILES_PER_BATCH = 1000
MESSAGES_PER_BATCH = 5_000_000
# With exponential backoff, these settings tolerate an outage of about five minutes.
MAX_ATTEMPTS = 11
RETRY_DELAY_S = 1.0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return (
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
        or 0
    )


def _handle_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    log = ingest_files(
        spark, args.requests, args.log, args.files_per_batch, _configure_run_mode(args)
    )
    print(json.dumps(log.latest().counters))


def _handle_forward(spark: SparkSession, args: argparse.Namespace) -> None:
    def send(batch_df: DataFrame, _: int) -> None:
        send_to_kafka(batch_df, args.kafka, args.topic)

    consume(
        IntakeLog(spark, args.log).stream(),
        send,
        f"{args.log}/forwarded/{args.topic}",
        _configure_run_mode(args),
    )


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    feed = FileFeed(args.log, SCHEMAS["log_messages"], args.files_per_batch)
    messages = (
        stream_kafka(spark, args.kafka, args.log, args.messages_per_batch)
        if args.kafka
        else feed.stream(spark)
    )
    backlog = (
        broker_backlog(spark, args.log) if args.kafka else FolderBacklog(spark, feed)
    )
    gauge = LagGauge(spark, args.gauge, backlog) if args.gauge else None
    with gauge.ticking() if gauge else nullcontext():
        LogCounter(store, strict=args.strict).run(
            messages, args.reader, _configure_run_mode(args), gauge and gauge.timed
        )
    print(json.dumps(store.latest().counters))


def _handle_service(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        json.dumps(
            run_service(spark, args.settings, _configure_run_mode(args))
            .latest()
            .counters
        )
    )


def _handle_report(spark: SparkSession, args: argparse.Namespace) -> None:
    service = Service(spark, args.settings)
    now = args.now or datetime.now(timezone.utc)
    match args.report:
        case "snapshot":
            _write_output(service.snapshot(now), args)
        case "trend":
            recent_rollups = service.store.rollups(
                now - timedelta(minutes=dashboard.TREND_MINUTES)
            )
            _write_output(dashboard.trend(recent_rollups, now).orderBy("bucket"), args)
        case "lag":
            print(service.lag())
        case "metrics":
            print(service.metrics(), end="")


def _handle_redrive(spark: SparkSession, args: argparse.Namespace) -> None:
    outcomes = redrive(
        Store(spark, args.store),
        FileFeed(args.fixes, SCHEMAS["dead_letter_fixes"]).read(spark),
    )
    print(json.dumps(dict(outcomes.groupBy("outcome").count().collect())))


def _handle_store(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    now = args.now or datetime.now(timezone.utc)
    match args.action:
        case "totals":
            _write_output(dashboard.totals(store.rollups()), args)
        case "top":
            _write_output(dashboard.get_top_types(store.rollups(), args.limit), args)
        case "timeseries":
            recent_rollups = store.rollups(now - timedelta(minutes=args.minutes))
            _write_output(dashboard.timeseries(recent_rollups, now, args.minutes), args)
        case "audit":
            _write_output(store.batch_audit().orderBy(F.desc("version")), args)
        case "compact":
            store.compact()
        case "expire":
            store.expire_claims(now - timedelta(hours=args.retention_hours))
        case "unused":
            for folder in store.unused_folders(CLAIMS, ROLLUPS, ROLLUP_DELTAS):
                print(folder)
        case "reset":
            store.reset()


def _handle_job(spark: SparkSession, args: argparse.Namespace) -> int:
    result = args.job(
        spark,
        args.data_dir,
        **{name: getattr(args, name) for name in args.job.__kwdefaults__ or {}},
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    check_column = CHECK_RESULT_COLUMNS.get(args.job)
    return (
        1 if check_column and not result.filter(~F.col(check_column)).isEmpty() else 0
    )


def _write_output(df: DataFrame, args: argparse.Namespace) -> None:
    """Write all rows as Parquet, or print them as JSON lines, fetching one partition at a time."""
    if args.save:
        df.write.parquet(args.save)
    else:
        for (line,) in df.select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(line)


def _load_settings(path: str) -> ServiceSettings:
    return ServiceSettings(**json.loads(Path(path).read_text()))


def _configure_run_mode(args: argparse.Namespace) -> RunMode:
    """Build the run mode: drain the input, or with `--every` run until a graceful shutdown on SIGINT or SIGTERM."""
    mode = RunMode(args.every, args.max_attempts, RETRY_DELAY_S)
    if args.every is not None:
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, lambda *_: mode.stop.set())
    return mode


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="minutebook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    stream_opts = argparse.ArgumentParser(add_help=False)
    stream_opts.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running instead of draining",
    )
    stream_opts.add_argument(
        "--max-attempts",
        type=int,
        default=MAX_ATTEMPTS,
        help="tries at a failing batch",
    )

    ingest_cmd = commands.add_parser(
        "ingest", parents=[stream_opts], help="validate request files into a log"
    )
    ingest_cmd.add_argument(
        "requests", help="Parquet file or folder of ingest requests"
    )
    ingest_cmd.add_argument("log", help="folder of the log")
    ingest_cmd.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    ingest_cmd.set_defaults(run=_handle_ingest)

    forward_cmd = commands.add_parser(
        "forward", parents=[stream_opts], help="send what ingest published on to Kafka"
    )
    forward_cmd.add_argument("log", help="folder of the log")
    forward_cmd.add_argument("topic")
    forward_cmd.add_argument("--kafka", metavar="SERVERS", required=True)
    forward_cmd.set_defaults(run=_handle_forward)

    count_cmd = commands.add_parser(
        "count", parents=[stream_opts], help="count a broker's log into a store"
    )
    count_cmd.add_argument(
        "log", help="folder of exported messages, or the topic with --kafka"
    )
    count_cmd.add_argument("store", help="folder of the store")
    count_cmd.add_argument("--kafka", metavar="SERVERS", help="read from these brokers")
    count_cmd.add_argument(
        "--gauge",
        metavar="FOLDER",
        help="publish backlog and throughput there every second",
    )
    count_cmd.add_argument(
        "--reader",
        default="log",
        help="names the read position; a new name reads from the start",
    )
    count_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unusable payload instead of diverting it",
    )
    count_cmd.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    count_cmd.add_argument(
        "--messages-per-batch",
        type=int,
        default=MESSAGES_PER_BATCH,
        help="with --kafka",
    )
    count_cmd.set_defaults(run=_count)

    service_cmd = commands.add_parser(
        "service", parents=[stream_opts], help="run ingest and counting together"
    )
    service_cmd.add_argument(
        "settings",
        type=_load_settings,
        help='JSON file with "requests", "root" and optional bounds',
    )
    service_cmd.set_defaults(run=_handle_service)

    query_opts = argparse.ArgumentParser(add_help=False)
    query_opts.add_argument("--now", type=_parse_datetime, help="by default the clock")
    query_opts.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the rows there as Parquet instead of printing them",
    )

    report_cmd = commands.add_parser(
        "report",
        parents=[query_opts],
        help="read a service's dashboard, lag or metrics",
    )
    report_cmd.add_argument("report", choices=SERVICE_REPORTS)
    report_cmd.add_argument(
        "settings", type=_load_settings, help="the service's settings file"
    )
    report_cmd.set_defaults(run=_handle_report)

    redrive_cmd = commands.add_parser(
        "redrive", help="count a store's dead letters by their corrected payloads"
    )
    redrive_cmd.add_argument("fixes", help="Parquet file or folder of fixes")
    redrive_cmd.add_argument("store", help="folder of the store")
    redrive_cmd.set_defaults(run=_handle_redrive)

    store_cmd = commands.add_parser(
        "store", parents=[query_opts], help="read or maintain a store"
    )
    store_cmd.add_argument("action", choices=STORE_ACTIONS)
    store_cmd.add_argument("store", help="folder of the store")
    store_cmd.add_argument("--minutes", type=int, default=dashboard.TIMESERIES_MINUTES)
    store_cmd.add_argument("--limit", type=int, default=dashboard.TOP_TYPES)
    store_cmd.add_argument("--retention-hours", type=int, default=24)
    store_cmd.set_defaults(run=_handle_store)

    job_cmd = commands.add_parser("job", help="run a job over a folder of tables")
    job_subparsers = job_cmd.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        docstring = inspect.getdoc(job)
        _add_job_arguments(
            job_subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add the common job arguments and an option for each of the job's keyword-only parameters."""
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result there as Parquet instead of a preview",
    )
    type_hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        option = f"--{name.replace('_', '-')}"
        if type_hints[name] is bool:
            parser.add_argument(option, action="store_true")
        else:
            arg_type = {datetime: _parse_datetime, int: int, float: float}.get(
                type_hints[name], str
            )
            parser.add_argument(
                option, type=arg_type, default=default, help="default: %(default)s"
            )
    parser.set_defaults(run=_handle_job, job=job)
