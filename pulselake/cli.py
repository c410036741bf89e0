"""Run one pulselake job. The exit status is zero only if the job succeeded."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pulselake.jobs import (
    analytics,
    backfill,
    cycles,
    daily_figures,
    dashboard,
    ingest,
    quality,
    registry,
    repairs,
    rollup,
)
from pulselake.operators import payload_audit
from pulselake.operators.cycles import Schedule
from pulselake.operators.scans import filter_matching
from pulselake.operators.screening import DEFAULT_DAYS_BACK
from pulselake.session import build_session
from pulselake.sources import files, landing, relational, tables
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.sql import run_sql
from pulselake.sources.warehouse import Warehouse, estimate_user_bucket_count
from pulselake.streaming.append_only import start_append_only_heart_rate
from pulselake.streaming.ingest import (
    start_analytics_refresh,
    start_ingest_cycles,
    start_daily_restatement,
    start_payload_ingest,
)
from pulselake.streaming.rollups import (
    start_daily_steps,
    start_hourly_heart_rate,
    start_sliding_heart_rate,
)
from pulselake.streaming.runner import wall_clock
from pulselake.streaming.validation import start_feed_validation

Arguments = argparse.Namespace
Handler = Callable[[Warehouse, Arguments], None]

_log = logging.getLogger(__name__)

# Maps each stream name to its landing table and start function.
_STREAMS = {
    "ingest": (tables.PAYLOADS, start_payload_ingest),
    "analytics": (tables.OBSERVATION_FEED, start_analytics_refresh),
    "daily-figures": (tables.OBSERVATION_FEED, start_daily_restatement),
    "append-only-heart-rate": (tables.OBSERVATION_FEED, start_append_only_heart_rate),
    "heart-rate": (tables.OBSERVATION_FEED, start_hourly_heart_rate),
    "sliding-heart-rate": (tables.OBSERVATION_FEED, start_sliding_heart_rate),
    "steps": (tables.OBSERVATION_FEED, start_daily_steps),
    "validation": (tables.OBSERVATION_FEED, start_feed_validation),
}
_CORE_TABLES = {table.name: table for table in tables.CORE_TABLES}

_OPTIONS = {
    "--snapshot": {
        "required": True,
        "help": "folder with one <table>.parquet per table",
    },
    "--user-buckets": {
        "type": int,
        "required": True,
        "help": "about one per gigabyte a day",
    },
    "--source": {"required": True, "help": "landing folder or file to read"},
    "--format": {
        "choices": landing.FILE_FORMATS,
        "default": "json",
        "help": "of the source",
    },
    "--days-back": {
        "type": int,
        "default": DEFAULT_DAYS_BACK,
        "help": "dates to load, with today",
    },
    "--max-items": {
        "type": int,
        "help": "store only the length of longer lists; default: no cap",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--start-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first UTC date",
    },
    "--end-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last UTC date",
    },
    "--user-id": {"type": int, "help": "look at this user only"},
    "--interval": {"help": "keep running, with a batch every such time, e.g. '1 hour'"},
    "--minutes": {"type": int, "default": 60, "help": "time between two cycles"},
    "--keep-running": {
        "action": "store_true",
        "help": "go on with each cycle as it falls due",
    },
    "--files-per-batch": {"type": int, "help": "most files in one batch"},
    "--url": {"required": True, "help": "JDBC URL of the relational store"},
    "--connection": {
        "type": Path,
        "help": "JSON file of JDBC options, such as user and password",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace an existing relational table's rows",
    },
    "--column-types": {
        "help": "types for a new relational table, e.g. 'email VARCHAR(255)'"
    },
    "--split-column": {
        "required": True,
        "help": "numeric or time column to read ranges of",
    },
    "--parameters": {
        "type": json.loads,
        "help": "JSON object of values for :name markers",
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "stream": {"choices": _STREAMS},
    "table": {"choices": _CORE_TABLES},
    "statement": {},
}
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_command("start", "--user-buckets")
def _init_warehouse(warehouse: Warehouse, args: Arguments) -> None:
    """Initialize an empty warehouse bucketed by user."""
    Warehouse.start(warehouse.spark, warehouse.root, args.user_buckets)


@_command("load-snapshot", "--snapshot")
def _load_snapshot(warehouse: Warehouse, args: Arguments) -> None:
    """Initialize a warehouse from a snapshot of the service's tables."""
    Snapshot(warehouse.spark, args.snapshot).copy_to(warehouse.root, tables.CORE_TABLES)


@_command("register-users", "--source", "--format")
def _register_users(warehouse: Warehouse, args: Arguments) -> None:
    """Assign a user id to each new email in the sign-ups."""
    registry.register_users(
        warehouse, _read_landed(warehouse, tables.SIGNUPS, args), args.as_of
    )


@_command("seed-catalog")
def _seed_catalog(warehouse: Warehouse, _: Arguments) -> None:
    """Add the missing standard entries to the metric catalog."""
    registry.seed_metric_catalog(warehouse)


@_command("ingest", "--source", "--format", "--days-back", "--max-items")
def _ingest(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest payloads in the lookback window and queue analytics jobs."""
    payloads = _read_landed(warehouse, tables.PAYLOADS, args)
    ingest.run_ingest_cycle(
        warehouse, payloads, args.as_of, args.days_back, args.max_items
    )


@_command(
    "cycles",
    "--source",
    "--format",
    "--minutes",
    "--days-back",
    "--max-items",
    "--keep-running",
)
def _run_cycles(warehouse: Warehouse, args: Arguments) -> None:
    """Run the ingest and analytics cycles that are due, each as of its scheduled time."""
    schedule = Schedule(timedelta(minutes=args.minutes), args.days_back)
    if args.keep_running:
        options = {"file_format": args.format, "max_items": args.max_items}
        start_ingest_cycles(
            args.source, warehouse, schedule, **options
        ).awaitTermination()
    else:
        payloads = _read_landed(warehouse, tables.PAYLOADS, args)
        cycles.run_due_cycles(warehouse, payloads, args.as_of, schedule, args.max_items)


@_command("audit", "--source", "--format", "--days-back", "--output")
def _audit(warehouse: Warehouse, args: Arguments) -> None:
    """Publish the outcomes of recent fetches and of every line in the landing files."""
    payloads = _read_landed(warehouse, tables.PAYLOADS, args)
    users = warehouse.read(tables.USERS)
    fetches = payload_audit.fetch_outcomes(
        payloads, users, args.as_of.date(), args.days_back
    )
    dashboard.publish_tables(
        {"fetches": fetches, "lines": ingest.get_line_outcomes(warehouse)}, args.output
    )


@_command("restore-lists", "--source", "--format", "--output")
def _restore_lists(warehouse: Warehouse, args: Arguments) -> None:
    """Restore lists truncated by --max-items and publish a report of the changes."""
    payloads = _read_landed(warehouse, tables.PAYLOADS, args)
    report = repairs.restore_truncated_lists(warehouse, payloads, args.as_of)
    dashboard.publish_tables({"cut_lists": report}, args.output)


@_command("load-bare", "--source", "--format")
def _load_bare(warehouse: Warehouse, args: Arguments) -> None:
    """Load daily summary objects in the bare (unqualified) format."""
    ingest.load_bare_summaries(
        warehouse, _read_landed(warehouse, tables.PAYLOADS, args), args.as_of
    )


@_command("migrate-bare")
def _migrate_bare(warehouse: Warehouse, _: Arguments) -> None:
    """Add the qualified equivalent of every bare (unqualified) row."""
    ingest.migrate_bare_rows(warehouse)


@_command("merge-feed", "--source", "--format")
def _merge_feed(warehouse: Warehouse, args: Arguments) -> None:
    """Merge long-format rows from other collectors into the time series."""
    ingest.merge_feed(warehouse, _read_landed(warehouse, tables.OBSERVATION_FEED, args))


@_command("rebuild", "--source", "--format", "--output", "--max-items")
def _rebuild(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild the time series from the latest payloads into another warehouse."""
    spark = warehouse.spark
    if not files.find(spark, f"{args.output}/*"):
        Warehouse.start(
            spark,
            args.output,
            estimate_user_bucket_count(files.size(spark, args.source)),
        )
    target = Warehouse(spark, args.output)
    payloads = _read_landed(warehouse, tables.PAYLOADS, args)
    ingest.rebuild_observations(
        target, payloads, warehouse.read(tables.USERS), args.max_items
    )


@_command("request", "--user-id", "--days-back")
def _create_fetch_request(warehouse: Warehouse, args: Arguments) -> None:
    """Create a fetch request for one user or for all users."""
    users = filter_matching(warehouse.read(tables.USERS), user_id=args.user_id)
    backfill.request_fetch(warehouse, users, args.as_of, args.days_back)


@_command("backfill", "--source", "--format", "--max-items")
def _backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Process pending fetch requests and queue analytics jobs."""
    payloads = _read_landed(warehouse, tables.PAYLOADS, args)
    backfill.serve_requests(warehouse, payloads, args.as_of, args.max_items)


@_command("refresh", "--source", "--format", "--max-items", "--output")
def _refresh(warehouse: Warehouse, args: Arguments) -> None:
    """Process pending fetch requests, recompute those users' analytics and publish their cards."""
    payloads = _read_landed(warehouse, tables.PAYLOADS, args)
    cards = backfill.refresh_requesters(warehouse, payloads, args.as_of, args.max_items)
    dashboard.publish_tables({"cards": cards}, args.output)


@_command("analytics")
def _run_analytics(warehouse: Warehouse, args: Arguments) -> None:
    """Process pending analytics jobs."""
    analytics.process_pending_jobs(warehouse, args.as_of)


@_command("daily-figures")
def _update_daily_aggregates(warehouse: Warehouse, _: Arguments) -> None:
    """Update the stored daily aggregates. Subsequent analytics runs build on them."""
    daily_figures.catch_up(warehouse)


@_command("build-rollup")
def _build_rollup(warehouse: Warehouse, _: Arguments) -> None:
    """Create the hourly heart-rate rollup."""
    rollup.build_heart_rate_rollup(warehouse, warehouse.read(tables.OBSERVATIONS))


@_command("refresh-rollup")
def _refresh_rollup(warehouse: Warehouse, args: Arguments) -> None:
    """Recompute the rollup for the window from one month ago to one hour ago."""
    rollup.refresh_heart_rate_rollup(
        warehouse, warehouse.read(tables.OBSERVATIONS), args.as_of
    )


@_command("validated-daily", "--output")
def _write_validated_daily(warehouse: Warehouse, args: Arguments) -> None:
    """Quarantine invalid rows and compute daily metrics from the valid rows."""
    quality.write_validated_daily_metrics(
        warehouse.read(tables.OBSERVATIONS), args.output
    )


@_command("quality-report", "--start-date", "--end-date", "--user-id", "--output")
def _write_quality_report(warehouse: Warehouse, args: Arguments) -> None:
    """Validate observations in a date range and write a JSON data quality report."""
    observations = warehouse.read(tables.OBSERVATIONS)
    quality.write_quality_report(
        observations,
        args.start_date,
        args.end_date,
        args.output,
        args.as_of,
        args.user_id,
    )


@_command("insights", "--output")
def _publish_insights(warehouse: Warehouse, args: Arguments) -> None:
    """Publish report tables from each user's latest analytics documents."""
    dashboard.publish_insights(warehouse.read(tables.USER_ANALYTICS), args.output)


@_command("pages", "--output")
def _publish_pages(warehouse: Warehouse, args: Arguments) -> None:
    """Publish every user's overview and detail pages for the week, month and quarter."""
    dashboard.publish_pages(
        warehouse.read(tables.OBSERVATIONS), args.as_of, args.output
    )


@_command(
    "ingest-and-publish",
    "--source",
    "--format",
    "--days-back",
    "--max-items",
    "--output",
)
def _ingest_and_publish(warehouse: Warehouse, args: Arguments) -> None:
    """Ingest payloads in the lookback window, then publish the overview and detail pages."""
    _ingest(warehouse, args)
    _publish_pages(warehouse, args)


@_command("compact")
def _compact(warehouse: Warehouse, _: Arguments) -> None:
    """Compact all update files into their partitions to avoid merge-on-read."""
    for table in filter(warehouse.has, tables.ALL_TABLES):
        warehouse.compact(table)


@_command("unused-files")
def _list_unused_files(warehouse: Warehouse, _: Arguments) -> None:
    """List files superseded by compaction or orphaned by interrupted writes."""
    for table in filter(warehouse.has, tables.ALL_TABLES):
        for path in warehouse.unused_files(table):
            print(path)


@_command(
    "stream",
    "stream",
    "--source",
    "--format",
    "--interval",
    "--files-per-batch",
    "--max-items",
)
def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Stream from a landing folder, by default until all available data is processed."""
    table, start_query = _STREAMS[args.stream]
    stream_df = landing.read_landing_stream(
        warehouse.spark, table, args.source, args.format, args.files_per_batch
    )
    options = {"max_items": args.max_items} if table is tables.PAYLOADS else {}
    start_query(
        stream_df, warehouse, interval=args.interval, **options
    ).awaitTermination()


@_command("sql", "statement", "--parameters", "--rows")
def _run_sql(warehouse: Warehouse, args: Arguments) -> None:
    """Print the result of a parameterised SQL statement."""
    run_sql(warehouse, args.statement, args.parameters).show(args.rows, truncate=False)


@_command("export", "table", "--url", "--connection", "--replace", "--column-types")
def _export(warehouse: Warehouse, args: Arguments) -> None:
    """Atomically export a table to the JDBC table of the same name."""
    table = _CORE_TABLES[args.table]
    df = warehouse.read(table).select(*table.columns)
    column_types = args.column_types
    relational.export_table(
        df, _get_database(args), table.name, args.replace, column_types=column_types
    )


@_command("export-merge", "table", "--url", "--connection")
def _export_merge(warehouse: Warehouse, args: Arguments) -> None:
    """Atomically upsert a table by key into the JDBC table of the same name."""
    table = _CORE_TABLES[args.table]
    df = warehouse.read(table).select(*table.columns)
    relational.upsert_table(df, _get_database(args), table.name, table.key)


@_command("import", "table", "--url", "--connection", "--split-column")
def _import(warehouse: Warehouse, args: Arguments) -> None:
    """Create a warehouse table from the JDBC table of the same name."""
    df = relational.import_table(
        warehouse.spark, _get_database(args), args.table, args.split_column
    )
    warehouse.create(_CORE_TABLES[args.table], df)


def _read_landed(
    warehouse: Warehouse, table: tables.Table, args: Arguments
) -> DataFrame:
    return landing.read_landing(warehouse.spark, table, args.source, args.format)


def _get_database(args: Arguments) -> relational.Database:
    options = json.loads(args.connection.read_text()) if args.connection else {}
    return relational.Database(args.url, options)


def _parse_utc_timestamp(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulselake", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--as-of",
        type=_parse_utc_timestamp,
        default=wall_clock(),
        help="the instant that a batch job takes for now; UTC unless it has a zone",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job specified by ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.handler(Warehouse(spark or build_session(), args.warehouse), args)
    except Exception:
        _log.exception("%s did not finish", args.command)
        return 1
    return 0
