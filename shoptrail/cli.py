"""Run shoptrail's jobs from a scheduler or a shell.

The exit status is 3 when a job ran but found something to act on: a failed audit, a completeness
breach or a critical alert. A scheduler can route that to mail or chat.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.timestamps import as_utc
from shoptrail.operators import audit_report, revenue_alerts
from shoptrail.operators.attribution import LOOKBACK_DAYS
from shoptrail.operators.completeness import THRESHOLD_PCT
from shoptrail.operators.load_health import LOAD_METRIC_COLUMNS
from shoptrail.operators.row_checks import TIME_FIELD
from shoptrail.operators.sessions import GAP_MINUTES
from shoptrail.plans import (
    audit,
    cleaning,
    curated,
    imports,
    issue_exports,
    monitoring,
    retention,
    visitors,
)
from shoptrail.plans.monitoring import MonitoringStore
from shoptrail.plans.refresh import IncrementalModel
from shoptrail.plans.revenue_report import revenue_report
from shoptrail.queries.catalog import named_queries
from shoptrail.session import build_session, materialize
from shoptrail.sources import schemas
from shoptrail.sources.stored_table import VersionedTable
from shoptrail.streaming.attribution import start_attribution
from shoptrail.streaming.audit import start_audit
from shoptrail.streaming.completeness import start_completeness_alerts
from shoptrail.streaming.deliveries import (
    arriving_deliveries,
    record_missed_deliveries,
    start_delivery_monitor,
)
from shoptrail.streaming.events import start_dropping_repeats, start_enrichment
from shoptrail.streaming.runner import arriving_files
from shoptrail.streaming.sessions import start_sessions

EXIT_CHECK_FAILED = 3
MAX_DISPLAY_ROWS = 50
MAX_DISPLAY_COLUMNS = 14

_read_raw_stream = partial(arriving_files, schema=schemas.RAW_EVENTS)
_read_export_stream = partial(arriving_files, schema=schemas.FLAT_EVENTS)
_read_feed_stream = partial(arriving_files, schema=schemas.TRANSACTION_FEED)

# Maps each streaming job to its start function and source reader.
STREAMS = {
    "enrich": (start_enrichment, _read_raw_stream),
    "sessions": (start_sessions, _read_raw_stream),
    "attribution": (start_attribution, _read_raw_stream),
    "drop-repeats": (start_dropping_repeats, _read_export_stream),
    "audit": (start_audit, _read_export_stream),
    "hourly-alerts": (start_completeness_alerts, _read_feed_stream),
    "rolling-alerts": (
        partial(start_completeness_alerts, window_hours=24),
        _read_feed_stream,
    ),
    "deliveries": (start_delivery_monitor, arriving_deliveries),
}

OPTIONS = {
    "source": {
        "help": "input files, a Parquet folder or a table stored by another command"
    },
    "target": {"help": "the folder for the command's tables or reports"},
    "table": {"help": "the folder of one stored table"},
    "name": {"help": "see the list command"},
    "job": {"choices": STREAMS},
    "load_id": {"help": "names the load; giving a name again changes nothing"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--format": {"choices": audit.FORMATS, "default": "csv"},
    "--time-field": {"default": TIME_FIELD},
    "--time-column": {"help": "default: timestamp_str, or else timestamp"},
    "--sample-size": {"type": int, "default": audit_report.SAMPLE_SIZE},
    "--full-output": {"action": "store_true", "help": "also write every failing row"},
    "--null-tokens": {
        "nargs": "+",
        "default": (),
        "help": "CSV texts that mean null, such as NA",
    },
    "--gap-minutes": {"type": int, "default": GAP_MINUTES},
    "--lookback-days": {"type": int, "default": LOOKBACK_DAYS},
    "--lookback-hours": {"type": int, "default": revenue_alerts.LOOKBACK_HOURS},
    "--threshold-pct": {"type": float, "default": THRESHOLD_PCT},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the clock, in UTC; default: now",
    },
    "--sessions": {"help": "a session table to reconcile the load with"},
    "--first-day": {"type": date.fromisoformat},
    "--last-day": {"type": date.fromisoformat},
    "--event-days": {"type": int, "default": retention.EVENT_RETENTION_DAYS},
    "--alert-days": {"type": int, "default": retention.ALERT_RETENTION_DAYS},
    "--interval": {
        "help": 'keep running, e.g. "5 minutes"; default: catch up and stop'
    },
}


def _read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def _read_export(spark: SparkSession, args: Namespace) -> DataFrame:
    export = audit.load_export(
        spark, args.source, args.format, args.time_field, args.null_tokens
    )
    print("Rejected lines:", export.rejected_lines)
    return export.rows


def _show_and_check(df: DataFrame, failure_condition: str | None = None) -> bool:
    """Show the first rows and return whether any row of ``df`` matches ``failure_condition``."""
    df.show(
        MAX_DISPLAY_ROWS, truncate=False, vertical=len(df.columns) > MAX_DISPLAY_COLUMNS
    )
    return failure_condition is not None and not df.filter(failure_condition).isEmpty()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    query = named_queries()[args.name]
    query_kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    result = query(spark, args.source, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_and_check(result)


def _run_audit(spark: SparkSession, args: Namespace) -> bool:
    """Audit an export and write its summary and failing rows."""
    settings = (args.format, args.time_field, args.sample_size, args.full_output)
    report = audit.audit_export(
        spark, args.source, args.target, *settings, null_tokens=args.null_tokens
    )
    return _show_and_check(audit_report.scorecard(report), "failed")


def _run_audit_each(spark: SparkSession, args: Namespace) -> bool:
    """Audit each newline-delimited JSON file separately."""
    settings = (args.time_field, args.sample_size)
    report = audit.audit_each_file(spark, args.source, args.target, *settings)
    return _show_and_check(audit_report.scorecard(report), "failed")


def _run_clean(spark: SparkSession, args: Namespace) -> None:
    """Split an export into clean and quarantined rows."""
    events = _read_export(spark, args)
    outputs = cleaning.write_cleaned_events(events, args.target, args.time_field)
    _show_and_check(outputs.quarantine.groupBy("outcome").count())


def _run_issues(spark: SparkSession, args: Namespace) -> None:
    """Write the failing rows of each audit check separately, in full and as a sample."""
    events = _read_export(spark, args)
    settings = (args.time_field, args.sample_size)
    outputs = issue_exports.write_issues_by_check(events, args.target, *settings)
    _show_and_check(outputs.full.groupBy("check_name").count())


def _run_import(spark: SparkSession, args: Namespace) -> None:
    """Import the tracker's CSV files and build the curated tables from them."""
    load, _ = imports.import_and_transform(spark, args.source, args.target)
    settings = (args.gap_minutes, args.lookback_days)
    _show_and_check(curated.build_curated_tables(load.staged, args.target, *settings))


def _run_curate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild enriched events, sessions, transactions and attribution from raw events."""
    raw_df = _read_table_or_parquet(spark, args.source)
    _show_and_check(
        curated.build_curated_tables(
            raw_df, args.target, args.gap_minutes, args.lookback_days
        )
    )


def _run_visitors(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the visitor profile table from a staging table. No row key is required."""
    staging_df = _read_table_or_parquet(spark, args.source)
    settings = (args.gap_minutes, args.lookback_days)
    _show_and_check(
        visitors.build_visitor_profiles(
            staging_df, args.time_column, args.target, *settings
        )
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of raw events into stored sessions, transactions and attribution."""
    model = IncrementalModel(spark, args.target, args.gap_minutes, args.lookback_days)
    for refresh in (
        model.refresh_sessions,
        model.refresh_transactions,
        model.refresh_attribution,
    ):
        _show_and_check(
            refresh(_read_table_or_parquet(spark, args.source), args.load_id)
            .groupBy("refresh_action")
            .count()
        )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Print the revenue quality report for a transactions table."""
    report = revenue_report(
        _read_table_or_parquet(spark, args.source), args.as_of, args.threshold_pct
    )
    for title, section in report._asdict().items():
        print(title.capitalize())
        _show_and_check(section)


def _run_alert(spark: SparkSession, args: Namespace) -> bool:
    """Check the recent revenue completeness of a transactions table."""
    settings = (args.as_of, args.threshold_pct, args.lookback_hours)
    alert = revenue_alerts.completeness_alert(
        _read_table_or_parquet(spark, args.source), *settings
    )
    return _show_and_check(materialize(alert), "alert_severity = 'CRITICAL'")


def _run_monitor(spark: SparkSession, args: Namespace) -> bool:
    """Stage the tracker's CSV files as one load, compute its metrics and record the run."""
    staged_df = imports.load_staging(spark, args.source, args.target).staged
    sessions = _read_table_or_parquet(spark, args.sessions) if args.sessions else None
    run = monitoring.monitor_load(
        staged_df, MonitoringStore(spark, args.target), args.as_of, sessions
    )
    _show_and_check(run.metrics)
    _show_and_check(run.alerts)
    return run.notification_due


def _run_daily(spark: SparkSession, args: Namespace) -> bool:
    """Stage raw events and compute load metrics for each delivery day."""
    raw_df = _read_table_or_parquet(spark, args.source)
    store = MonitoringStore(spark, args.target)
    runs = monitoring.daily_load_and_monitor(
        raw_df, store, args.first_day, args.last_day
    )
    summary_df = runs.select("run_date", *LOAD_METRIC_COLUMNS, "notification_due")
    return _show_and_check(
        summary_df.orderBy("run_date", ascending=False), "notification_due"
    )


def _run_purge(spark: SparkSession, args: Namespace) -> None:
    """Purge expired deliveries and alerts from the monitoring tables."""
    store = MonitoringStore(spark, args.target)
    today = as_utc(args.as_of).date()
    _show_and_check(
        retention.purge_expired_rows(store, today, args.event_days, args.alert_days)
    )
    for folder in store.staged.unused_folders() + store.alerts.unused_folders():
        print("No longer used:", folder)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a stored table no longer needs, one per line."""
    for folder in VersionedTable(spark, args.table).unused_folders():
        print(folder)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    start_query, read_stream = STREAMS[args.job]
    start_query(
        read_stream(spark, args.source), args.target, interval=args.interval
    ).awaitTermination()


def _run_deadline(spark: SparkSession, args: Namespace) -> bool:
    """Record the days up to today on which the delivery stream received no files."""
    store = MonitoringStore(spark, args.target)
    today = as_utc(args.as_of).date()
    record_missed_deliveries(store, through=today)
    runs = store.recorded_runs()
    return _show_and_check(runs.filter(runs["run_date"] == today), "total_events = 0")


_EXPORT_ARGS = "source target --format --null-tokens --time-field"

# Maps each command to its handler and its argument names (keys of OPTIONS).
COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], bool | None], str]] = {
    "query": (_run_query, "name source --as-of --output"),
    "audit": (_run_audit, f"{_EXPORT_ARGS} --sample-size --full-output"),
    "audit-each": (_run_audit_each, "source target --time-field --sample-size"),
    "clean": (_run_clean, _EXPORT_ARGS),
    "issues": (_run_issues, f"{_EXPORT_ARGS} --sample-size"),
    "import": (_run_import, "source target --gap-minutes --lookback-days"),
    "curate": (_run_curate, "source target --gap-minutes --lookback-days"),
    "visitors": (
        _run_visitors,
        "source target --time-column --gap-minutes --lookback-days",
    ),
    "refresh": (_refresh, "source target load_id --gap-minutes --lookback-days"),
    "report": (_run_report, "source --as-of --threshold-pct"),
    "alert": (_run_alert, "source --as-of --threshold-pct --lookback-hours"),
    "monitor": (_run_monitor, "source target --as-of --sessions"),
    "daily": (_run_daily, "source target --first-day --last-day"),
    "purge": (_run_purge, "target --as-of --event-days --alert-days"),
    "unused": (_unused, "table"),
    "stream": (_run_stream, "job source target --interval"),
    "deadline": (_run_deadline, "target --as-of"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(run=handler, as_of=datetime.now(timezone.utc))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    if args.command == "query" and args.name not in named_queries():
        parser.error(f"there is no query named {args.name}; see the list command")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        return EXIT_CHECK_FAILED if args.run(build_session(), args) else 0
    except (
        FileNotFoundError,
        FileExistsError,
        ValueError,
        curated.ReconciliationError,
    ) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
