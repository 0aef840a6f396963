"""Command-line interface. Run with ``python -m tallyard <command>`` or ``spark-submit``."""

import argparse
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyard.catalog import get_named_queries
from tallyard.feed.format import DEFAULT_NAMESPACE
from tallyard.jobs import directory
from tallyard.jobs.compaction import compact_warehouse
from tallyard.jobs.dashboard import publish_dashboard
from tallyard.jobs.health import check_health
from tallyard.jobs.incremental import delivery_report, load_new_files
from tallyard.jobs.refresh import InvalidDeliveryError, full_refresh
from tallyard.jobs.triage import locate_parse_errors
from tallyard.session import build_session
from tallyard.sources import exports
from tallyard.sources.lines import stream_lines
from tallyard.sources.literals import create_literal_df
from tallyard.sources.roster_files import RosterHeaderError
from tallyard.sources.table import ConstraintError
from tallyard.sources.warehouse import UnfinishedLoadError, Warehouse
from tallyard.streaming.ingest import start_ingest, start_topic_ingest
from tallyard.streaming.reports import start_warehouse_reports
from tallyard.streaming.sinks import await_all
from tallyard.tables import ALL_TABLES

Arguments = argparse.Namespace

_QUERY_OPTIONS = ("start_date", "end_date", "top_n")

_USER_ERRORS = (
    AnalysisException,
    ConstraintError,
    FileExistsError,
    RosterHeaderError,
    UnfinishedLoadError,
)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"{text!r} is not key=value")
    return key, value


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _print_json(value: object) -> None:
    print(json.dumps(value, indent=2))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Run a full refresh of all tables from raw files."""
    options = {
        "reset": args.reset,
        "on_invalid": args.on_invalid,
        "namespace": args.namespace,
    }
    _print_json(full_refresh(spark, args.logs, args.roster, args.warehouse, **options))


def _update(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new log files."""
    limits = (args.files_per_delivery, args.bytes_per_delivery, args.max_deliveries)
    changes = load_new_files(spark, args.logs, args.warehouse, args.namespace, *limits)
    _print_json({table: asdict(change) for table, change in changes.items()})


def _deliveries(spark: SparkSession, args: Arguments) -> None:
    """List incremental deliveries with the number of rows loaded into each fact table."""
    _write_or_show(delivery_report(Warehouse(spark, args.warehouse)), args)


def _employees(spark: SparkSession, args: Arguments) -> None:
    """Overwrite or upsert the employee directory from a roster."""
    if args.merge:
        merged_df = directory.upsert_employees(spark, args.roster, args.warehouse)
        _print_json(dict(merged_df.groupBy("merge_action").count().collect()))
    else:
        _print_json(
            {
                "employees": directory.replace_employees(
                    spark, args.roster, args.warehouse
                )
            }
        )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Stream log files into the fact and sessions tables."""
    lines_df = stream_lines(spark, args.logs, args.files_per_batch)
    query = start_ingest(
        lines_df,
        args.warehouse,
        args.every,
        with_sessions=True,
        namespace=args.namespace,
    )
    query.awaitTermination()


def _consume(spark: SparkSession, args: Arguments) -> None:
    """Stream log batches from a Kafka topic into the fact and sessions tables."""
    options = dict(args.option)
    query = start_topic_ingest(
        spark,
        args.servers,
        args.topic,
        args.warehouse,
        args.every,
        args.namespace,
        options,
    )
    query.awaitTermination()


def _stream_summaries(spark: SparkSession, args: Arguments) -> None:
    """Keep daily usage, hourly error rates and monthly spend in sync with the warehouse."""
    await_all(
        start_warehouse_reports(
            Warehouse(spark, args.warehouse), args.target, args.every
        )
    )


def _lookup_sessions(spark: SparkSession, args: Arguments) -> None:
    """Look up sessions by ID without a full table scan."""
    ids_df = create_literal_df(spark, zip(args.ids), "session_id string")
    sessions_table = Warehouse(spark, args.warehouse).table("sessions")
    _write_or_show(
        sessions_table.find(ids_df).select(*sessions_table.spec.columns), args
    )


def _show_history(spark: SparkSession, args: Arguments) -> None:
    """Show a table's write history, newest first."""
    history_df = Warehouse(spark, args.warehouse).table(args.table).history.entries()
    _write_or_show(history_df.drop("folders").orderBy("number", ascending=False), args)


def _copy_tables(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the tables from another directory, in the layout incremental loads require."""
    _print_json(
        Warehouse(spark, args.warehouse).copy_from(Warehouse(spark, args.source))
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files left by repeated loads."""
    stats_by_table = compact_warehouse(Warehouse(spark, args.warehouse))
    _print_json({table: stats._asdict() for table, stats in stats_by_table.items()})


def _create_tables(spark: SparkSession, args: Arguments) -> None:
    """Create any missing tables as empty tables."""
    Warehouse(spark, args.warehouse).create_tables()


def _drop_tables(spark: SparkSession, args: Arguments) -> None:
    """Drop all warehouse tables and their data."""
    Warehouse(spark, args.warehouse).drop_tables()


def _locate_parse_errors(spark: SparkSession, args: Arguments) -> None:
    """List parse errors in log files by file and line number."""
    _write_or_show(locate_parse_errors(spark, args.logs), args)


def _show_health(spark: SparkSession, args: Arguments) -> None:
    """Print each table's row count and the summary metrics."""
    _print_json(check_health(Warehouse(spark, args.warehouse)))


def _publish_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the dashboard's reports for each date preset."""
    manifest = publish_dashboard(
        spark, args.warehouse, args.target, args.start_date, args.end_date
    )
    _write_or_show(manifest, args)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the fact tables as JSONL log batches and the employee directory as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    facts = warehouse.read_facts(args.start_date, args.end_date)
    exports.write_log_batches(
        facts,
        f"{args.target}/logs",
        namespace=args.namespace,
        compression=args.compression,
    )
    exports.write_employees_csv(warehouse.read("employees"), f"{args.target}/roster")


def _get_query_options(args: Arguments) -> dict[str, object]:
    return {
        name: vars(args)[name]
        for name in _QUERY_OPTIONS
        if vars(args)[name] is not None
    }


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query. Use the list command to see the available queries."""
    _write_or_show(
        get_named_queries()[args.name](
            spark, args.warehouse, **_get_query_options(args)
        ),
        args,
    )


def _run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL against the tables, binding a JSON value to each ? placeholder."""
    _write_or_show(
        Warehouse(spark, args.warehouse).sql(args.statement, args.parameters), args
    )


def _list_queries() -> None:
    for name, query in sorted(get_named_queries().items()):
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    feed, logs, roster, dates, streaming, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    feed.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="prefix of the event bodies"
    )
    logs.add_argument("--logs", required=True, help="JSONL file, folder or glob")
    roster.add_argument("--roster", required=True, help="CSV file, folder or glob")
    dates.add_argument(
        "--start-date", type=datetime.date.fromisoformat, help="first UTC date"
    )
    dates.add_argument(
        "--end-date", type=datetime.date.fromisoformat, help="last UTC date"
    )
    streaming.add_argument(
        "--every", help="like '1 minute'; without it, stop when caught up"
    )
    output.add_argument("--show", type=int, default=50, help="number of rows to print")
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="tallyard")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.add_argument("warehouse", help="folder of the warehouse's tables")
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("load", _load, logs, roster, feed)
    load.add_argument(
        "--reset", action="store_true", help="drop and recreate all tables first"
    )
    load.add_argument(
        "--on-invalid", choices=("quarantine", "keep", "fail"), default="quarantine"
    )
    update = add_command("update", _update, logs, feed)
    update.add_argument(
        "--files-per-delivery", type=_parse_positive_int, help="files to load as one"
    )
    update.add_argument(
        "--bytes-per-delivery", type=_parse_positive_int, help="their size on disk"
    )
    update.add_argument(
        "--max-deliveries",
        type=_parse_positive_int,
        help="leave the rest to the next run",
    )
    add_command("deliveries", _deliveries, output)
    add_command("employees", _employees, roster).add_argument(
        "--merge", action="store_true"
    )
    add_command("stream", _stream, logs, feed, streaming).add_argument(
        "--files-per-batch", type=int
    )
    consume = add_command("consume", _consume, feed, streaming)
    consume.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    consume.add_argument("--topic", required=True)
    consume.add_argument(
        "--option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a setting of the connector, like maxOffsetsPerTrigger=100000; may be repeated",
    )
    add_command("follow", _stream_summaries, streaming).add_argument(
        "target", help="folder of the report tables"
    )
    add_command("session", _lookup_sessions, output).add_argument(
        "ids", nargs="+", metavar="id"
    )
    add_command("history", _show_history, output).add_argument(
        "table", choices=ALL_TABLES, metavar="table"
    )
    add_command("compact", _compact)
    add_command("create", _create_tables)
    add_command("drop", _drop_tables)
    locate = subparsers.add_parser(
        "locate", help=_locate_parse_errors.__doc__, parents=[logs, output]
    )
    locate.set_defaults(run=_locate_parse_errors)
    add_command("copy", _copy_tables).add_argument(
        "--source", required=True, help="folder to copy from"
    )
    add_command("health", _show_health)
    add_command("dashboard", _publish_dashboard, dates, output).add_argument("target")
    export = add_command("export", _export, dates, feed)
    export.add_argument("target")
    export.add_argument(
        "--compression",
        choices=("gzip", "none"),
        default=exports.LOG_COMPRESSION,
        help="of the log files",
    )
    query = add_command("query", _run_query, dates, output)
    query.add_argument("name", choices=sorted(get_named_queries()), metavar="name")
    query.add_argument("--top-n", type=int, help="length of a top list")
    sql = add_command("sql", _run_sql, output)
    sql.add_argument("statement")
    sql.add_argument("parameters", nargs="*", type=json.loads)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the process's exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    if args.command == "query":
        query_params = inspect.signature(get_named_queries()[args.name]).parameters
        if unsupported_options := sorted(
            _get_query_options(args).keys() - query_params.keys()
        ):
            parser.error(f"{args.name} does not take {', '.join(unsupported_options)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except InvalidDeliveryError as exc:
        print(f"Nothing was loaded: {exc}", file=sys.stderr)
        return 1
    except _USER_ERRORS as exc:
        print(f"tallyard: error: {exc}", file=sys.stderr)
        return 2
    return 0
