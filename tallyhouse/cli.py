"""Load, build, stream and report on an online shop's warehouse."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import REPORTS
from tallyhouse.functions.times import CALENDAR_SETTING, timestamp_ntz_literal, utc_now
from tallyhouse.jobs.batch_load import run_batch_load
from tallyhouse.jobs.dimension_merge import merge_customers, merge_products
from tallyhouse.jobs.incremental import apply_orders, reprice_orders
from tallyhouse.jobs.order_keys import assign_order_keys
from tallyhouse.jobs.propagate import propagate_delivery
from tallyhouse.jobs.publish import publish_reports, publish_views
from tallyhouse.jobs.repairs import REPAIRS_SCHEMA, quarantine_outcomes, replay_repairs
from tallyhouse.jobs.scheduled_load import load_history, run_scheduled_load
from tallyhouse.jobs.transform import (
    SELECTIONS,
    build_analytics,
    build_extract,
    publish_analytics,
    run_end_to_end,
    run_transform,
)
from tallyhouse.plans.staging import stage_orders
from tallyhouse.schemas import CUSTOMERS, EVENTS, FEEDS, LOADED_AT_COL, ORDERS
from tallyhouse.session import build_session, session_settings
from tallyhouse.sources.landing import Landing, open_landing
from tallyhouse.sources.parquet import read_parquet
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.customers import start_customer_history
from tallyhouse.streaming.ingest import start_event_ingest, start_order_ingest
from tallyhouse.streaming.orders import start_order_stream
from tallyhouse.streaming.purchases import start_purchase_matching
from tallyhouse.streaming.traffic import start_traffic_windows
from tallyhouse.streaming.visits import start_visits

_MAX_DISPLAY_ROWS = 50

_MERGE_JOBS = {"customers": merge_customers, "products": merge_products}

# Streaming jobs that read from RAW, each with its source feeds.
_LIVE_STREAMS = {
    "orders": (start_order_stream, [ORDERS]),
    "customers": (start_customer_history, [CUSTOMERS]),
    "traffic": (start_traffic_windows, [EVENTS]),
    "visits": (start_visits, [EVENTS]),
    "purchases": (start_purchase_matching, [EVENTS, ORDERS]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    calendar_conf = (
        {CALENDAR_SETTING: "/".join(map(str, args.calendar))} if args.calendar else {}
    )
    with session_settings(spark, calendar_conf):
        return args.run(spark, args) or 0


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append the landed feeds to RAW."""
    feeds = [feed for feed in FEEDS if not args.feeds or feed.name in args.feeds]
    landing = _open_landing(spark, args)
    warehouse = _open_warehouse(spark, args)
    _show(run_batch_load(landing, warehouse, args.load_id, feeds, args.new_files))


def _schedule(spark: SparkSession, args: Namespace) -> None:
    """Load unprocessed files and record the run in the load history."""
    warehouse = _open_warehouse(spark, args)
    run_no = run_scheduled_load(_open_landing(spark, args), warehouse)
    _show(load_history(warehouse).read().where(F.col("run_no") == run_no))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay quarantined order lines whose repairs pass validation."""
    warehouse = _open_warehouse(spark, args)
    replay_repairs(warehouse, read_parquet(spark, REPAIRS_SCHEMA, args.repairs))
    _show(quarantine_outcomes(warehouse).groupBy("outcome").count())


def _transform(spark: SparkSession, args: Namespace) -> int:
    """Rebuild staging, the star schema and the mart from RAW, then test and publish them."""
    warehouse = _open_warehouse(spark, args)
    run_transform(warehouse, args.select)
    exit_code = (
        _show_failed_tests(warehouse, args) if args.select in ("tests", "all") else 0
    )
    if args.select in ("marts", "all") and not exit_code:
        publish_analytics(warehouse)
    return exit_code


def _run(spark: SparkSession, args: Namespace) -> int:
    """Load the landed feeds, then rebuild, test and publish the warehouse."""
    warehouse = _open_warehouse(spark, args)
    _show(
        run_end_to_end(
            _open_landing(spark, args), warehouse, args.load_id, args.new_files
        )
    )
    if not (exit_code := _show_failed_tests(warehouse, args)):
        publish_analytics(warehouse)
    return exit_code


def _star(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and publish the star schema and the mart, with order keys that are stable across rebuilds."""
    warehouse = _open_warehouse(spark, args)
    build_analytics(warehouse, with_order_keys=True)
    publish_analytics(warehouse)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and publish the denormalised sales table for dashboards."""
    build_extract(_open_warehouse(spark, args))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed customers or products into their dimension table."""
    merge_job = _MERGE_JOBS[args.dimension]
    changes = merge_job(
        _open_landing(spark, args), _open_warehouse(spark, args), args.at or utc_now()
    )
    _show(changes.groupBy("merge_action").count())


def _propagate(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed customers and products, propagate the changes to the fact table and mart, and publish."""
    warehouse = _open_warehouse(spark, args)
    propagate_delivery(_open_landing(spark, args), warehouse, args.at or utc_now())
    publish_analytics(warehouse)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply RAW order rows to the live fact table and mart."""
    warehouse = _open_warehouse(spark, args)
    raw_orders = warehouse.read_raw(ORDERS)
    if args.since:
        raw_orders = raw_orders.where(
            F.isnull(LOADED_AT_COL)
            | (F.col(LOADED_AT_COL) >= timestamp_ntz_literal(args.since))
        )
    _show(apply_orders(warehouse, raw_orders).actions.groupBy("merge_action").count())


def _reprice(spark: SparkSession, args: Namespace) -> None:
    """Apply the current prices, customers and calendar to existing orders in the live fact table and mart."""
    reprice_orders(_open_warehouse(spark, args))


def _number(spark: SparkSession, args: Namespace) -> None:
    """Assign the next available surrogate keys to staged orders that have none."""
    warehouse = _open_warehouse(spark, args)
    assign_order_keys(warehouse, stage_orders(warehouse.read_raw(ORDERS)), args.load_no)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream newly landed order or event files into RAW."""
    landing = _open_landing(spark, args)
    warehouse = _open_warehouse(spark, args)
    if args.feed == ORDERS.name:
        start_order_ingest(
            landing, warehouse, args.every, args.backlog
        ).awaitTermination()
    else:
        start_event_ingest(landing, warehouse, args.every).awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Update a live table by streaming the rows appended to RAW."""
    warehouse, (start_stream, feeds) = (
        _open_warehouse(spark, args),
        _LIVE_STREAMS[args.table],
    )
    start_stream(
        *map(warehouse.stream_raw, feeds), warehouse, args.every
    ).awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit or model on a data folder."""
    _write_or_show(REPORTS[args.name](spark, args.data), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Run several reports on a data folder and store them as warehouse tables."""
    publish_reports(_open_warehouse(spark, args), args.data, args.names)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables and views."""
    publish_views(_open_warehouse(spark, args))
    _write_or_show(spark.sql(args.query), args)


def _retired(spark: SparkSession, args: Namespace) -> None:
    """List the files and folders that are no longer needed by any table."""
    for path in _open_warehouse(spark, args).retired_paths():
        print(path)


def _parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(8))
    common, warehouse, landing, loading, testing, polling, reading, writing = (
        parent_parsers
    )
    common.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="the days to report on",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse.add_argument(
        "--earlier-raw", help="data folder of existing RAW tables to build on"
    )
    warehouse.add_argument(
        "--publish-to",
        help="folder of the tables for other tools; default: <warehouse>/published",
    )
    landing.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder or a landing_* table for each feed",
    )
    landing.add_argument(
        "--event-arrays", action="store_true", help="event files hold JSON arrays"
    )
    loading.add_argument(
        "--load-id", help="name of the load; repeat it to resume the load after a stop"
    )
    loading.add_argument(
        "--new-files",
        action="store_true",
        help="skip the files that an earlier load has read",
    )
    testing.add_argument(
        "--strict",
        action="store_true",
        help="if a test fails, publish nothing and exit with 1",
    )
    polling.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    reading.add_argument(
        "--data", required=True, help="folder of RAW tables, such as <warehouse>/raw"
    )
    writing.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: print the first rows",
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[*parents, common],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command("load", _load, landing, warehouse, loading)
    load_parser.add_argument(
        "--feeds",
        nargs="+",
        choices=[feed.name for feed in FEEDS],
        help="default: all four",
    )
    add_command("schedule", _schedule, landing, warehouse)
    add_command("replay", _replay, warehouse).add_argument(
        "repairs", help=f"Parquet data: {REPAIRS_SCHEMA}"
    )
    add_command("transform", _transform, warehouse, testing).add_argument(
        "--select", choices=SELECTIONS, default="all"
    )
    add_command("run", _run, landing, warehouse, loading, testing)
    add_command("star", _star, warehouse)
    add_command("extract", _extract, warehouse)
    merge_parser = add_command("merge", _merge, landing, warehouse)
    merge_parser.add_argument("dimension", choices=_MERGE_JOBS)
    for command_parser in (
        merge_parser,
        add_command("propagate", _propagate, landing, warehouse),
    ):
        command_parser.add_argument(
            "--at",
            type=_parse_utc_time,
            help="when the changes take effect; default: now",
        )
    refresh_parser = add_command("refresh", _refresh, warehouse)
    refresh_parser.add_argument(
        "--since",
        type=_parse_utc_time,
        help="skip the rows that were loaded before this time",
    )
    add_command("reprice", _reprice, warehouse)
    add_command("number", _number, warehouse).add_argument(
        "load_no", type=int, help="recorded with the new keys"
    )
    ingest_parser = add_command("ingest", _ingest, landing, warehouse, polling)
    ingest_parser.add_argument("feed", choices=[ORDERS.name, EVENTS.name])
    ingest_parser.add_argument(
        "--backlog",
        action="store_true",
        help="stamp orders with the time at which their file landed",
    )
    add_command("follow", _follow, warehouse, polling).add_argument(
        "table", choices=_LIVE_STREAMS
    )
    report_name_kwargs = {
        "choices": REPORTS,
        "metavar": "NAME",
        "help": ", ".join(REPORTS),
    }
    add_command("report", _report, reading, writing).add_argument(
        "name", **report_name_kwargs
    )
    add_command("publish", _publish, reading, warehouse).add_argument(
        "names", nargs="+", **report_name_kwargs
    )
    add_command("sql", _sql, warehouse, writing).add_argument("query")
    add_command("retired", _retired, warehouse)
    return parser


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.earlier_raw, args.publish_to)


def _open_landing(spark: SparkSession, args: Namespace) -> Landing:
    return open_landing(
        spark, args.landing, (CUSTOMERS, EVENTS) if args.event_arrays else (CUSTOMERS,)
    )


def _show_failed_tests(warehouse: Warehouse, args: Namespace) -> int:
    failed_tests = warehouse.table("dq_report").read().where(~F.col("passed"))
    _show(failed_tests)
    return int(args.strict and not failed_tests.isEmpty())


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
