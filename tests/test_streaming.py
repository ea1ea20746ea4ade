"""Streams converge to the batch result regardless of arrival order, micro-batch boundaries and restarts."""

import time
from collections.abc import Callable
from typing import NamedTuple

import pytest

from tallyhouse.jobs.batch_load import run_batch_load
from tallyhouse.jobs.incremental import live_fact, live_mart
from tallyhouse.jobs.transform import publish_staging
from tallyhouse.plans.facts import MONTH_KEY_COL
from tallyhouse.plans.staging import clean_events, read_events
from tallyhouse.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS, Feed
from tallyhouse.sources.landing import LandingFiles, LandingTables
from tallyhouse.sources.parquet import stream_raw
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.customers import (
    LIVE_CUSTOMER_SCD2_SPEC,
    start_customer_history,
    stream_scd2_customers,
)
from tallyhouse.streaming.ingest import (
    read_deduplicated_events,
    quarantine_orders,
    rejected_orders_table,
    start_event_ingest,
    start_order_ingest,
    stream_ingest_events,
    stream_ingest_orders,
    stream_orders_to_staging,
)
from tallyhouse.streaming.orders import (
    start_order_stream,
    stream_fact_orders,
    stream_revenue_kpis,
)
from tallyhouse.streaming.purchases import (
    purchase_matches,
    start_purchase_matching,
    stream_purchase_order_match,
)
from tallyhouse.streaming.traffic import (
    start_traffic_windows,
    stream_traffic_windows,
    traffic_table,
)
from tallyhouse.streaming.visits import start_visits, stream_web_visits, visits_table
from tests.comparing import (
    assert_matches_spec,
    assert_distinct_keys,
    assert_same_rows,
    collect_rows,
    drop_columns,
)
from tests.plain_loading import expected_batch_records, expected_streamed_orders
from tests.plans import get_job_group_metrics
from tests.running import parametrize_runs
from tests.shop import (
    NOON,
    add_file,
    customer,
    event,
    build_landing_rows,
    after_noon,
    order,
    order_line,
    read_table,
    write_landing_files,
    write_tables,
)
from tests.stopping import stop_at_write


class StreamCase(NamedTuple):
    """A stream's start function and a reader for each of its output tables, keyed by SQL spec name."""

    start: Callable
    feeds: list[Feed]
    tables: dict[str, Callable]
    writes_per_batch: int = 2


STREAMS = [
    StreamCase(
        start_order_stream,
        [ORDERS],
        {
            "stream_fact_orders": lambda w: live_fact(w).read(),
            "mart_revenue_kpis": lambda w: live_mart(w).read(),
        },
    ),
    StreamCase(
        start_customer_history,
        [CUSTOMERS],
        {"scd2_customers": lambda w: w.dimension(LIVE_CUSTOMER_SCD2_SPEC).read()},
    ),
    StreamCase(
        start_traffic_windows,
        [EVENTS],
        {"stream_traffic_windows": lambda w: traffic_table(w).read()},
        1,
    ),
    StreamCase(
        start_visits,
        [EVENTS],
        {"stream_web_visits": lambda w: visits_table(w).read()},
        1,
    ),
    StreamCase(
        start_purchase_matching,
        [EVENTS, ORDERS],
        {"stream_purchase_order_match": purchase_matches},
        3,
    ),
]
SPECS = {
    stream_fact_orders: "stream_fact_orders",
    stream_revenue_kpis: "mart_revenue_kpis",
    stream_scd2_customers: "scd2_customers",
    stream_traffic_windows: "stream_traffic_windows",
    stream_web_visits: "stream_web_visits",
    stream_purchase_order_match: "stream_purchase_order_match",
}


@parametrize_runs(*SPECS, on=["sample", "empty"])
def test_stream_matches_sql_spec(run):
    spec_columns = [name for name in run.table.column_names if name != "customer_key"]
    assert_matches_spec(run.table.select(spec_columns), run.data_dir, SPECS[run.query])


@pytest.mark.parametrize("live", STREAMS, ids=lambda live: live.start.__name__)
def test_live_table_matches_spec_after_each_batch_with_out_of_order_data_and_restarts(
    spark, awkward_dir, as_if_huge, tmp_path, live
):
    data_dir = write_tables(tmp_path)
    warehouse = Warehouse.temporary(spark, str(tmp_path))
    num_batches = 4
    for feed in {PRODUCTS, CUSTOMERS} - set(live.feeds):
        add_file(data_dir, feed.raw_table, read_table(awkward_dir, feed.raw_table))

    def run_stream() -> None:
        live.start(
            *(stream_raw(spark, data_dir, feed) for feed in live.feeds), warehouse
        ).awaitTermination()

    for batch_index in range(num_batches):
        for feed in live.feeds:
            add_file(
                data_dir,
                feed.raw_table,
                read_table(awkward_dir, feed.raw_table)[batch_index::num_batches],
            )
        if 0 < batch_index <= live.writes_per_batch:
            with stop_at_write(warehouse, batch_index):
                run_stream()
        run_stream()
        for spec, read_output in live.tables.items():
            assert_matches_spec(
                read_output(warehouse).drop("customer_key", MONTH_KEY_COL, "week"),
                data_dir,
                spec,
            )


@pytest.mark.parametrize(
    "live", [STREAMS[0], *STREAMS[2:]], ids=lambda live: live.start.__name__
)
def test_small_batch_cost_is_independent_of_history_size(spark, tmp_path, live):
    def measure_batch_cost(hours: range) -> int:
        timestamps = {f"id{hour}": after_noon(hours=hour) for hour in hours}
        add_file(
            data_dir,
            "raw_orders",
            [order(key, order_date=ts) for key, ts in timestamps.items()],
        )
        add_file(
            data_dir,
            "raw_web_events",
            [
                event(key, event_type="purchase", event_ts=ts)
                for key, ts in timestamps.items()
            ],
        )
        query = live.start(
            *(stream_raw(spark, data_dir, feed) for feed in live.feeds), warehouse
        )
        query.awaitTermination()
        return get_job_group_metrics(spark, query.runId).total()

    costs = []
    for days in (20, 200):
        data_dir, warehouse = str(tmp_path / str(days)), Warehouse.temporary(spark)
        measure_batch_cost(range(-24 * days, 0))
        costs.append(measure_batch_cost(range(-2, 3)))
    assert 0 < costs[1] < 1.1 * costs[0]


def test_late_row_splits_scd2_version_and_preserves_surrogate_key(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)

    def ingest_customers(*rows: dict) -> list:
        add_file(tmp_path, "raw_customers", rows)
        start_customer_history(
            stream_raw(spark, str(tmp_path), CUSTOMERS), warehouse
        ).awaitTermination()
        dimension_df = warehouse.dimension(LIVE_CUSTOMER_SCD2_SPEC).read()
        assert_distinct_keys(dimension_df, "customer_key")
        return dimension_df.orderBy("_valid_from").collect()

    (initial_version,) = ingest_customers(
        customer(), customer(_loaded_at=after_noon(days=2))
    )
    versions = ingest_customers(customer(segment="VIP", _loaded_at=after_noon(days=1)))
    assert [(row.segment, row["_is_current"]) for row in versions] == [
        ("New", False),
        ("Vip", False),
        ("New", True),
    ]
    assert versions[0].customer_key == initial_version.customer_key


def test_late_event_merges_two_visits_within_one_run(spark, tmp_path):
    add_file(
        tmp_path,
        "raw_web_events",
        [event("a"), event("c", event_ts=after_noon(minutes=60))],
    )
    add_file(
        tmp_path,
        "raw_web_events",
        [event("a"), event("b", event_ts=after_noon(minutes=30))],
    )
    warehouse = Warehouse.temporary(spark)
    start_visits(
        stream_raw(spark, str(tmp_path), EVENTS, files_per_batch=1), warehouse
    ).awaitTermination()
    assert visits_table(warehouse).read().drop("week").collect() == [
        ("C1", NOON, after_noon(minutes=60), 3)
    ]


def test_event_extends_visit_started_weeks_earlier(spark, tmp_path):
    add_file(
        tmp_path,
        "raw_web_events",
        [event(f"E{n}", event_ts=after_noon(minutes=-30 * n)) for n in range(1, 2000)],
    )
    add_file(tmp_path, "raw_web_events", [event("last")])
    warehouse = Warehouse.temporary(spark)
    start_visits(
        stream_raw(spark, str(tmp_path), EVENTS, files_per_batch=1), warehouse
    ).awaitTermination()
    assert visits_table(warehouse).read().drop("week").collect() == [
        ("C1", after_noon(minutes=-30 * 1999), NOON, 2000)
    ]


@parametrize_runs(stream_ingest_orders)
def test_well_formed_order_lines_are_loaded(run):
    accepted, _ = expected_streamed_orders(run.data_dir)
    assert all(run.started <= row["_loaded_at"] <= run.finished for row in run.rows)
    assert_same_rows(
        drop_columns(run.rows, "_loaded_at"), drop_columns(accepted, "_loaded_at")
    )


@parametrize_runs(quarantine_orders)
def test_malformed_order_lines_are_quarantined(run):
    _, rejected = expected_streamed_orders(run.data_dir)
    assert_same_rows(run.rows, rejected)


@parametrize_runs(stream_ingest_events)
def test_streamed_events_match_batch_load(run):
    assert_same_rows(run.rows, expected_batch_records(run.data_dir, EVENTS))


@parametrize_runs(stream_orders_to_staging)
def test_staging_shows_streamed_orders_without_a_rebuild(run, tmp_path):
    orders = (
        read_table(run.data_dir, "raw_orders")
        + expected_streamed_orders(run.data_dir)[0]
    )
    assert_matches_spec(
        run.table, write_tables(tmp_path, raw_orders=orders), "stg_orders"
    )


def test_order_files_are_loaded_exactly_once_across_failures_and_reruns(
    spark, awkward_dir, tmp_path
):
    landing = LandingFiles(
        spark, write_landing_files(awkward_dir, tmp_path), files_per_batch=2
    )
    warehouse = Warehouse.temporary(spark)
    for write_no in (2, 2):
        with stop_at_write(warehouse, write_no):
            start_order_ingest(landing, warehouse).awaitTermination()
    accepted, rejected = expected_streamed_orders(awkward_dir)
    for _ in range(2):
        start_order_ingest(landing, warehouse).awaitTermination()
        assert_same_rows(
            warehouse.read_raw(ORDERS).drop("_loaded_at"),
            drop_columns(accepted, "_loaded_at"),
        )
        assert_same_rows(rejected_orders_table(warehouse).read(), rejected)


def test_event_deduplication_keeps_latest_record_regardless_of_ingest_order(
    spark, awkward_dir, tmp_path
):
    lines = read_table(awkward_dir, "landing_events")
    warehouse = Warehouse.temporary(spark)
    for name in sorted({line["file_name"] for line in lines}, reverse=True):
        add_file(
            tmp_path,
            "landing_events",
            [line for line in lines if line["file_name"] == name],
        )
        start_event_ingest(
            LandingTables(spark, str(tmp_path)), warehouse
        ).awaitTermination()
    assert_same_rows(
        read_deduplicated_events(warehouse), expected_batch_records(awkward_dir, EVENTS)
    )
    publish_staging(warehouse)
    for staged_df in (
        spark.table("stg_web_events"),
        read_events(spark, f"{warehouse.root.path}/raw"),
    ):
        assert_same_rows(
            staged_df.drop("_loaded_at"),
            collect_rows(clean_events(read_deduplicated_events(warehouse))),
        )


def test_streamed_correction_supersedes_batch_load_with_future_timestamp(
    spark, tmp_path
):
    def create_landing(status: str) -> LandingTables:
        lines = build_landing_rows(
            "1.csv", ["header", order_line(order(order_status=status))]
        )
        return LandingTables(
            spark, write_tables(tmp_path / status, landing_orders=lines)
        )

    seed_dir = write_tables(
        tmp_path / "earlier",
        raw_orders=[order("other", _loaded_at=after_noon(days=30_000))],
    )
    warehouse = Warehouse.temporary(spark, seed_dir)
    publish_staging(warehouse)
    run_batch_load(create_landing("completed"), warehouse, feeds=[ORDERS])
    start_order_ingest(create_landing("returned"), warehouse).awaitTermination()
    assert (
        spark.table("stg_orders").where("order_id = 'O1'").first().order_status
        == "RETURNED"
    )


def test_polling_stream_picks_up_new_file_while_running(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    warehouse = Warehouse.temporary(spark)
    publish_staging(warehouse)
    query = start_order_ingest(
        LandingFiles(spark, str(tmp_path)), warehouse, every="100 milliseconds"
    )
    try:
        assert spark.table("stg_orders").isEmpty()
        upload_path = tmp_path / "upload.csv"
        upload_path.write_text("header\r\n" + order_line(order()) + "\r\n")
        upload_path.rename(tmp_path / "orders" / "first.csv")
        deadline = time.monotonic() + 60
        while spark.table("stg_orders").isEmpty() and time.monotonic() < deadline:
            query.processAllAvailable()
        assert spark.table("stg_orders").select(
            "order_id", "payment_method"
        ).collect() == [("O1", "card")]
    finally:
        query.stop()
