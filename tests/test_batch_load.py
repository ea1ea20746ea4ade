"""Tests for the batch load. All input files, including the malformed ones, are synthetic."""

import gzip
import json
from datetime import datetime
from itertools import chain

import pytest

from tallyhouse.functions.times import utc_now
from tallyhouse.jobs.batch_load import (
    LoadStats,
    batch_ingest_job,
    batch_ingest_restart,
    ingest_customers_json,
    ingest_events_json,
    ingest_orders_csv,
    ingest_products_csv,
    deduplicate_valid_records,
    run_batch_load,
)
from tallyhouse.jobs.transform import landing_to_kpis
from tallyhouse.quality.deliveries import landing_field_faults
from tallyhouse.schemas import CUSTOMERS, EVENTS, FEEDS, ORDERS, PRODUCTS
from tallyhouse.session import session_settings
from tallyhouse.sources.landing import LandingFiles, LandingTables, with_line_numbers
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import start_stream
from tests.comparing import (
    assert_matches_spec,
    assert_same_rows,
    collect_rows,
    get_spec_rows,
    drop_columns,
)
from tests.plain_loading import (
    expected_batch_records,
    read_records,
    read_records_by_file,
    read_untyped_records_by_file,
    filter_valid_records,
)
from tests.plans import get_executed_plan
from tests.running import parametrize_runs
from tests.shop import (
    build_landing_rows,
    order,
    order_line,
    read_table,
    write_landing_files,
    write_tables,
)

INGEST_JOBS = {
    ingest_orders_csv: ORDERS,
    ingest_products_csv: PRODUCTS,
    ingest_customers_json: CUSTOMERS,
    ingest_events_json: EVENTS,
}


def expected_file_audit_rows(data_dir: str) -> list[dict]:
    audit_rows = []
    for feed in FEEDS:
        records = read_records(data_dir, feed)
        loaded_count = len(expected_batch_records(data_dir, feed))
        valid_count = len(filter_valid_records(records, feed))
        existing_count = len(read_table(data_dir, feed.raw_table))
        stats = LoadStats(
            feed.raw_table,
            len(records),
            len(records) - valid_count,
            valid_count - loaded_count,
            loaded_count,
            existing_count + loaded_count,
        )
        audit_rows.append(stats._asdict())
    return audit_rows


@parametrize_runs(*INGEST_JOBS)
def test_ingest_loads_latest_valid_record_per_key(run):
    assert_same_rows(
        drop_columns(run.rows, "_loaded_at"),
        expected_batch_records(run.data_dir, INGEST_JOBS[run.query]),
    )
    (loaded_at,) = {row["_loaded_at"] for row in run.rows}
    assert run.started <= loaded_at <= run.finished


@parametrize_runs(batch_ingest_job, on=["sample", "awkward", "empty"])
def test_load_stats_reconcile_with_source_records(run):
    assert_same_rows(run.rows, expected_file_audit_rows(run.data_dir))


@parametrize_runs(landing_field_faults)
def test_field_faults_distinguish_missing_from_unparseable_values(run):
    expected = []
    for feed in FEEDS:
        untyped_records = list(
            chain(*read_untyped_records_by_file(run.data_dir, feed).values())
        )
        records, malformed_count = chain(
            *read_records_by_file(run.data_dir, feed).values()
        ), untyped_records.count(None)
        records = (
            list(records)
            if feed == CUSTOMERS
            else [
                r for r, untyped in zip(records, untyped_records) if untyped is not None
            ]
        )
        untyped_records = [
            untyped for untyped in untyped_records if untyped is not None
        ]
        if parse_unit := {CUSTOMERS: "(file)", EVENTS: "(line)"}.get(feed):
            expected.append(
                (
                    feed.name,
                    parse_unit,
                    len(untyped_records),
                    0,
                    malformed_count,
                    malformed_count > 0,
                )
            )
        for name in feed.field_names:
            values = [
                record[name]
                for untyped, record in zip(untyped_records, records)
                if untyped.get(name) is not None
            ]
            expected.append(
                (
                    feed.name,
                    name,
                    len(untyped_records),
                    len(untyped_records) - len(values),
                    values.count(None),
                    None in values,
                )
            )
    actual = [
        (*counts, bool(last_file)) for *counts, last_file in map(dict.values, run.rows)
    ]
    assert sorted(actual) == sorted(expected)


def test_incremental_load_ingests_late_file_once_without_scanning_old_files_or_raw(
    spark, tmp_path
):
    (tmp_path / "products").mkdir()
    landing = LandingFiles(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path / "house"))

    def run_incremental_load() -> tuple[int, int]:
        stats = run_batch_load(
            landing, warehouse, feeds=[PRODUCTS], new_files_only=True
        ).first()
        return stats.records_read, stats.rows_after

    (tmp_path / "products" / "2.csv.gz").write_bytes(gzip.compress(b"header\nP1\nP2\n"))
    run_batch_load(landing, warehouse, feeds=[PRODUCTS])
    for loaded_file in (
        tmp_path / "products" / "2.csv.gz",
        *tmp_path.rglob("part-*.parquet"),
    ):
        loaded_file.write_text("reading this would fail")
    (tmp_path / "products" / "1.csv").write_text("header\nP1\n")
    assert (run_incremental_load(), run_incremental_load()) == ((1, 3), (0, 3))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_file_load_uses_one_scan_and_one_shuffle(spark, awkward_dir, tmp_path, feed):
    records, _ = deduplicate_valid_records(
        LandingFiles(spark, write_landing_files(awkward_dir, tmp_path)).read(feed), feed
    )
    assert (
        get_executed_plan(records).count("FileScan"),
        get_executed_plan(records).count("Exchange"),
    ) == (1, 1)


def test_split_files_match_landing_tables_except_tab_only_lines_are_skipped(
    spark, awkward_dir, tmp_path
):
    archive = {
        f"landing_{feed.name}": read_table(awkward_dir, f"landing_{feed.name}")
        for feed in FEEDS
    }
    for name in ("landing_orders", "landing_products"):
        archive[name] = [line for line in archive[name] if line["line_text"] != "\t"]
    archive_dir = write_tables(tmp_path / "archive", **archive)
    warehouse = Warehouse.temporary(spark)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        stats_df = run_batch_load(
            LandingFiles(spark, write_landing_files(awkward_dir, tmp_path)), warehouse
        )
    assert_same_rows(stats_df, expected_file_audit_rows(archive_dir))
    for feed in FEEDS:
        assert_same_rows(
            warehouse.read_raw(feed).drop("_loaded_at"),
            expected_batch_records(archive_dir, feed),
        )


def test_line_numbers_are_preserved_across_file_splits(spark, awkward_dir, tmp_path):
    landing = LandingFiles(spark, write_landing_files(awkward_dir, tmp_path))
    lines = []

    def collect_batch(batch_df, _) -> None:
        lines.extend(collect_rows(with_line_numbers(batch_df)))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        start_stream(
            landing.stream(ORDERS), Warehouse.temporary(spark), "lines", collect_batch
        ).awaitTermination()
    assert_same_rows(
        drop_columns(lines, "landed_at"),
        drop_columns(read_table(awkward_dir, "landing_orders"), "landed_at"),
    )
    assert abs(lines[0]["landed_at"] - utc_now()).total_seconds() < 600


def test_loads_events_from_gzipped_multiline_json_array(spark, tmp_path):
    (tmp_path / "events").mkdir()
    text = json.dumps(
        [{"event_id": "E1", "product_id": None}, {"device": "tv", "event_id": "E2"}],
        indent=2,
    )
    (tmp_path / "events" / "all.json.gz").write_bytes(gzip.compress(text.encode()))
    warehouse = Warehouse.temporary(spark)
    run_batch_load(
        LandingFiles(spark, str(tmp_path), json_arrays=(EVENTS,)),
        warehouse,
        feeds=[EVENTS],
    )
    loaded_rows = (
        warehouse.read_raw(EVENTS).select("event_id", "product_id", "device").collect()
    )
    assert sorted(loaded_rows) == [("E1", "UNKNOWN", None), ("E2", "UNKNOWN", "tv")]


def test_load_tolerates_csv_line_with_many_extra_fields(spark, tmp_path):
    line = 'P1,"Tent, ""large""",Camping,,9.5,Budget,true,V1' + ",x" * 30_000
    quoted_commas = f'P2,"{"," * 30_000}",Camping'
    data_dir = write_tables(
        tmp_path,
        landing_products=build_landing_rows("p.csv", ["header", line, quoted_commas]),
    )
    assert_same_rows(
        ingest_products_csv(spark, data_dir).drop("_loaded_at"),
        expected_batch_records(data_dir, PRODUCTS),
    )


def test_load_supersedes_rows_with_future_but_not_null_timestamps(spark, tmp_path):
    existing_orders = [
        order("future", _loaded_at=datetime(2999, 1, 1)),
        order("unstamped", _loaded_at=None),
    ]
    lines = ["header", *map(order_line, existing_orders)]
    data_dir = write_tables(
        tmp_path,
        raw_orders=existing_orders,
        landing_orders=build_landing_rows("o.csv", lines),
    )
    staged_df = batch_ingest_restart(spark, data_dir).select("order_id", "from_landing")
    assert dict(staged_df.collect()) == {"future": True, "unstamped": False}


def test_feed_failure_fails_load_and_restart_loads_only_remaining_feeds(
    spark, awkward_dir
):
    class FailingLandingTables(LandingTables):
        def read(self, feed, names=None):
            df = super().read(feed, names)
            return (
                df.where("raise_error('disk lost') is null")
                if feed in (CUSTOMERS, EVENTS)
                else df
            )

    warehouse = Warehouse.temporary(spark, awkward_dir)
    with pytest.raises(Exception, match="disk lost"):
        run_batch_load(FailingLandingTables(spark, awkward_dir), warehouse, "night")
    assert [bool(warehouse.raw(feed).receipt("night")) for feed in FEEDS] == [
        True,
        True,
        False,
        False,
    ]

    expected_stats = expected_file_audit_rows(awkward_dir)
    assert_same_rows(
        run_batch_load(LandingTables(spark, awkward_dir), warehouse, "night"),
        expected_stats,
    )
    assert [warehouse.read_raw(feed).count() for feed in FEEDS] == [
        stats["rows_after"] for stats in expected_stats
    ]


@pytest.fixture
def loaded_dir(run, tmp_path) -> str:
    """Write the RAW tables expected after one uninterrupted load and return their directory."""
    tables = {
        feed.raw_table: read_table(run.data_dir, feed.raw_table)
        + [
            {**record, "_loaded_at": datetime.max}
            for record in expected_batch_records(run.data_dir, feed)
        ]
        for feed in FEEDS
    }
    return write_tables(tmp_path, **tables)


@parametrize_runs(batch_ingest_restart)
def test_staging_after_restart_matches_uninterrupted_load(run, loaded_dir):
    expected = get_spec_rows(loaded_dir, "stg_orders")
    for row in expected:
        row["from_landing"] = row.pop("_loaded_at") == datetime.max
    assert_same_rows(run.rows, expected)


@parametrize_runs(landing_to_kpis)
def test_landing_to_kpis_matches_mart_spec(run, loaded_dir):
    assert_matches_spec(run.table, loaded_dir, "mart_revenue_kpis")
