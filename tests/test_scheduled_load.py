"""Tests for scheduled loads and repair replays. All input written here is synthetic, including malformed lines."""

from collections import Counter
from datetime import datetime

from tallyhouse.jobs.repairs import (
    REPAIRS_SCHEMA,
    quarantine_replay,
    quarantined_lines,
    replay_repairs,
)
from tallyhouse.jobs.scheduled_load import (
    load_history,
    run_scheduled_load,
    scheduled_ingest,
)
from tallyhouse.jobs.transform import publish_staging
from tallyhouse.plans.staging import STAGING_VIEWS
from tallyhouse.schemas import FEEDS, ORDERS
from tallyhouse.sources.landing import LandingFiles, LandingTables
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.ingest import start_order_ingest
from tests.comparing import assert_same_rows, get_spec_rows, drop_columns
from tests.plain_loading import (
    read_records_by_file,
    validate_order_line,
    expected_streamed_orders,
    filter_valid_records,
)
from tests.running import parametrize_runs
from tests.shop import (
    NOON,
    create_df,
    build_landing_rows,
    after_noon,
    order,
    order_line,
    read_table,
    write_tables,
)
from tests.stopping import stop_at_write


@parametrize_runs(scheduled_ingest, on=["sample", "awkward", "empty"])
def test_load_history_records_run_and_row_counts_per_file(run, tmp_path):
    expected = []
    views = {feed: view for view, feed in STAGING_VIEWS.items()}
    for feed in FEEDS:
        lines = sorted(
            read_table(run.data_dir, f"landing_{feed.name}"),
            key=lambda line: line["landed_at"],
        )
        landed_at = {line["file_name"]: line["landed_at"] for line in reversed(lines)}
        run_by_file = {
            name: 1 if t < datetime(2025, 2, 1) else 2 + (t < datetime(2025, 3, 1))
            for name, t in landed_at.items()
        }
        records, raw_rows = read_records_by_file(run.data_dir, feed), []
        for run_no in (1, 2, 3):
            names = sorted(name for name in landed_at if run_by_file[name] == run_no)
            latest_by_key = {
                record[feed.key]: (name, record)
                for name in names
                for record in filter_valid_records(records[name], feed)
            }
            raw_rows += [
                record | {"_loaded_at": after_noon(days=run_no)}
                for _, record in latest_by_key.values()
            ]
            raw_dir = write_tables(
                tmp_path / f"{feed.name}{run_no}", **{feed.raw_table: raw_rows}
            )
            staged_count = (
                len(get_spec_rows(raw_dir, views[feed])) if feed in views else None
            )
            loaded_counts = Counter(name for name, _ in latest_by_key.values())
            for name in names:
                read_count = len(records[name])
                valid_count = len(filter_valid_records(records[name], feed))
                counts = (
                    read_count,
                    read_count - valid_count,
                    valid_count - loaded_counts[name],
                    loaded_counts[name],
                )
                expected.append((feed.raw_table, name, run_no, *counts, staged_count))
    assert sorted(tuple(row.values()) for row in run.rows) == sorted(expected)


def test_scheduled_load_resumes_is_idempotent_and_picks_up_late_files(spark, tmp_path):
    for name in ("orders", "events"):
        (tmp_path / name).mkdir()
    landing = LandingFiles(spark, str(tmp_path))
    warehouse = Warehouse.temporary(spark)
    reader = spark.newSession()
    publish_staging(Warehouse(reader, warehouse.root.path))
    (tmp_path / "orders" / "2 +%.csv").write_text(
        f"header\n{order_line(order('second'))}\n"
    )
    (tmp_path / "events" / "empty.json").touch()
    for write_no in (5, 4):
        with stop_at_write(warehouse, write_no):
            run_scheduled_load(landing, warehouse)
    assert [run_scheduled_load(landing, warehouse) for _ in range(2)] == [1, 2]
    (tmp_path / "orders" / "1.csv").write_text(
        f"header\n{order_line(order('first'))}\n"
    )
    run_scheduled_load(landing, warehouse)
    history_df = (
        load_history(warehouse).read().select("file_name", "run_no", "rows_loaded")
    )
    assert sorted(history_df.collect()) == [
        ("1.csv", 3, 1),
        ("2 +%.csv", 1, 1),
        ("empty.json", 1, 0),
    ]
    assert reader.table("stg_orders").count() == warehouse.read_raw(ORDERS).count() == 2


@parametrize_runs(quarantine_replay, on=["sample", "empty"])
def test_replay_validates_latest_repair_per_quarantined_line(run):
    attempts = sorted(
        read_table(run.data_dir, "order_repairs"),
        key=lambda repair: repair["repaired_at"],
    )
    repairs = {
        (repair["file_name"], repair["line_no"]): repair["line_text"]
        for repair in attempts
    }
    expected = []
    for line in expected_streamed_orders(run.data_dir)[1]:
        row = line | dict.fromkeys(ORDERS.field_names) | {"outcome": "unrepaired"}
        if (text := repairs.get((line["file_name"], line["line_no"]))) is not None:
            record, reason = validate_order_line(text)
            row |= {"line_text": text, "reason": reason, "outcome": "rejected"}
            row |= {} if reason else record | {"outcome": "loaded"}
        expected.append(row)
    assert_same_rows(drop_columns(run.rows, "_loaded_at"), expected)
    for row in run.rows:
        assert (
            run.started <= row["_loaded_at"] <= run.finished
            if row["outcome"] == "loaded"
            else not row["_loaded_at"]
        )


def test_replay_loads_lines_exactly_once_across_failures_and_new_repairs(
    spark, tmp_path
):
    warehouse = Warehouse.temporary(spark)
    valid_line = order_line(order(revenue=0.0))
    data_dir = write_tables(
        tmp_path,
        landing_orders=build_landing_rows(
            "o", ["header", "bad", "bad", "bad", "bad", valid_line]
        ),
    )
    start_order_ingest(LandingTables(spark, data_dir), warehouse).awaitTermination()
    repairs = [("o", line_no, NOON, valid_line) for line_no in (1, 2, 3, 4, 6, 7)] + [
        ("o", 4, after_noon(days=1), " ")
    ]
    for write_no in (2, 3, 3):
        with stop_at_write(warehouse, write_no):
            replay_repairs(warehouse, create_df(spark, repairs, REPAIRS_SCHEMA))
    replay_repairs(warehouse, create_df(spark, repairs, REPAIRS_SCHEMA))
    unresolved = [
        ("o", 4, "rejected", "field_count", " "),
        ("o", 5, "unrepaired", "field_count", "bad"),
    ]
    assert sorted(warehouse.table("unresolved_orders").read().collect()) == unresolved

    replay_repairs(
        warehouse,
        create_df(
            spark,
            [("o", n, after_noon(days=2), valid_line) for n in (2, 4)],
            REPAIRS_SCHEMA,
        ),
    )
    assert sorted(row.line_no for row in warehouse.raw(ORDERS).read().collect()) == [
        2,
        3,
        4,
        6,
    ]
    assert quarantined_lines(warehouse).collect() == unresolved[1:]
