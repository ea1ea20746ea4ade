"""End-to-end tests that run CLI commands in sequence against one warehouse. All input files are synthetic."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.schemas import CUSTOMERS, EVENTS, ORDERS, PRODUCTS, Feed
from tests.shop import (
    NOON,
    add_file,
    csv_line,
    customer,
    event,
    order,
    order_line,
    product,
)


class ShopCliRunner:
    def __init__(self, base_dir: Path):
        self.folder, self._results = base_dir, 0
        self.landing = ["--landing", str(base_dir / "landing")]
        self.warehouse = ["--warehouse", str(base_dir / "house")]
        self.data = ["--data", str(base_dir / "house" / "raw")]

    def deliver(self, feed: Feed, file_name: str, *rows: dict) -> None:
        records = [{name: row[name] for name in feed.field_names} for row in rows]
        if feed.file_format == "csv":
            lines = [
                csv_line(feed.field_names),
                *(csv_line(record.values()) for record in records),
            ]
        else:
            lines = [
                json.dumps(value, default=str)
                for value in ([records] if feed == CUSTOMERS else records)
            ]
        feed_dir = self.folder / "landing" / feed.name
        feed_dir.mkdir(parents=True, exist_ok=True)
        (feed_dir / file_name).write_text("\n".join(lines))

    def run(self, *args: str) -> int:
        return main([*args, *self.warehouse])

    def result(self, *args: str) -> list[tuple]:
        self._results += 1
        output_dir = self.folder / f"result-{self._results}"
        assert main([*args, "--output", str(output_dir)]) == 0
        return sorted(
            tuple(row.values()) for row in pq.read_table(output_dir).to_pylist()
        )

    def ask(self, query: str) -> list[tuple]:
        return self.result("sql", query, *self.warehouse)


@pytest.fixture
def shop(spark, tmp_path) -> ShopCliRunner:
    shop = ShopCliRunner(tmp_path)
    shop.deliver(ORDERS, "1.csv", order("O1"), order("O2", product_id="unheard of"))
    shop.deliver(PRODUCTS, "1.csv", product())
    shop.deliver(CUSTOMERS, "1.json", customer())
    shop.deliver(EVENTS, "1.json", event(event_type="purchase"))
    return shop


def test_nightly_run_and_downstream_commands(shop, capsys):
    assert shop.run("run", *shop.landing) == 0
    assert shop.run("transform", "--select", "tests", "--strict") == 1
    assert shop.ask(
        "select total_orders, total_revenue, total_gross_margin from mart_revenue_kpis"
    ) == [(2, 20, 6)]

    shop.deliver(PRODUCTS, "2.csv", product(unit_price=12.0))
    assert shop.run("merge", "products", *shop.landing) == 0
    assert shop.ask("select unit_price, _is_current from dim_products") == [
        (10, False),
        (12, True),
    ]

    assert shop.run("number", "1") == shop.run("extract") == shop.run("extract") == 0
    assert shop.ask(
        "select order_key, category from order_keys natural join net_sales"
    ) == [(1, "Camping"), (2, None)]

    assert shop.run("publish", "bi_measures", "web_visits", *shop.data) == 0
    assert shop.ask(
        "select max(total_orders) from bi_measures union select purchases from web_visits"
    ) == [(1,), (2,)]

    capsys.readouterr()
    assert shop.run("retired") == 0
    retired_dirs = [
        path
        for path in map(Path, capsys.readouterr().out.splitlines())
        if path.is_dir()
    ]
    assert [path.parents[1].name for path in retired_dirs] == [
        "dim_products",
        "dq_report",
    ]
    assert [
        len(pq.read_table(shop.folder / "house/published" / n))
        for n in ("fact_orders", "net_sales")
    ] == [2, 2]


def test_scheduled_load_and_price_change_propagate_to_published_star_schema(shop):
    publish_args = ["--publish-to", str(shop.folder / "dashboards")]
    assert shop.run("schedule", *shop.landing) == shop.run("star", *publish_args) == 0
    shop.deliver(PRODUCTS, "2.csv", product(unit_price=20.0))
    assert shop.run("propagate", *shop.landing, *publish_args) == 0
    facts = pq.read_table(shop.folder / "dashboards/fact_orders").to_pylist()
    assert {row["order_key"]: row["gross_margin"] for row in facts} == {1: 2, 2: None}


def test_streaming_pipeline_updates_live_tables(shop):
    assert shop.run("load", "--feeds", "products", "customers", *shop.landing) == 0
    assert shop.run("ingest", "events", *shop.landing) == 0
    for command in (
        ["ingest", "orders", *shop.landing],
        ["follow", "orders"],
        ["follow", "purchases"],
    ):
        assert shop.run(*command) == 0
    shop.deliver(
        ORDERS, "2.csv", order("O2", revenue=0.0), order("O3", quantity="many")
    )
    for command in (
        ["ingest", "orders", *shop.landing],
        ["follow", "orders"],
        ["reprice"],
    ):
        assert shop.run(*command) == 0
    assert shop.ask("select total_orders, unique_customers from live_revenue_kpis") == [
        (1, 1)
    ]
    assert shop.ask("select file_name, line_no, reason from quarantined_orders") == [
        ("2.csv", 3, "bad_number")
    ]
    assert shop.ask("select * from purchase_matches") == [("E1", "O1", True)]

    repair = {
        "file_name": "2.csv",
        "line_no": 3,
        "repaired_at": NOON,
        "line_text": order_line(order("O3")),
    }
    add_file(shop.folder, "order_repairs", [repair])
    assert shop.run("replay", str(shop.folder / "order_repairs.parquet")) == 0
    assert shop.ask(
        "select order_id from stg_orders union select reason from quarantined_orders"
    ) == [("O1",), ("O3",)]


def test_landing_files_can_be_audited_before_loading(shop):
    shop.deliver(ORDERS, "2.csv", order(quantity="many"))
    faults = shop.result(
        "report", "landing_field_faults", "--data", str(shop.folder / "landing")
    )
    assert [fault for fault in faults if fault[-1]] == [
        ("orders", "quantity", 3, 0, 1, "2.csv")
    ]


def test_backlog_files_are_ordered_by_landing_time(shop):
    os.utime(shop.folder / "landing" / "orders" / "1.csv", (1e9, 1e9))
    shop.deliver(ORDERS, "2.csv", order("O1", order_status="completed"))
    assert shop.run("ingest", "orders", "--backlog", *shop.landing) == 0
    assert shop.ask("select order_id, order_status from stg_orders") == [
        ("O1", "COMPLETED"),
        ("O2", "SHIPPED"),
    ]


def test_calendar_option_applies_to_jobs_and_reports(shop):
    calendar_args = ["--calendar", "2026-01-01", "2027-12-31"]
    assert (
        shop.run("load", "--feeds", "orders", *shop.landing)
        == shop.run("refresh", *calendar_args)
        == 0
    )
    assert shop.ask("select month_key from live_fact_orders") == [(0,), (0,)]
    assert shop.ask("select * from live_revenue_kpis") == []
    assert len(shop.result("report", "revenue_growth_by_region", *shop.data)) == 1
    assert (
        shop.result("report", "revenue_growth_by_region", *shop.data, *calendar_args)
        == []
    )
