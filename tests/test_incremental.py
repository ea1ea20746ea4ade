"""Incremental merges and refreshes match a full rebuild, recover from interruptions and are idempotent."""

from datetime import datetime

import pytest

from tallyhouse.functions.times import CALENDAR_SETTING
from tallyhouse.jobs.dimension_merge import (
    MERGE_TIME,
    merge_snapshot,
    scd2_customers_merge,
    scd2_products_merge,
)
from tallyhouse.jobs.incremental import (
    apply_orders,
    fact_orders_upsert,
    live_fact,
    live_mart,
    mart_kpis_refresh,
    reprice_orders,
)
from tallyhouse.jobs.order_keys import assign_order_keys, order_keys
from tallyhouse.jobs.transform import build_products
from tallyhouse.plans.dimensions import CUSTOMER_SCD2_SPEC, PRODUCT_SCD2_SPEC
from tallyhouse.plans.facts import MONTH_KEY_COL
from tallyhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tallyhouse.session import session_settings
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import (
    assert_matches_spec,
    assert_distinct_keys,
    assert_same_rows,
    collect_rows,
    get_spec_rows,
    drop_columns,
)
from tests.plain_loading import expected_batch_records
from tests.running import parametrize_runs
from tests.shop import (
    NOON,
    add_file,
    customer,
    create_df,
    after_noon,
    order,
    product,
    read_table,
    write_tables,
)
from tests.stopping import stop_at_write

SINCE = datetime(2024, 12, 1)
MERGES = {
    scd2_customers_merge: (CUSTOMERS, CUSTOMER_SCD2_SPEC, "scd2_customers"),
    scd2_products_merge: (PRODUCTS, PRODUCT_SCD2_SPEC, "scd2_products"),
}


def is_loaded_before(row: dict, cutoff: datetime) -> bool:
    return row["_loaded_at"] is None or row["_loaded_at"] < cutoff


@parametrize_runs(*MERGES)
def test_scd2_merge_matches_rebuild_with_batch_appended(run, tmp_path):
    feed, scd2_spec, spec_name = MERGES[run.query]
    existing_rows = [
        row
        for row in read_table(run.data_dir, feed.raw_table)
        if is_loaded_before(row, MERGE_TIME)
    ]
    batch_rows = [
        {**record, "_loaded_at": MERGE_TIME}
        for record in expected_batch_records(run.data_dir, feed)
    ]
    expected = get_spec_rows(
        write_tables(tmp_path, **{feed.raw_table: existing_rows + batch_rows}),
        spec_name,
    )
    closed_ids = {
        row[scd2_spec.id] for row in expected if row["_valid_to"] == MERGE_TIME
    }
    for row in expected:
        if row["_valid_from"] == MERGE_TIME:
            row["merge_action"] = (
                "changed" if row[scd2_spec.id] in closed_ids else "new"
            )
        else:
            row["merge_action"] = "closed" if row["_valid_to"] == MERGE_TIME else "kept"
    assert_same_rows(drop_columns(run.rows, scd2_spec.key), expected)
    assert_distinct_keys(run.table, scd2_spec.key)


@pytest.fixture
def catalogue(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse.temporary(
        spark, write_tables(tmp_path, raw_products=[product("P1"), product("P2")])
    )
    build_products(warehouse)
    return warehouse


def test_merge_preserves_keys_and_is_atomic_and_idempotent(spark, catalogue):
    table = catalogue.dimension(PRODUCT_SCD2_SPEC)
    before = collect_rows(table.read())
    snapshot_df = create_df(
        spark, [product("P1", category=None), product("P3")], PRODUCTS.raw_schema
    )
    with stop_at_write(catalogue, 1):
        merge_snapshot(catalogue, PRODUCT_SCD2_SPEC, snapshot_df, after_noon(days=1))
    assert_same_rows(table.read(), before)

    merge_snapshot(catalogue, PRODUCT_SCD2_SPEC, snapshot_df, after_noon(days=1))
    after = collect_rows(table.read())
    version = table.version()
    original_rows = [row for row in after if row["_valid_from"] == NOON]
    assert_same_rows(
        drop_columns(original_rows, "_valid_to", "_is_current"),
        drop_columns(before, "_valid_to", "_is_current"),
    )
    assert len(after) == 4

    assert merge_snapshot(
        catalogue, PRODUCT_SCD2_SPEC, snapshot_df, after_noon(days=1)
    ).isEmpty()
    assert table.version() == version


def test_change_older_than_current_version_is_quarantined_once(spark, catalogue):
    before = collect_rows(catalogue.dimension(PRODUCT_SCD2_SPEC).read())
    stale_df = create_df(spark, [product("P1", unit_price=1.0)], PRODUCTS.raw_schema)
    for _ in range(2):
        assert merge_snapshot(
            catalogue, PRODUCT_SCD2_SPEC, stale_df, after_noon(days=-1)
        ).isEmpty()
    assert_same_rows(catalogue.dimension(PRODUCT_SCD2_SPEC).read(), before)
    quarantine = catalogue.quarantine(
        "dim_products", "product_id string, unit_price double"
    )
    assert quarantine.read().collect() == [("P1", 1.0)]


def test_order_keys_are_sequential_and_stable_across_loads(spark):
    warehouse = Warehouse.temporary(spark)
    for load_no, order_ids in enumerate(["", "db", "db", "dca"], start=1):
        assign_order_keys(
            warehouse, create_df(spark, order_ids, "order_id string"), load_no
        )
    assert sorted(order_keys(warehouse).read().collect()) == [
        ("a", 3, 4),
        ("b", 1, 2),
        ("c", 4, 4),
        ("d", 2, 2),
    ]


@pytest.fixture
def earlier_dir(run, tmp_path) -> str:
    orders = [
        row
        for row in read_table(run.data_dir, "raw_orders")
        if is_loaded_before(row, SINCE)
    ]
    return write_tables(
        tmp_path,
        raw_orders=orders,
        raw_products=read_table(run.data_dir, "raw_products"),
    )


@parametrize_runs(fact_orders_upsert)
def test_upsert_matches_diff_between_rebuilds(run, earlier_dir):
    old_facts = {
        row["order_id"]: row for row in get_spec_rows(earlier_dir, "stream_fact_orders")
    }
    new_facts = {
        row["order_id"]: row
        for row in get_spec_rows(run.data_dir, "stream_fact_orders")
    }
    expected = [
        {**row, "merge_action": "delete"}
        for order_id, row in old_facts.items()
        if order_id not in new_facts
    ]
    for order_id, row in new_facts.items():
        action = (
            "insert"
            if order_id not in old_facts
            else "keep" if is_loaded_before(row, SINCE) else "update"
        )
        expected.append({**row, "merge_action": action})
    assert_same_rows(run.rows, expected)


@parametrize_runs(mart_kpis_refresh)
def test_mart_refresh_matches_rebuild_and_flags_affected_months(run, earlier_dir):
    changed_ids = {
        row["order_id"]
        for row in get_spec_rows(run.data_dir, "newest_orders")
        if not is_loaded_before(row, SINCE)
    }
    sales = get_spec_rows(earlier_dir, "net_sales") + get_spec_rows(
        run.data_dir, "net_sales"
    )
    months = {
        (row["order_date"].year, row["order_date"].month)
        for row in sales
        if row["order_id"] in changed_ids
    }
    mart_rows = get_spec_rows(run.data_dir, "mart_revenue_kpis")
    expected = [
        {**row, "refreshed": (row["year"], row["month"]) in months} for row in mart_rows
    ]
    assert_same_rows(run.rows, expected)


@parametrize_runs(fact_orders_upsert, mart_kpis_refresh, *MERGES, on=["empty"])
def test_empty_input_produces_no_rows(run):
    assert run.rows == []


@pytest.mark.parametrize("write", [1, 2, 3])
def test_interrupted_refresh_resumes_without_rewriting_other_partitions(spark, write):
    warehouse = Warehouse.temporary(spark)
    january = datetime(2024, 1, 9)
    march = datetime(2024, 3, 9)
    apply_orders(
        warehouse,
        create_df(
            spark,
            [order("stays", order_date=january), order("moves")],
            ORDERS.raw_schema,
        ),
    )
    (january_file,) = [
        path for path in live_mart(warehouse).read().inputFiles() if "=202401" in path
    ]

    correction_df = create_df(
        spark,
        [order("moves", order_date=march, _loaded_at=after_noon(days=1))],
        ORDERS.raw_schema,
    )
    with stop_at_write(warehouse, write):
        apply_orders(warehouse, correction_df)
    actions_df, months = apply_orders(warehouse, correction_df)
    assert (actions_df.collect(), months) == ([("moves", "update")], [202403, 202405])
    mart_df = live_mart(warehouse).read()
    assert sorted(mart_df.select("month", "total_orders").collect()) == [(1, 1), (3, 1)]
    assert january_file in mart_df.inputFiles()

    versions = live_fact(warehouse).version(), live_mart(warehouse).version()
    actions_df, months = apply_orders(warehouse, correction_df)
    assert (actions_df.collect(), months) == ([], [])
    assert (live_fact(warehouse).version(), live_mart(warehouse).version()) == versions


def test_refresh_repairs_partition_written_only_by_interrupted_run(spark):
    def apply_order_versions(*months: int) -> None:
        versions = [
            order(
                order_date=datetime(2024, month, 9), _loaded_at=after_noon(days=month)
            )
            for month in months
        ]
        apply_orders(warehouse, create_df(spark, versions, ORDERS.raw_schema))

    warehouse = Warehouse.temporary(spark)
    apply_order_versions(1)
    with stop_at_write(warehouse, 3):
        apply_order_versions(2)
    apply_order_versions(2, 3)
    assert live_mart(warehouse).read().select("month", "total_orders").collect() == [
        (3, 1)
    ]


def test_live_mart_matches_rebuild_after_repricing(spark, tmp_path):
    orders = [order(name, product_id=name) for name in ("P1", "dearer", "new")]
    orders += [
        order("beyond the calendar", order_date=after_noon(days=400)),
        order("april", order_date=after_noon(days=-30)),
    ]
    data_dir = write_tables(
        tmp_path, raw_orders=orders, raw_products=[product("P1"), product("dearer")]
    )
    warehouse = Warehouse.temporary(spark, data_dir)
    with session_settings(spark, {CALENDAR_SETTING: "2024-01-01/2024-12-31"}):
        apply_orders(
            Warehouse(spark, warehouse.root.path, data_dir), warehouse.read_raw(ORDERS)
        )
    add_file(
        data_dir,
        "raw_products",
        [
            product("new"),
            product("dearer", unit_price=20.0, _loaded_at=after_noon(days=1)),
        ],
    )
    add_file(data_dir, "raw_customers", [customer()])
    (april_file,) = [
        path for path in live_fact(warehouse).read().inputFiles() if "=202404" in path
    ]
    reprice_orders(warehouse)
    assert_matches_spec(
        live_mart(warehouse).read().drop(MONTH_KEY_COL), data_dir, "mart_revenue_kpis"
    )
    assert april_file in live_fact(warehouse).read().inputFiles()


def test_new_order_uses_price_and_customer_from_latest_load(spark):
    warehouse = Warehouse.temporary(spark)
    for day, price in enumerate((10.0, 20.0)):
        metadata = {"_loaded_at": after_noon(days=day)}
        for feed, row in (
            (PRODUCTS, product(unit_price=price, **metadata)),
            (CUSTOMERS, customer(f"C{day}", **metadata)),
        ):
            warehouse.raw(feed).append(
                create_df(spark, [row], feed.loaded_schema), f"day{day}"
            )
        apply_orders(
            warehouse,
            create_df(
                spark, [order(f"O{day}", customer_id=f"C{day}")], ORDERS.raw_schema
            ),
        )
    assert live_mart(warehouse).read().select(
        "unique_customers", "total_gross_margin"
    ).collect() == [(2, 6 + 2)]
