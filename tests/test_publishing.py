"""Test the tables published to external readers after rebuilds, and dimension propagation to the fact and mart."""

from datetime import datetime

import pyarrow.parquet as pq

from tallyhouse.jobs.dimension_merge import MERGE_TIME
from tallyhouse.jobs.propagate import propagate_delivery, propagate_dimension_changes
from tallyhouse.jobs.transform import (
    analytics_tables,
    build_analytics,
    build_extract,
    publish_analytics,
    publish_star_schema,
)
from tallyhouse.schemas import CUSTOMERS, PRODUCTS
from tallyhouse.sources.landing import LandingTables
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows, get_spec_rows
from tests.plain_loading import expected_batch_records
from tests.running import parametrize_runs
from tests.shop import (
    NOON,
    add_file,
    build_landing_rows,
    after_noon,
    order,
    product,
    read_table,
    write_tables,
)
from tests.stopping import stop_at_write


def expected_rows_by_key(key_col: str, data_dir: str, spec_name: str) -> dict:
    return {
        row[key_col]: row
        for row in get_spec_rows(data_dir, spec_name)
        if row.get("_is_current", True)
    }


@parametrize_runs(publish_star_schema, on=["sample", "awkward", "empty"])
def test_published_rebuild_preserves_surrogate_keys(run, tmp_path):
    raw_orders = read_table(run.data_dir, "raw_orders")
    earlier_orders = [
        row
        for row in raw_orders
        if (row["_loaded_at"] or datetime.min) < datetime(2024, 12, 1)
    ]
    first_build = expected_rows_by_key(
        "order_id", write_tables(tmp_path, raw_orders=earlier_orders), "stg_orders"
    )
    orders = expected_rows_by_key("order_id", run.data_dir, "linked_orders")
    keys = {
        order_id: key
        for key, order_id in enumerate(
            sorted(first_build) + sorted(orders.keys() - first_build.keys()), start=1
        )
    }
    mart_rows = get_spec_rows(run.data_dir, "mart_revenue_kpis")
    revenues = {
        (row["year"], row["month"], row["geography_key"]): row["total_revenue"]
        for row in mart_rows
    }
    expected = []
    for order_id, row in orders.items():
        full_date = (
            row["order_date"]
            if row["order_date"] and 2023 <= row["order_date"].year <= 2025
            else None
        )
        expected.append(
            {
                column: row[column]
                for column in ("order_id", "segment", "category", "region", "revenue")
            }
            | {
                "order_key": keys[order_id],
                "first_build": 1 if order_id in first_build else 2,
                "full_date": full_date,
            }
            | {"customer_id": row["known_customer"], "product_id": row["known_product"]}
            | {"gross_margin": None if row["margin"] is None else float(row["margin"])}
            | {
                "month_revenue": full_date
                and revenues.get(
                    (full_date.year, full_date.month, row["geography_key"])
                )
            }
        )
    assert_same_rows(run.rows, expected)


def test_parquet_reader_sees_only_current_rows_after_rebuilds_and_interrupted_publish(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", raw_orders=[order("b"), order("c")])
    warehouse = Warehouse(spark, str(tmp_path / "house"), data_dir)
    build_analytics(warehouse, with_order_keys=True)
    publish_analytics(warehouse)
    add_file(
        data_dir,
        "raw_orders",
        [order("a"), order("c", revenue=0.0, _loaded_at=after_noon(days=1))],
    )
    build_analytics(warehouse)
    with stop_at_write(warehouse, 10):
        publish_analytics(warehouse)
    for _ in range(2):
        publish_analytics(warehouse)
        build_extract(warehouse)
        published = {
            path.name: pq.read_table(path)
            for path in (tmp_path / "house/published").glob("[a-z]*")
        }
        facts = published["fact_orders"].to_pylist()
        assert {
            row["order_id"]: (row["order_key"], row["first_build"]) for row in facts
        } == {"b": (1, 1), "a": (3, 2)}
        assert [
            len(published[name])
            for name in ("net_sales", "mart_revenue_kpis", "dim_date")
        ] == [2, 1, 1096]


@parametrize_runs(propagate_dimension_changes, on=["sample", "awkward", "empty"])
def test_propagation_matches_diff_between_rebuilds(run, tmp_path):
    before, after = (
        {"raw_orders": read_table(run.data_dir, "raw_orders")} for _ in range(2)
    )
    for feed in (CUSTOMERS, PRODUCTS):
        existing_rows = [
            row
            for row in read_table(run.data_dir, feed.raw_table)
            if row["_loaded_at"] < MERGE_TIME
        ]
        batch_rows = [
            record | {"_loaded_at": MERGE_TIME}
            for record in expected_batch_records(run.data_dir, feed)
        ]
        before[feed.raw_table], after[feed.raw_table] = (
            existing_rows,
            existing_rows + batch_rows,
        )
    data_dirs = write_tables(tmp_path / "before", **before), write_tables(
        tmp_path / "after", **after
    )
    old_facts, new_facts = (
        expected_rows_by_key("order_id", data_dir, "stream_fact_orders")
        for data_dir in data_dirs
    )
    expected = [
        {column: row[column] for column in ("order_id", "revenue", "gross_margin")}
        | {"previous_margin": old_facts[order_id]["gross_margin"]}
        for order_id, row in new_facts.items()
    ]
    for entity in ("customer", "product"):
        old_dim, new_dim = (
            expected_rows_by_key(f"{entity}_id", data_dir, f"scd2_{entity}s")
            for data_dir in data_dirs
        )
        for row in expected:
            natural_key = new_facts[row["order_id"]][f"{entity}_id"]
            valid_from = row[f"{entity}_valid_from"] = new_dim.get(natural_key, {}).get(
                "_valid_from"
            )
            change_type = "repointed" if natural_key in old_dim else "linked"
            row[f"{entity}_change"] = {None: "missing", MERGE_TIME: change_type}.get(
                valid_from, "kept"
            )
    assert_same_rows(run.rows, expected)


def test_propagation_is_resumable_idempotent_and_rewrites_only_affected_months(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            order("changes"),
            order(
                "stays",
                customer_id="C2",
                product_id="P2",
                order_date=after_noon(days=31),
            ),
        ],
        raw_products=[product("P1"), product("P2")],
        landing_products=build_landing_rows(
            "p.csv", ["header", "P1,Tent,Camping,Tents,20"]
        ),
        landing_customers=[
            {
                "file_name": "c",
                "landed_at": NOON,
                "file_text": '[{"customer_id": "C1", "email": "x"}]',
            }
        ],
    )
    warehouse = Warehouse.temporary(spark, data_dir)
    landing = LandingTables(spark, data_dir)
    build_analytics(warehouse)
    tables = analytics_tables(warehouse)
    (june_file,) = [
        path for path in tables["fact_orders"].read().inputFiles() if "=202406" in path
    ]
    for write_number in (3, 2):
        with stop_at_write(warehouse, write_number):
            propagate_delivery(landing, warehouse, MERGE_TIME)
    propagate_delivery(landing, warehouse, MERGE_TIME)
    mart_df = (
        tables["mart_revenue_kpis"]
        .read()
        .select("month", "unique_customers", "total_gross_margin")
    )
    assert (
        sorted(mart_df.collect()) == [(5, 1, 2), (6, 0, 6)]
        and june_file in tables["fact_orders"].read().inputFiles()
    )

    versions = [table.version() for table in tables.values()]
    propagate_delivery(landing, warehouse, MERGE_TIME)
    assert [table.version() for table in tables.values()] == versions
