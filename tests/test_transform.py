"""Tests for the star schema, including edge-case handling and rebuilds."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import CALENDAR_SETTING, Calendar
from tallyhouse.jobs.transform import (
    analytics_tables,
    build_dimensions,
    build_fact,
    build_mart_from_raw,
    build_products,
    build_star,
    fact_orders,
    publish_staging,
    run_tests,
    run_transform,
    scd2_customers,
    scd2_products,
)
from tallyhouse.plans.dimensions import (
    CUSTOMER_SCD2_SPEC,
    PRODUCT_SCD2_SPEC,
    customer_versions,
    build_date_dimension,
)
from tallyhouse.plans.facts import FACT_COLUMNS, build_order_facts
from tallyhouse.plans.staging import (
    STAGING_VIEWS,
    stage_customers,
    stage_orders,
    stg_orders,
)
from tallyhouse.quality.suite import DataQualityError
from tallyhouse.schemas import CUSTOMERS, ORDERS
from tallyhouse.session import session_settings
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import (
    assert_matches_spec,
    assert_distinct_keys,
    assert_same_rows,
    collect_rows,
    get_spec_rows,
)
from tests.running import parametrize_runs
from tests.shop import (
    NOON,
    add_file,
    customer,
    create_df,
    after_noon,
    order,
    product,
    write_tables,
)


def run_stage_orders(spark, *versions: dict) -> list[dict]:
    return collect_rows(stage_orders(create_df(spark, versions, ORDERS.raw_schema)))


def test_order_is_dropped_when_latest_version_is_invalid(spark):
    assert (
        run_stage_orders(
            spark, order(), order(revenue=0.0, _loaded_at=after_noon(days=1))
        )
        == []
    )


def test_null_load_timestamp_is_treated_as_latest(spark):
    (row,) = run_stage_orders(
        spark, order(quantity=1), order(quantity=2, _loaded_at=None)
    )
    assert row["quantity"] == 2


def test_ties_break_by_descending_values_with_nulls_first(spark):
    (row,) = run_stage_orders(
        spark, order(unit_price=5.0), order(unit_price=None), order(unit_price=9.0)
    )
    assert row["unit_price"] is None


def test_null_email_update_drops_customer_from_staging_but_not_dimension(spark):
    raw_df = create_df(
        spark,
        [customer(), customer(email=None, _loaded_at=after_noon(days=1))],
        CUSTOMERS.raw_schema,
    )
    assert stage_customers(raw_df).isEmpty()
    assert customer_versions(raw_df).select("_valid_from", "_is_current").collect() == [
        (NOON, True)
    ]


def test_published_staging_views_match_sql_specs(spark, awkward_dir):
    publish_staging(Warehouse.temporary(spark, awkward_dir))
    for view in STAGING_VIEWS:
        assert_matches_spec(spark.table(view), awkward_dir, view)


def test_date_dimension_matches_python_datetime(spark):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(1096)]
    expected = [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "full_date": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "month_name": f"{day:%b}",
            "week_of_year": day.isocalendar().week,
            "day_of_week": day.isoweekday() % 7,
            "day_name": f"{day:%a}",
            "is_weekend": day.isoweekday() > 5,
            "is_holiday": False,
        }
        for day in days
    ]
    assert_same_rows(build_date_dimension(spark, Calendar.of(spark)), expected)


@parametrize_runs(scd2_customers, scd2_products)
def test_scd2_dimension_has_one_version_per_change_with_unique_keys(run):
    key = "customer_key" if run.query is scd2_customers else "product_key"
    assert_matches_spec(run.table.drop(key), run.data_dir, run.query.__name__)
    assert_distinct_keys(run.table, key)


def fact_with_the_ids_of_its_keys(spark, data_dir):
    warehouse = Warehouse.temporary(spark, data_dir)
    fact_df = build_star(warehouse)
    for scd2_spec in (CUSTOMER_SCD2_SPEC, PRODUCT_SCD2_SPEC):
        current_df = warehouse.dimension(scd2_spec).read().where("_is_current")
        fact_df = fact_df.join(
            current_df.select(scd2_spec.key, scd2_spec.id), scd2_spec.key, "left"
        )
    return fact_df


@parametrize_runs(fact_with_the_ids_of_its_keys)
def test_fact_references_current_dimension_versions(run):
    key_columns = ["customer_key", "customer_id", "product_key", "product_id"]
    assert_matches_spec(run.table.drop(key_columns), run.data_dir, "fact_orders")
    orders = {
        row["order_id"]: row for row in get_spec_rows(run.data_dir, "linked_orders")
    }
    for row in run.rows:
        for dimension in ("customer", "product"):
            expected_id = orders[row["order_id"]][f"known_{dimension}"]
            assert (row[f"{dimension}_id"], row[f"{dimension}_key"] is None) == (
                expected_id,
                expected_id is None,
            )


@parametrize_runs(fact_orders, on=["empty"])
def test_fact_has_declared_columns(run):
    assert run.table.column_names == FACT_COLUMNS


def test_cost_basis_and_region_matching_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order(unit_price=20.0)],
        raw_products=[product(unit_price=5.0)],
    )
    inputs = (
        stg_orders(spark, data_dir),
        scd2_customers(spark, data_dir),
        scd2_products(spark, data_dir),
    )
    default_row = build_order_facts(*inputs).first()
    custom_row = build_order_facts(
        *inputs, cost_basis="unit_price", cost_percent=25, match_case=True
    ).first()
    assert (default_row.gross_margin, default_row.geography_key) == (8.0, 3)
    assert (custom_row.gross_margin, custom_row.geography_key) == (5.0, None)


def test_mart_is_sorted_and_uses_session_calendar(spark, tmp_path):
    order_dates = [
        datetime(2021, 2, 1),
        datetime(2020, 12, 31),
        datetime(2021, 1, 5),
        datetime(2024, 1, 1),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[order(str(ts), order_date=ts) for ts in order_dates],
    )
    with session_settings(spark, {CALENDAR_SETTING: "2020-01-01/2021-12-31"}):
        mart_df = build_mart_from_raw(
            Warehouse(spark, str(tmp_path / "house"), data_dir)
        )
    assert [(row.year, row.month) for row in mart_df.collect()] == [
        (2020, 12),
        (2021, 1),
        (2021, 2),
    ]


def test_fact_build_fails_on_duplicate_current_versions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_products=[
            product(),
            product(unit_price=12.0, _loaded_at=after_noon(days=1)),
        ],
    )
    warehouse = Warehouse.temporary(spark, data_dir)
    build_dimensions(warehouse)
    products = warehouse.dimension(PRODUCT_SCD2_SPEC)
    products.replace(products.read().withColumn("_is_current", F.lit(True)))
    with pytest.raises(DataQualityError, match="dim_products.*P1"):
        build_fact(warehouse)
    assert not analytics_tables(warehouse)["fact_orders"].exists()


def test_rebuild_preserves_existing_surrogate_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_products=[product(f"P{i}") for i in range(20)]
    )
    warehouse = Warehouse.temporary(spark, data_dir)
    original_keys = (
        build_products(warehouse)
        .select("product_id", "_valid_from", "product_key")
        .collect()
    )
    add_file(
        data_dir,
        "raw_products",
        [product("A"), product("P3", in_stock=False, _loaded_at=after_noon(days=1))],
    )
    rebuilt_df = build_products(warehouse)
    assert set(original_keys) < set(
        rebuilt_df.select("product_id", "_valid_from", "product_key").collect()
    )
    assert_distinct_keys(rebuilt_df, "product_key")


def test_quality_suite_detects_violations_in_stored_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order()],
        raw_products=[product()],
        raw_customers=[customer()],
    )
    warehouse = Warehouse.temporary(spark, data_dir)
    run_transform(warehouse)
    assert warehouse.table("dq_report").read().where("not passed").isEmpty()

    fact = analytics_tables(warehouse)["fact_orders"]
    fact.replace(fact.read().union(fact.read().withColumn("product_key", F.lit(-1))))
    failed_checks_df = (
        run_tests(warehouse)
        .where("not passed")
        .select("check_name", "column_name", "violations")
    )
    assert sorted(failed_checks_df.collect()) == [
        ("relationship", "product_key", 1),
        ("unique", "order_id", 1),
    ]
