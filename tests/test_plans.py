"""Check that physical plans scale to large tables. ``conftest`` also checks every plan executed by any test."""

import re

from pyspark.sql import functions as F

from tallyhouse.functions.times import Calendar
from tallyhouse.jobs.incremental import apply_orders, live_fact
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.dimensions import get_current_products, known_customers
from tallyhouse.plans.facts import MONTH_KEY_COL, build_order_facts_by_id
from tallyhouse.plans.marts import build_monthly_kpis_by_id
from tallyhouse.plans.sales import read_sales
from tallyhouse.plans.staging import stg_orders
from tallyhouse.reports.estimates import approx_heavy_hitters
from tallyhouse.reports.journeys import web_visits
from tallyhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tallyhouse.session import session_settings
from tallyhouse.sources.parquet import read_raw
from tallyhouse.storage.warehouse import Warehouse
from tests.plans import get_executed_plan


def test_staging_shuffles_once_after_partial_deduplication(spark, sample_dir):
    after_shuffle, before_shuffle = get_executed_plan(
        stg_orders(spark, sample_dir)
    ).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert re.search(r"Filter.*revenue#\d+ > 0", after_shuffle)


def test_report_scan_prunes_unused_columns(spark, sample_dir):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_executed_plan(web_visits(spark, sample_dir))
    )
    assert "page_url" in columns and not re.search(
        "session_id|product_id|device", columns
    )


def test_sales_scan_prunes_tiebreaker_only_columns(spark, sample_dir):
    assert not re.search(
        "shipping_region|payment_method",
        get_executed_plan(read_sales(spark, sample_dir)),
    )


def test_heavy_hitters_uses_single_scan_for_three_columns(spark, sample_dir):
    assert (
        get_executed_plan(approx_heavy_hitters(spark, sample_dir)).count("FileScan")
        == 1
    )


def test_mart_broadcasts_only_calendar_and_regions(spark, sample_dir, as_if_huge):
    facts_df = build_order_facts_by_id(
        stg_orders(spark, sample_dir),
        get_current_products(read_raw(spark, sample_dir, PRODUCTS)),
    )
    customers_df = known_customers(read_raw(spark, sample_dir, CUSTOMERS))
    plan = get_executed_plan(
        build_monthly_kpis_by_id(facts_df, customers_df, Calendar.of(spark))
    )
    assert sorted(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == [
        "date_key",
        "shipping_region",
    ]
    assert "Expand" not in plan


def test_aqe_skew_join_applies_to_lookup_between_aggregations(spark, as_if_huge):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(0, 60_000, 1, 8).select(
        skewed_key.alias("key"), F.md5(F.col("id").cast("string")).alias("text")
    )
    result_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("text"), F.max("count"))
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, small_partition_conf):
        assert len(result_df.collect()) == 1000
    assert "skew=true" in get_executed_plan(result_df)


def test_month_filter_prunes_fact_table_partitions(spark, sample_dir):
    warehouse = Warehouse.temporary(spark, sample_dir)
    apply_orders(warehouse, warehouse.read_raw(ORDERS), refresh_mart=False)
    plan = get_executed_plan(
        live_fact(warehouse).read().where(F.col(MONTH_KEY_COL) == 202405)
    )
    assert (
        re.search(rf"PartitionFilters: \[[^\]]*{MONTH_KEY_COL}#\d+ = 202405", plan)
        and "Exchange" not in plan
    )
