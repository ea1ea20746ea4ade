"""Full rebuild from RAW: staging views, then the dimension, fact and mart tables, then data quality tests."""

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.batch_load import run_batch_load
from tallyhouse.jobs.order_keys import assign_order_keys, order_keys
from tallyhouse.operators.history import (
    Scd2Spec,
    assign_missing_surrogate_keys,
    with_existing_surrogate_keys,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.dimensions import (
    CUSTOMER_SCD2_SPEC,
    PRODUCT_SCD2_SPEC,
    get_current_products,
    customer_versions,
    build_date_dimension,
    build_geography_dimension,
    known_customers,
    product_versions,
    with_geography,
)
from tallyhouse.plans.facts import (
    MONTH_KEY_COL,
    month_key,
    build_order_facts,
    build_order_facts_by_id,
)
from tallyhouse.plans.marts import (
    MART_SORT_COLUMNS,
    build_monthly_kpis,
    build_monthly_kpis_by_id,
    build_sales_extract,
)
from tallyhouse.plans.sales import filter_sales, with_products, with_segments
from tallyhouse.plans.staging import (
    STAGING_VIEWS,
    drop_fields_after,
    stage_orders,
    build_staging_sql,
    get_valid_orders,
)
from tallyhouse.quality.suite import require_one_current_version, run_suite
from tallyhouse.schemas import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import Landing, LandingTables
from tallyhouse.storage.scratch import checkpoint
from tallyhouse.storage.tables import Table
from tallyhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SELECTIONS = ("staging", "marts", "tests", "all")

# Internal fact columns: the natural keys used to rejoin the dimensions, and the partition column.
_IDS = ["customer_id", "product_id"]
_MAINTENANCE_COLUMNS = [*_IDS, MONTH_KEY_COL]


def analytics_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the analytics tables by name, in dependency order."""
    return {
        "dim_date": warehouse.table("dim_date"),
        "dim_geography": warehouse.table("dim_geography"),
        "dim_customers": warehouse.dimension(CUSTOMER_SCD2_SPEC),
        "dim_products": warehouse.dimension(PRODUCT_SCD2_SPEC),
        "fact_orders": warehouse.table("fact_orders", partition_by=MONTH_KEY_COL),
        "mart_revenue_kpis": warehouse.table("mart_revenue_kpis"),
    }


def publish_staging(warehouse: Warehouse) -> None:
    """Create the three staging views over RAW. Each query sees all loads committed so far, by any writer."""

    def create_view(name: str, feed: Feed) -> None:
        statement = build_staging_sql(feed, warehouse.raw(feed).statement())
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")

    run_concurrently(
        warehouse.spark,
        *(partial(create_view, *view) for view in STAGING_VIEWS.items()),
    )


def overwrite_dimension(
    warehouse: Warehouse, spec: Scd2Spec, versions: DataFrame
) -> DataFrame:
    """Overwrite a dimension. Existing versions keep their surrogate keys, so the stored fact stays valid."""
    table = warehouse.dimension(spec)
    if table.exists():
        versions = with_existing_surrogate_keys(versions, table.read(), spec)
    else:
        versions = versions.withColumn(spec.key, F.lit(None).cast("bigint"))
    keyed_versions = assign_missing_surrogate_keys(
        versions, spec, table.version().last_serial
    )
    return table.replace(keyed_versions.select(*spec.columns))


def build_customers(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``dim_customers`` from RAW."""
    return overwrite_dimension(
        warehouse, CUSTOMER_SCD2_SPEC, customer_versions(warehouse.read_raw(CUSTOMERS))
    )


def build_products(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``dim_products`` from RAW."""
    return overwrite_dimension(
        warehouse, PRODUCT_SCD2_SPEC, product_versions(warehouse.read_raw(PRODUCTS))
    )


def build_dimensions(warehouse: Warehouse) -> None:
    """Rebuild the four dimensions."""
    spark = warehouse.spark
    tables = analytics_tables(warehouse)
    run_concurrently(
        spark,
        partial(build_customers, warehouse),
        partial(build_products, warehouse),
        lambda: tables["dim_date"].replace(
            build_date_dimension(spark, warehouse.calendar)
        ),
        lambda: tables["dim_geography"].replace(build_geography_dimension(spark)),
    )


def build_fact(warehouse: Warehouse, with_order_keys: bool = False) -> DataFrame:
    """Rebuild ``fact_orders``, partitioned by month, against the stored dimensions.

    ``with_order_keys`` adds an ``order_key`` and the ``first_build`` that assigned it. Later rebuilds preserve both.
    """
    tables = analytics_tables(warehouse)
    customers = tables["dim_customers"].read()
    products = tables["dim_products"].read()
    run_concurrently(
        warehouse.spark,
        partial(require_one_current_version, customers, CUSTOMER_SCD2_SPEC),
        partial(require_one_current_version, products, PRODUCT_SCD2_SPEC),
    )
    fact = tables["fact_orders"]
    orders = stage_orders(warehouse.read_raw(ORDERS))
    facts = build_order_facts(orders, customers, products, carry=_IDS).withColumn(
        MONTH_KEY_COL, month_key(warehouse.calendar)
    )
    if with_order_keys or (fact.exists() and "order_key" in fact.read([]).columns):
        facts = checkpoint(facts)
        assign_order_keys(warehouse, facts, fact.version().number + 1)
        facts = facts.join(
            order_keys(warehouse).read().withColumnRenamed("load_no", "first_build"),
            "order_id",
        )
    return fact.replace(facts).drop(*_MAINTENANCE_COLUMNS)


def build_star(warehouse: Warehouse, with_order_keys: bool = False) -> DataFrame:
    """Rebuild the dimensions, then rebuild and return the fact."""
    build_dimensions(warehouse)
    return build_fact(warehouse, with_order_keys)


def build_mart(warehouse: Warehouse) -> None:
    """Rebuild the KPI mart from the stored fact, and record which fact version it aggregates."""
    fact = warehouse.table("fact_orders")
    mart = warehouse.table("mart_revenue_kpis")
    mart.replace(
        build_monthly_kpis(fact.read(), warehouse.calendar), fact.version().number
    )


def build_analytics(warehouse: Warehouse, with_order_keys: bool = False) -> None:
    """Rebuild the star schema and the mart."""
    build_star(warehouse, with_order_keys)
    build_mart(warehouse)


def publish_analytics(warehouse: Warehouse) -> None:
    """Publish the stored star schema and mart for downstream tools to import."""
    tables = {name: table.read() for name, table in analytics_tables(warehouse).items()}
    warehouse.published.publish(
        tables | {"fact_orders": tables["fact_orders"].drop(*_MAINTENANCE_COLUMNS)}
    )


def build_mart_from_raw(warehouse: Warehouse) -> DataFrame:
    """Rebuild only the KPI mart, directly from RAW. It needs no SCD2 history or surrogate keys, so this is one job."""
    orders = get_valid_orders(
        drop_fields_after(warehouse.read_raw(ORDERS), "shipping_region")
    )
    facts = build_order_facts_by_id(
        orders, get_current_products(warehouse.read_raw(PRODUCTS))
    )
    mart = build_monthly_kpis_by_id(
        facts, known_customers(warehouse.read_raw(CUSTOMERS)), warehouse.calendar
    )
    return (
        warehouse.table("mart_revenue_kpis").replace(mart).orderBy(*MART_SORT_COLUMNS)
    )


def build_extract(warehouse: Warehouse) -> DataFrame:
    """Rebuild and publish ``net_sales``, a denormalized table that dashboards can query without joins."""
    orders = get_valid_orders(
        drop_fields_after(warehouse.read_raw(ORDERS), "shipping_region")
    )
    sales = with_geography(filter_sales(orders, warehouse.calendar))
    sales = with_segments(
        with_products(sales, warehouse.read_raw(PRODUCTS)),
        warehouse.read_raw(CUSTOMERS),
    )
    warehouse.published.publish({"net_sales": build_sales_extract(sales)})
    return warehouse.published.read("net_sales")


def run_tests(warehouse: Warehouse) -> DataFrame:
    """Run data quality tests on RAW and the stored star schema, and write ``dq_report``. Failures cause no rollback."""
    star_tables = {
        name: table.read()
        for name, table in analytics_tables(warehouse).items()
        if name != "mart_revenue_kpis"
    }
    raw_tables = {feed.raw_table: warehouse.read_raw(feed) for feed in FEEDS}
    report = warehouse.table("dq_report").replace(
        run_suite(raw_tables | star_tables).coalesce(1)
    )
    log.info("the test results are in %s", warehouse.table("dq_report").folder.path)
    return report


def run_transform(warehouse: Warehouse, select: str = "all") -> None:
    """Run the ``staging``, ``marts`` or ``tests`` step of the rebuild, or ``all`` three."""
    if select not in SELECTIONS:
        raise ValueError(f"select must be one of {SELECTIONS}, not {select!r}")
    # The table builds apply the staging logic themselves, so they don't have to wait for the staging views.
    steps = {
        "staging": partial(publish_staging, warehouse),
        "marts": partial(build_analytics, warehouse),
    }
    run_concurrently(
        warehouse.spark,
        *(step for name, step in steps.items() if select in (name, "all")),
    )
    if select in ("tests", "all"):
        run_tests(warehouse)


def run_end_to_end(
    landing: Landing,
    warehouse: Warehouse,
    load_id: str | None = None,
    new_files_only: bool = False,
) -> DataFrame:
    """Load the landed feeds, rebuild and test the warehouse, and return the stored mart."""
    run_batch_load(landing, warehouse, load_id, new_files_only=new_files_only)
    run_transform(warehouse)
    return warehouse.table("mart_revenue_kpis").read().orderBy(*MART_SORT_COLUMNS)


def model_inventory(warehouse: Warehouse) -> DataFrame:
    """List the mart and its upstream models with their row counts right after a rebuild.

    The fact has one row per staged order, so it is counted in place of ``stg_orders`` to avoid recomputing that view.
    """
    table_dfs = {
        name: table.read() for name, table in analytics_tables(warehouse).items()
    }
    staging_dfs = {
        "stg_orders": table_dfs["fact_orders"],
        "stg_customers": warehouse.spark.table("stg_customers"),
    }
    views = [(name, "staging", "view", df) for name, df in staging_dfs.items()]
    tables = [(name, "analytics", "table", df) for name, df in table_dfs.items()]
    counts = (
        df.select(*map(F.lit, labels), F.count("*")) for *labels, df in views + tables
    )
    return reduce(DataFrame.union, counts).toDF(
        "model", "layer", "materialized", "row_count"
    )


def scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 customer dimension: one version per attribute change, with its validity interval."""
    return build_customers(Warehouse.temporary(spark, data_dir))


def scd2_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 product dimension with its history of prices, tiers and stock."""
    return build_products(Warehouse.temporary(spark, data_dir))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return its fact: each staged order with its keys and gross margin."""
    return build_star(Warehouse.temporary(spark, data_dir))


def mart_revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI mart: orders, customers, revenue, margin and units per month and geography."""
    return build_mart_from_raw(Warehouse.temporary(spark, data_dir))


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard extract: one row per sale with its region, segment and category."""
    return build_extract(Warehouse.temporary(spark, data_dir))


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and test it and RAW for nulls, duplicate keys, orphaned foreign keys and overlong text."""
    warehouse = Warehouse.temporary(spark, data_dir)
    build_star(warehouse)
    return run_tests(warehouse)


def transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and test the whole warehouse from RAW, and list its models with their row counts."""
    warehouse = Warehouse.temporary(spark, data_dir)
    run_transform(warehouse)
    return model_inventory(warehouse)


def publish_star_schema(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Build and publish the star schema as of ``since`` and again with all data, then query it as a BI tool would."""
    warehouse = Warehouse.temporary(spark, data_dir)
    for snapshot in (warehouse.as_loaded_before(since), warehouse):
        build_analytics(snapshot, with_order_keys=True)
        publish_analytics(snapshot)
    orders = warehouse.published.read("fact_orders")
    for name, join_keys, attributes in (
        ("dim_customers", ["customer_key"], ["customer_id", "segment"]),
        ("dim_products", ["product_key"], ["product_id", "category"]),
        ("dim_date", ["date_key"], ["full_date", "year", "month"]),
        ("dim_geography", ["geography_key"], ["region"]),
        (
            "mart_revenue_kpis",
            MART_SORT_COLUMNS,
            [F.col("total_revenue").alias("month_revenue")],
        ),
    ):
        orders = lookup_join(
            orders,
            warehouse.published.read(name).select(*join_keys, *attributes),
            join_keys,
        )
    dimension_columns = [
        "customer_id",
        "segment",
        "product_id",
        "category",
        "full_date",
        "region",
    ]
    return orders.select(
        "order_id",
        "order_key",
        "first_build",
        *dimension_columns,
        "revenue",
        "gross_margin",
        "month_revenue",
    )


def landing_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the landed files to the tested KPI mart, on top of the existing RAW rows."""
    return run_end_to_end(
        LandingTables(spark, data_dir), Warehouse.temporary(spark, data_dir)
    )
