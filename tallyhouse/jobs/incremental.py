"""Incrementally update an order fact and a KPI mart between rebuilds, at a cost proportional to the incoming data.

``live_fact_orders`` stores customer and product ids instead of surrogate keys, so it needs no stored dimension.
An order's margin is fixed at write time, until ``reprice_orders`` applies later prices.

Each batch reads and rewrites only the affected month partitions; all other lookups go by key bucket.
"""

from collections.abc import Callable, Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import Calendar, timestamp_ntz_literal
from tallyhouse.jobs.order_keys import assign_order_keys, order_keys
from tallyhouse.operators.changes import DELETED_COL, apply_changes
from tallyhouse.operators.history import MERGE_ACTION_COL
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.dimensions import get_current_products, known_customers
from tallyhouse.plans.facts import (
    MONTH_KEY_COL,
    month_key,
    build_order_facts_by_id,
    with_margin,
)
from tallyhouse.plans.marts import (
    MART_SORT_COLUMNS,
    kpi_month_key,
    build_monthly_kpis_by_id,
)
from tallyhouse.plans.sales import is_sale
from tallyhouse.plans.staging import (
    ORDER_RANKING_COLUMNS,
    clean_orders,
    is_valid_order,
    newest_orders,
    read_orders,
)
from tallyhouse.schemas import CUSTOMERS, LOADED_AT_COL, ORDERS, PRODUCTS, Feed
from tallyhouse.storage.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_as_parquet,
)
from tallyhouse.storage.tables import Label, Table
from tallyhouse.storage.warehouse import Warehouse

LIVE_FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "date_key",
    "geography_key",
    "quantity",
    "revenue",
    "gross_margin",
    "order_status",
    LOADED_AT_COL,
]


class AppliedChanges(NamedTuple):
    """The ``merge_action`` of each order whose fact row changed, and the affected months."""

    actions: DataFrame
    months: list[int]


def live_fact(warehouse: Warehouse) -> Table:
    return warehouse.table("live_fact_orders", partition_by=MONTH_KEY_COL)


def live_mart(warehouse: Warehouse) -> Table:
    return warehouse.table("live_revenue_kpis", partition_by=MONTH_KEY_COL)


def fact_partition_month(calendar: Calendar) -> Column:
    """Return the fact partition for a cleaned order version, or null if the version is invalid."""
    return F.when(is_valid_order(), month_key(calendar))


def mart_month(calendar: Calendar) -> Column:
    """Return the mart month for a cleaned order version, or null if the mart excludes it."""
    return F.when(is_sale(calendar), fact_partition_month(calendar))


def upsert_orders(
    warehouse: Warehouse,
    latest_orders: DataFrame,
    months: Collection[int],
    label: Label = None,
) -> None:
    """Upsert the latest RAW row of each given order into the live fact; an invalid row deletes its order.

    ``months`` must cover the target partitions of these rows and any partitions that may already hold their orders.
    """
    fact = live_fact(warehouse)
    prices = _refresh_lookup_table(
        warehouse, "current_prices", PRODUCTS, _current_prices
    )
    facts = build_order_facts_by_id(
        clean_orders(latest_orders), prices.matching(latest_orders)
    )
    month = month_key(warehouse.calendar).alias(MONTH_KEY_COL)
    is_deleted = (~is_valid_order()).alias(DELETED_COL)
    changes = facts.select(*LIVE_FACT_COLUMNS, month, is_deleted)
    existing = (
        fact.read(months) if fact.exists() else changes.drop(DELETED_COL).limit(0)
    )
    fact.replace_partitions(
        apply_changes(existing, changes, ["order_id"]), months, label
    )


def refresh_months(warehouse: Warehouse, months: Collection[int]) -> None:
    """Recompute only the given months of the live mart from the matching live fact partitions."""
    mart = live_mart(warehouse)
    if months or not mart.exists():
        customers = _refresh_lookup_table(
            warehouse, "known_customers", CUSTOMERS, known_customers
        ).read()
        mart.replace_partitions(
            _live_kpis(warehouse, live_fact(warehouse).read(months), customers), months
        )


def apply_orders(
    warehouse: Warehouse, incoming: DataFrame, refresh_mart: bool = True
) -> AppliedChanges:
    """Apply RAW order rows, including late-arriving ones, to the live fact and mart.

    The state table of latest order versions is written last, so retrying a failed batch produces the same changes
    and replaying a completed one is a no-op. A retry may also include newer rows, so the fact's label records the
    months that each attempt planned to write and refresh, and the next attempt includes them.
    """
    state_table = warehouse.state_table("newest_orders", ["order_id"])
    changed_versions, metrics = checkpoint_with_metrics(
        _get_new_and_superseded_versions(incoming, state_table, warehouse.calendar),
        winners=F.count_if("arrived"),
        stored=F.collect_set("stored_month"),
        counted=F.collect_set("counted_month"),
    )
    state_version = state_table.version().number
    last_attempt = live_fact(warehouse).version().label or {}
    pending = last_attempt if last_attempt.get("after") == state_version else {}
    months = {
        kind: sorted({*metrics[kind], *pending.get(kind, [])})
        for kind in ("stored", "counted")
    }
    new_versions = changed_versions.where("arrived")
    if metrics["winners"] or not state_version:
        upsert_orders(
            warehouse,
            new_versions,
            months["stored"],
            {"after": state_version, **months},
        )
        if refresh_mart:
            refresh_months(warehouse, months["counted"])
        state_table.merge(new_versions.select(*ORDERS.raw_columns))
    was_valid = F.col("displaced_valid")
    action = (
        F.when(~is_valid_order(), "delete")
        .when(was_valid, "update")
        .otherwise("insert")
    )
    actions = new_versions.where(is_valid_order() | was_valid).select(
        "order_id", action.alias(MERGE_ACTION_COL)
    )
    return AppliedChanges(actions, months["counted"])


def reprice_orders(warehouse: Warehouse) -> None:
    """Apply price, customer and calendar changes: rewrite the stale fact partitions and recompute the mart."""
    fact = live_fact(warehouse)
    prices = _current_prices(warehouse.read_raw(PRODUCTS))
    derived_values = F.struct("gross_margin", MONTH_KEY_COL)

    def reprice(df: DataFrame) -> DataFrame:
        df = with_margin(df.withColumn("stored", derived_values), prices)
        return df.withColumn(MONTH_KEY_COL, month_key(warehouse.calendar))

    changed = reprice(fact.read()).where(derived_values != F.col("stored"))
    months = changed.agg(
        F.array_union(
            F.collect_set(MONTH_KEY_COL), F.collect_set(f"stored.{MONTH_KEY_COL}")
        )
    ).first()[0]
    repriced = reprice(fact.read(months)).select(*LIVE_FACT_COLUMNS, MONTH_KEY_COL)
    fact.replace_partitions(repriced, months, fact.version().label)
    live_mart(warehouse).replace(
        _live_kpis(
            warehouse, fact.read(), known_customers(warehouse.read_raw(CUSTOMERS))
        )
    )


def surrogate_keys(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Assign gapless surrogate keys to the staged orders in two loads, split by load time at ``since``."""
    warehouse = Warehouse.temporary(spark)
    orders = checkpoint(read_orders(spark, data_dir).select("order_id", LOADED_AT_COL))
    for load_no, batch in enumerate(_split_by_load_time(orders, since), start=1):
        assign_order_keys(warehouse, batch, load_no)
    return order_keys(warehouse).read()


def fact_orders_upsert(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Build the fact as of ``since``, upsert the later rows, and return each order with its merge action."""
    warehouse = Warehouse.temporary(spark, data_dir)
    initial, incoming = _split_by_load_time(warehouse.read_raw(ORDERS), since)
    apply_orders(warehouse, initial, refresh_mart=False)
    previous_facts = live_fact(warehouse).read()
    actions = materialize_as_parquet(
        apply_orders(warehouse, incoming, refresh_mart=False).actions
    )
    current_facts = lookup_join(
        live_fact(warehouse).read(), actions, ["order_id"]
    ).fillna({MERGE_ACTION_COL: "keep"})
    deleted_facts = previous_facts.join(
        actions.where(F.col(MERGE_ACTION_COL) == "delete"), "order_id"
    )
    return current_facts.unionByName(deleted_facts).select(
        "order_id", MERGE_ACTION_COL, *LIVE_FACT_COLUMNS[1:]
    )


def mart_kpis_refresh(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Refresh and flag only the mart months affected by order rows loaded at or after ``since``."""
    warehouse = Warehouse.temporary(spark, data_dir)
    initial, incoming = _split_by_load_time(warehouse.read_raw(ORDERS), since)
    apply_orders(warehouse, initial)
    months = apply_orders(warehouse, incoming).months
    mart = (
        live_mart(warehouse)
        .read()
        .withColumn("refreshed", F.col(MONTH_KEY_COL).isin(*months))
    )
    return mart.drop(MONTH_KEY_COL).orderBy(*MART_SORT_COLUMNS)


def _refresh_lookup_table(
    warehouse: Warehouse,
    name: str,
    feed: Feed,
    transform: Callable[[DataFrame], DataFrame],
) -> Table:
    """Refresh and return a small lookup table with one row per feed key, merging only RAW rows past its watermark."""
    table = warehouse.state_table(name, [feed.key])
    raw = warehouse.raw(feed)
    label = table.version().label
    watermark = datetime.fromisoformat(label) if label else datetime.min
    if not label or watermark < (raw.newest_stamp() or datetime.min):
        new_rows = raw.read().where(
            F.col(LOADED_AT_COL) > timestamp_ntz_literal(watermark)
        )
        table.merge(
            transform(new_rows),
            new_rows.agg(F.max(LOADED_AT_COL).cast("string")).first()[0],
        )
    return table


def _current_prices(raw_products: DataFrame) -> DataFrame:
    return get_current_products(raw_products).select("product_id", "unit_price")


def _live_kpis(
    warehouse: Warehouse, facts: DataFrame, customers: DataFrame
) -> DataFrame:
    return build_monthly_kpis_by_id(facts, customers, warehouse.calendar).withColumn(
        MONTH_KEY_COL, kpi_month_key()
    )


def _get_new_and_superseded_versions(
    incoming: DataFrame, state_table: Table, calendar: Calendar
) -> DataFrame:
    """Return the incoming rows that become their order's latest version, and the stored versions they supersede."""
    versions = newest_orders(incoming).select(
        *ORDERS.raw_columns, F.lit(True).alias("arrived")
    )
    was_valid = F.lit(False)
    if state_table.exists():
        existing = state_table.matching(incoming)
        # Each order has at most two rows here. On an exact tie the stored row ranks first, so nothing changes.
        ranking_window = Window.partitionBy("order_id").orderBy(
            *map(F.desc_nulls_first, ORDER_RANKING_COLUMNS), "arrived"
        )
        versions = (
            versions.unionByName(existing.withColumn("arrived", F.lit(False)))
            .withColumn("overtaken", F.first("arrived").over(ranking_window))
            .where("overtaken")
        )
        was_valid = F.lead(is_valid_order(), default=False).over(ranking_window)
    raw_record = F.struct(
        *ORDERS.raw_columns, "arrived", was_valid.alias("displaced_valid")
    )
    cleaned = clean_orders(versions.withColumn("as_stored", raw_record))
    month_columns = fact_partition_month(calendar).alias("stored_month"), mart_month(
        calendar
    ).alias("counted_month")
    return cleaned.select("as_stored.*", *month_columns)


def _split_by_load_time(df: DataFrame, since: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those loaded before ``since`` and the rest. A null load timestamp counts as before."""
    is_new = F.col(LOADED_AT_COL) >= timestamp_ntz_literal(since)
    return df.where(F.isnull(LOADED_AT_COL) | ~is_new), df.where(is_new)
