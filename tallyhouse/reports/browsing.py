"""Product clickstream reports: out-of-stock demand, co-occurrence and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import top_cooccurring_items
from tallyhouse.operators.graphs import page_rank
from tallyhouse.operators.history import (
    VALID_FROM,
    VALID_TO,
    join_as_of,
    build_scd2_versions,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import OrderedRows, has_hot_key, lag
from tallyhouse.plans.staging import read_events
from tallyhouse.schemas import EVENTS, LOADED_AT_COL, UNKNOWN_PRODUCT_ID, PRODUCTS
from tallyhouse.sources.parquet import read_raw
from tallyhouse.storage.scratch import checkpoint

MAX_RELATED_PRODUCTS = 5


def demand_while_out_of_stock(raw_products: DataFrame, events: DataFrame) -> DataFrame:
    """Count page views, cart additions and distinct customers for each product's out-of-stock periods."""
    stockouts = checkpoint(
        build_scd2_versions(raw_products, "product_id", LOADED_AT_COL, ["in_stock"])
        .where(~F.col("in_stock"))
        .select("product_id", VALID_FROM, VALID_TO, F.col(VALID_FROM).alias("out_from"))
    )
    is_page_view = F.col("event_type") == "page_view"
    is_cart_add = F.col("event_type") == "add_to_cart"
    demand_events = _filter_product_events(events).where(is_page_view | is_cart_add)
    demand_events = demand_events.select(
        "product_id", "event_ts", "event_type", "customer_id"
    )
    demand = (
        join_as_of(demand_events, stockouts, "product_id", "event_ts")
        .where(F.isnotnull("out_from"))
        .groupBy("product_id", "out_from")
        .agg(
            F.count_if(is_page_view).alias("page_views"),
            F.count_if(is_cart_add).alias("cart_adds"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    periods = stockouts.select(
        "product_id", "out_from", F.col(VALID_TO).alias("out_to")
    )
    return lookup_join(periods, demand, ["product_id", "out_from"]).fillna(0)


def product_cooccurrence(
    events: DataFrame, limit: int = MAX_RELATED_PRODUCTS
) -> DataFrame:
    """Return each product's top co-occurring products by shared sessions, with confidence and lift."""
    basket_items = checkpoint(
        _filter_product_events(events)
        .where(F.isnotnull("session_id"))
        .select(F.col("session_id").alias("basket"), F.col("product_id").alias("item"))
        .distinct()
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()
    pairs = lookup_join(
        top_cooccurring_items(basket_items, limit),
        item_counts.toDF("item", "item_baskets"),
        ["item"],
    )
    pairs = lookup_join(
        pairs, item_counts.toDF("partner", "partner_baskets"), ["partner"]
    )
    confidence = F.col("shared") / F.col("item_baskets")
    return pairs.select(
        F.col("item").alias("product_id"),
        F.col("rank").alias("pair_rank"),
        F.col("partner").alias("other_product_id"),
        F.col("shared").alias("shared_sessions"),
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("partner_baskets")).alias("lift"),
    )


def product_page_rank(events: DataFrame, skewed: bool = True) -> DataFrame:
    """Compute each viewed product's PageRank from transitions between product pages within a session."""
    views = (
        _filter_product_events(events)
        .where(F.col("event_type") == "page_view")
        .select(
            "session_id", "event_ts", "event_id", F.col("product_id").alias("target")
        )
        .dropna(subset=["session_id", "event_ts"])
    )
    transitions = (
        OrderedRows.of(views, ["session_id"], ["event_ts", "event_id"], skewed)
        .add(source=lag("target"))
        .rows
    )
    # Keep first views and self-transitions with a null source so their product still appears as a node.
    source = F.nullif("source", "target").alias("source")
    edges = checkpoint(
        transitions.groupBy(source, "target").agg(F.count("*").alias("weight"))
    )
    edge_weight = F.when(F.isnotnull("source"), F.col("weight")).otherwise(0)
    nodes = checkpoint(
        edges.select(
            edge_weight.alias("moves"),
            F.posexplode(F.array("source", "target")).alias("inward", "node"),
        )
        .where(F.isnotnull("node"))
        .groupBy("node")
        .agg(
            F.sum(F.col("moves") * F.col("inward")).alias("moves_in"),
            F.sum(F.col("moves") * (1 - F.col("inward"))).alias("moves_out"),
        )
    )
    return page_rank(nodes, edges.where(F.isnotnull("source"))).withColumnRenamed(
        "node", "product_id"
    )


def stockout_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's out-of-stock periods and the customer demand during them."""
    return demand_while_out_of_stock(
        read_raw(spark, data_dir, PRODUCTS), read_events(spark, data_dir)
    )


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five products that most often appear in the same session as each product."""
    return product_cooccurrence(read_events(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the graph of product page transitions."""
    skewed = has_hot_key(["session_id"], read_raw(spark, data_dir, EVENTS))
    return product_page_rank(read_events(spark, data_dir), skewed)


def _filter_product_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("product_id") != UNKNOWN_PRODUCT_ID)
