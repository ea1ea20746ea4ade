"""Customer journey reports: visits, the checkout funnel, abandoned carts and attribution.

A guest account or crawler can be a hot key, so these reports avoid sorting all of a customer's or session's
events in one task, or joining them to all of that customer's orders. When RAW has no hot key, the
entry points pass ``skewed=False``, which returns the same rows without a checkpoint.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_of
from tallyhouse.operators.history import join_as_of, build_scd2_versions
from tallyhouse.operators.ordered import (
    OrderedRows,
    has_hot_key,
    last_non_null,
    running_sum,
)
from tallyhouse.operators.spans import (
    END,
    START,
    not_followed_within,
    aggregate_time_spans,
    sessionize_spans,
)
from tallyhouse.plans.sales import read_sales
from tallyhouse.plans.staging import is_purchase, read_events, read_orders
from tallyhouse.schemas import (
    EVENTS,
    LOADED_AT_COL,
    UNKNOWN_PRODUCT_ID,
    ORDERS,
    PRODUCTS,
)
from tallyhouse.sources.parquet import read_raw

VISIT_TIMEOUT = timedelta(minutes=30)
CART_ABANDONMENT_WINDOW = timedelta(days=7)
ATTRIBUTION_WINDOW = timedelta(days=7)
TOUCHPOINT_EVENT_TYPES = ("page_view", "search")
FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout_start", "purchase")

_CART_JOIN_KEYS = ["customer_id", "product_id"]

# Tie-break order for equal timestamps: lookback window start, then touchpoints, then the sale.
_REACH_START, _TOUCH, _SALE = range(3)


def sessionize_events(
    events: DataFrame, max_gap: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Sessionize each customer's events, starting a new visit after more than ``max_gap`` of inactivity.

    Events in the same ``max_gap``-wide time bucket always share a visit, so they are pre-aggregated before sorting.
    """
    page = F.struct("event_ts", "event_id", "page_url")
    spans = aggregate_time_spans(
        events.where(F.isnotnull("customer_id")),
        ["customer_id"],
        "event_ts",
        max_gap,
        F.count("*").alias("events"),
        F.count_if(is_purchase()).alias("purchases"),
        F.min(page).alias("entry"),
        F.max(page).alias("exit"),
    )
    return (
        sessionize_spans(spans, ["customer_id"], max_gap, "visit_no")
        .groupBy("customer_id", "visit_no")
        .agg(
            F.min(START).alias("visit_start"),
            F.max(END).alias("visit_end"),
            F.sum("events").alias("event_count"),
            F.sum("purchases").alias("purchases"),
            F.min("entry")["page_url"].alias("entry_url"),
            F.max("exit")["page_url"].alias("exit_url"),
        )
    )


def conversion_funnel(events: DataFrame, skewed: bool = True) -> DataFrame:
    """Count the sessions that reach each funnel step in order, by the month and device of their first event.

    All four steps are evaluated in one time-ordered pass. A session reaches the cart step at its first cart addition
    after a view, and the checkout step if its last checkout is at or after that time. It reaches the purchase step
    if the same holds for the last checkout followed by a purchase. Timestamp ties are broken by step order.
    """
    step = F.array_position(F.lit(list(FUNNEL_STEPS)), F.col("event_type")).alias(
        "step"
    )
    events = events.dropna(subset=["session_id", "event_ts"])
    events = events.select("session_id", "event_ts", "event_id", "device", step)
    view_ts, cart_ts, checkout_ts, purchase_ts = (
        F.when(F.col("step") == n, F.col("event_ts")) for n in (1, 2, 3, 4)
    )
    ordered_events = OrderedRows.of(
        events, ["session_id"], ["event_ts", "step"], skewed
    )
    first_cart_ts = F.min(F.when(F.isnotnull("last_view"), cart_ts))
    step_conditions = {
        "viewed": F.max(view_ts).isNotNull(),
        "carted": first_cart_ts.isNotNull(),
        "checked_out": F.max(checkout_ts) >= first_cart_ts,
        "purchased": F.max(F.when(purchase_ts.isNotNull(), F.col("last_checkout")))
        >= first_cart_ts,
    }
    return (
        ordered_events.add(
            last_view=last_non_null(view_ts), last_checkout=last_non_null(checkout_ts)
        )
        .rows.groupBy("session_id")
        .agg(
            F.min(F.struct("event_ts", "event_id", "device")).alias("first"),
            *(condition.alias(name) for name, condition in step_conditions.items()),
        )
        .groupBy(month_of("first.event_ts").alias("month_start"), "first.device")
        .agg(
            F.count("*").alias("sessions"),
            *(F.count_if(name).alias(name) for name in step_conditions),
        )
        .withColumn("conversion_rate", F.col("purchased") / F.col("sessions"))
    )


def find_abandoned_cart_additions(
    events: DataFrame,
    orders: DataFrame,
    raw_products: DataFrame,
    timeout: timedelta = CART_ABANDONMENT_WINDOW,
    skewed: bool = True,
) -> DataFrame:
    """Return cart additions with no matching order within ``timeout``, with the list price as of the event."""
    cart_additions = (
        events.where(
            (F.col("event_type") == "add_to_cart")
            & (F.col("product_id") != UNKNOWN_PRODUCT_ID)
        )
        .select("event_id", "customer_id", "product_id", "event_ts")
        .dropna(subset=["customer_id", "event_ts"])
    )
    order_events = orders.withColumnRenamed("order_ts", "event_ts")
    abandoned = not_followed_within(
        cart_additions, order_events, _CART_JOIN_KEYS, "event_ts", timeout, skewed
    )
    price_history = build_scd2_versions(
        raw_products, "product_id", LOADED_AT_COL, ["unit_price"]
    )
    return join_as_of(
        abandoned, price_history, "product_id", "event_ts"
    ).withColumnRenamed("unit_price", "list_price")


def last_touch_attribution(
    sales: DataFrame,
    events: DataFrame,
    lookback: timedelta = ATTRIBUTION_WINDOW,
    skewed: bool = True,
) -> DataFrame:
    """Return each sale with the customer's touchpoint count and last touchpoint in the ``lookback`` window.

    Each sale adds two marker rows to the customer's timeline, at the window start and at the order time. The
    difference in the running touchpoint count between them gives the count without joining sales to touchpoints.
    """
    touches = events.where(F.col("event_type").isin(*TOUCHPOINT_EVENT_TYPES)).dropna(
        subset=["customer_id", "event_ts"]
    )
    touches = touches.select(
        "customer_id",
        "event_ts",
        F.lit(_TOUCH).alias("kind"),
        "event_id",
        "event_type",
        "device",
    )
    is_sale = F.col("kind") == _SALE
    is_touch = F.col("kind") == _TOUCH
    window_markers = sales.withColumn(
        "kind", F.explode(F.lit([_REACH_START, _SALE]))
    ).select(
        "customer_id",
        F.when(is_sale, F.col("order_ts"))
        .otherwise(F.col("order_ts") - F.lit(lookback))
        .alias("event_ts"),
        "kind",
        "order_id",
        "revenue",
    )
    timeline = touches.unionByName(window_markers, allowMissingColumns=True)
    running_totals = OrderedRows.of(
        timeline, ["customer_id"], ["event_ts", "kind", "event_id"], skewed
    ).add(
        seen=running_sum(is_touch.cast("int")),
        touch=last_non_null(
            F.when(is_touch, F.struct("event_id", "event_type", "event_ts", "device"))
        ),
    )
    touch_count = F.max("seen") - F.min("seen")
    last_touch = F.when(touch_count > 0, F.max_by("touch", "kind"))
    return (
        running_totals.rows.where(~is_touch)
        .groupBy("customer_id", "order_id", "revenue")
        .agg(touch_count.alias("touch_count"), last_touch.alias("touch"))
        .select("order_id", "revenue", "touch_count", "touch.*")
    )


def web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's web visits, split by inactivity timeout, across devices and sessions."""
    return sessionize_events(read_events(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sessions convert from view to cart, checkout and purchase, by month and device."""
    skewed = has_hot_key(["session_id"], read_raw(spark, data_dir, EVENTS))
    return conversion_funnel(read_events(spark, data_dir), skewed)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart additions with no order within a week, with the product's list price at the time."""
    events = read_events(spark, data_dir)
    orders = read_orders(spark, data_dir)
    skewed = has_hot_key(
        _CART_JOIN_KEYS,
        read_raw(spark, data_dir, EVENTS),
        read_raw(spark, data_dir, ORDERS),
    )
    return find_abandoned_cart_additions(
        events, orders, read_raw(spark, data_dir, PRODUCTS), skewed=skewed
    )


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to the customer's last page view or search in the preceding week."""
    skewed = has_hot_key(
        ["customer_id"],
        read_raw(spark, data_dir, EVENTS),
        read_raw(spark, data_dir, ORDERS),
    )
    return last_touch_attribution(
        read_sales(spark, data_dir), read_events(spark, data_dir), skewed=skewed
    )
