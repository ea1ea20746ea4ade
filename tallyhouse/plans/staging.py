"""Staging: one cleaned row per order, customer and web event, as views over RAW.

Staging deduplicates to the latest version before validating. A correction that makes an order invalid
therefore removes the order, with no fallback to an older version.

The rules are SQL expressions. Jobs apply them to DataFrames, and ``build_staging_sql`` uses them to define views.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalise_lower, title_case, normalise_upper
from tallyhouse.operators.newest import latest_per_key, top_per_key
from tallyhouse.schemas import CUSTOMERS, EVENTS, LOADED_AT_COL, ORDERS, Feed
from tallyhouse.sources.parquet import read_raw

# Versions of an order can share a load timestamp, so the other columns act as deterministic tiebreakers.
ORDER_RANKING_COLUMNS = [LOADED_AT_COL, *ORDERS.field_names[1:]]

STAGED_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "date_key",
    "quantity",
    "unit_price",
    "discount_pct",
    "revenue",
    "order_status",
    "shipping_region",
    "payment_method",
    LOADED_AT_COL,
]

STAGING_VIEWS = {
    "stg_orders": ORDERS,
    "stg_customers": CUSTOMERS,
    "stg_web_events": EVENTS,
}

# Keep the last delivered duplicate of an event, regardless of load order. Rows with no source file rank lowest.
_EVENT_RANKING_COLUMNS = ["file_name", "line_no", LOADED_AT_COL]

_HAS_IDS = "order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL"
_HAS_POSITIVE_MEASURES = "coalesce(revenue > 0 AND quantity > 0, false)"
_IS_VALID_ORDER = f"{_HAS_IDS} AND {_HAS_POSITIVE_MEASURES}"
_HAS_EMAIL = "customer_id IS NOT NULL AND email IS NOT NULL"

_ORDER_CLEANING_EXPRS = {
    "order_ts": "order_date",
    "order_date": "date(order_date)",
    "date_key": "year(order_date) * 10000L + month(order_date) * 100 + day(order_date)",
    "discount_pct": "coalesce(discount_pct, 0D)",
    "order_status": normalise_upper("order_status"),
    "shipping_region": normalise_upper("shipping_region"),
    "payment_method": normalise_lower("payment_method"),
}
_CUSTOMER_CLEANING_EXPRS = {
    "customer_id": "customer_id",
    "email": normalise_lower("email"),
    "first_name": title_case("first_name"),
    "last_name": title_case("last_name"),
    "full_name": f"concat({title_case('first_name')}, ' ', {title_case('last_name')})",
    "region": normalise_upper("region"),
    "segment": title_case("segment"),
    "signup_date": "date(signup_date)",
    "is_active": "coalesce(is_active, false)",
    LOADED_AT_COL: LOADED_AT_COL,
}
_EVENT_CLEANING_EXPRS = {
    "event_type": normalise_lower("event_type"),
    "device": normalise_lower("device"),
}


def has_ids() -> Column:
    return F.expr(_HAS_IDS)


def has_positive_measures() -> Column:
    return F.expr(_HAS_POSITIVE_MEASURES)


def is_valid_order() -> Column:
    """Return whether an order version passes staging validation. The result is never null."""
    return F.expr(_IS_VALID_ORDER)


def is_purchase() -> Column:
    """Return whether a cleaned web event is a purchase."""
    return F.col("event_type") == "purchase"


def newest_orders(raw_orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest RAW row, valid or not, for each combination of ``order_id`` and any ``extra_keys``."""
    ranking_cols = [
        name for name in ORDER_RANKING_COLUMNS if name in raw_orders.columns
    ]
    return latest_per_key(raw_orders, ["order_id", *extra_keys], ranking_cols)


def clean_orders(df: DataFrame) -> DataFrame:
    """Normalise the dates and codes of RAW order rows. The full order timestamp is preserved in ``order_ts``."""
    missing_cols = set(ORDERS.field_names) - set(df.columns)
    return df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in _ORDER_CLEANING_EXPRS.items()
            if name not in missing_cols
        }
    )


def drop_fields_after(raw_orders: DataFrame, last_field: str) -> DataFrame:
    """Prune the fields after ``last_field``, which Spark would otherwise read and shuffle only as tiebreakers.

    They only break ties between rows that are equal in all preceding fields, so the retained values are unaffected.
    """
    return raw_orders.drop(
        *ORDERS.field_names[ORDERS.field_names.index(last_field) + 1 :]
    )


def get_valid_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the latest version of each order if it is valid, cleaned and including ``order_ts``."""
    return clean_orders(newest_orders(raw_orders).where(is_valid_order()))


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Build the DataFrame for the ``stg_orders`` view."""
    return get_valid_orders(raw_orders).select(*STAGED_ORDER_COLUMNS)


def clean_customers(df: DataFrame) -> DataFrame:
    """Normalise RAW customer rows, and drop those without an id or an email."""
    return df.where(_HAS_EMAIL).selectExpr(
        *(f"{expr} AS {name}" for name, expr in _CUSTOMER_CLEANING_EXPRS.items())
    )


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Build the DataFrame for the ``stg_customers`` view."""
    return clean_customers(
        latest_per_key(raw_customers, ["customer_id"], [LOADED_AT_COL])
    )


def clean_events(df: DataFrame) -> DataFrame:
    """Normalise the codes of RAW web events."""
    return df.withColumns(
        {name: F.expr(expr) for name, expr in _EVENT_CLEANING_EXPRS.items()}
    )


def get_latest_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate RAW events, keeping the latest by source file and line if available, otherwise by load time."""
    order_by = [
        F.desc(name) for name in _EVENT_RANKING_COLUMNS if name in raw_events.columns
    ]
    return top_per_key(raw_events, ["event_id"], order_by, 1, "_rank").drop(
        "_rank", "file_name", "line_no"
    )


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Build the DataFrame for the ``stg_web_events`` view."""
    return clean_events(get_latest_events(raw_events))


def build_staging_sql(feed: Feed, raw_query: str) -> str:
    """Build the SQL for a feed's staging view on top of ``raw_query``, which selects its loaded rows."""
    ranking_cols, null_order, condition, columns, cleaning_exprs = {
        ORDERS: (
            ORDER_RANKING_COLUMNS,
            "FIRST",
            _IS_VALID_ORDER,
            STAGED_ORDER_COLUMNS,
            _ORDER_CLEANING_EXPRS,
        ),
        CUSTOMERS: (
            [LOADED_AT_COL],
            "FIRST",
            _HAS_EMAIL,
            _CUSTOMER_CLEANING_EXPRS,
            _CUSTOMER_CLEANING_EXPRS,
        ),
        EVENTS: (
            _EVENT_RANKING_COLUMNS,
            "LAST",
            "true",
            EVENTS.raw_columns,
            _EVENT_CLEANING_EXPRS,
        ),
    }[feed]
    order_by = ", ".join(f"{name} DESC NULLS {null_order}" for name in ranking_cols)
    rank_expr = f"row_number() OVER (PARTITION BY xxhash64({feed.key}), {feed.key} ORDER BY {order_by})"
    select_list = ", ".join(
        f"{cleaning_exprs.get(name, name)} AS {name}" for name in columns
    )
    return f"SELECT {select_list} FROM (SELECT *, {rank_expr} AS _rank FROM ({raw_query})) WHERE _rank = 1 AND {condition}"


def read_orders(
    spark: SparkSession, data_dir: str, up_to: str = "order_status"
) -> DataFrame:
    """Read valid orders from ``data_dir``, keeping fields through ``up_to`` (``order_status`` or a later field)."""
    return get_valid_orders(drop_fields_after(read_raw(spark, data_dir, ORDERS), up_to))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the web events in ``data_dir``."""
    return stage_events(read_raw(spark, data_dir, EVENTS, with_places=True))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of each order's latest version, if it is valid, with normalised dates and codes."""
    return _register_view(stage_orders(read_raw(spark, data_dir, ORDERS)), "stg_orders")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of each customer's latest row, if it has an email, with normalised names and codes."""
    return _register_view(
        stage_customers(read_raw(spark, data_dir, CUSTOMERS)), "stg_customers"
    )


def stg_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of web events, deduplicated to the latest row per event, with normalised codes."""
    return _register_view(read_events(spark, data_dir), "stg_web_events")


def _register_view(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
