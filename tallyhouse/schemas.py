"""Schema definitions for the four source feeds: fields, types, length limits and defaults."""

from dataclasses import dataclass

LOADED_AT_COL = "_loaded_at"
UNKNOWN_PRODUCT_ID = "UNKNOWN"


@dataclass(frozen=True)
class Field:
    """A column in a feed. ``max_length`` is measured in characters; ``default`` replaces missing values."""

    name: str
    type: str
    max_length: int | None = None
    default: str | bool | None = None


@dataclass(frozen=True)
class Feed:
    """The schema and file format of a source feed. The first field is the business key."""

    raw_table: str
    name: str
    file_format: str
    fields: tuple[Field, ...]
    event_time: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_fields(self) -> list[Field]:
        return [field for field in self.fields if field.type == "string"]

    @property
    def raw_columns(self) -> list[str]:
        return [*self.field_names, LOADED_AT_COL]

    @property
    def raw_schema(self) -> str:
        return ", ".join(
            [
                *(f"{f.name} {f.type}" for f in self.fields),
                f"{LOADED_AT_COL} timestamp_ntz",
            ]
        )

    @property
    def loaded_schema(self) -> str:
        """The RAW schema plus lineage columns for each row's landing file and line number."""
        return f"{self.raw_schema}, file_name string, line_no bigint"


ORDERS = Feed(
    raw_table="raw_orders",
    name="orders",
    file_format="csv",
    fields=(
        Field("order_id", "string", 20),
        Field("customer_id", "string", 20),
        Field("product_id", "string", 20),
        Field("order_date", "timestamp_ntz"),
        Field("quantity", "int"),
        Field("unit_price", "double"),
        Field("discount_pct", "double"),
        Field("revenue", "double"),
        Field("order_status", "string", 20),
        Field("shipping_region", "string", 50),
        Field("payment_method", "string", 30),
    ),
    event_time="order_date",
)

PRODUCTS = Feed(
    raw_table="raw_products",
    name="products",
    file_format="csv",
    fields=(
        Field("product_id", "string", 20),
        Field("product_name", "string", 200),
        Field("category", "string", 50),
        Field("sub_category", "string", 100),
        Field("unit_price", "double"),
        Field("price_tier", "string", 20),
        Field("in_stock", "boolean", default=False),
        Field("supplier_id", "string", 20),
    ),
)

CUSTOMERS = Feed(
    raw_table="raw_customers",
    name="customers",
    file_format="json",
    fields=(
        Field("customer_id", "string", 20),
        Field("email", "string", 200),
        Field("first_name", "string", 100),
        Field("last_name", "string", 100),
        Field("region", "string", 50),
        Field("segment", "string", 20),
        Field("signup_date", "timestamp_ntz"),
        Field("is_active", "boolean"),
    ),
)

EVENTS = Feed(
    raw_table="raw_web_events",
    name="events",
    file_format="json",
    fields=(
        Field("event_id", "string", 50),
        Field("customer_id", "string", 20),
        Field("product_id", "string", 20, default=UNKNOWN_PRODUCT_ID),
        Field("event_type", "string", 30),
        Field("event_ts", "timestamp_ntz"),
        Field("session_id", "string", 20),
        Field("device", "string", 20),
        Field("page_url", "string", 500),
    ),
    event_time="event_ts",
)

FEEDS = (ORDERS, PRODUCTS, CUSTOMERS, EVENTS)
