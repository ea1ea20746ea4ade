"""Test data builders. All names, addresses and malformed files are synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.repairs import REPAIRS_SCHEMA
from tallyhouse.schemas import CUSTOMERS, EVENTS, FEEDS, ORDERS, PRODUCTS, Feed
from tallyhouse.sources.landing import FILES_SCHEMA, LINES_SCHEMA

NOON = datetime(2024, 5, 15, 12)

SCHEMAS = {
    **{feed.raw_table: feed.raw_schema for feed in FEEDS},
    **{
        f"landing_{feed.name}": FILES_SCHEMA if feed == CUSTOMERS else LINES_SCHEMA
        for feed in FEEDS
    },
    "order_repairs": REPAIRS_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def after_noon(**elapsed: float) -> datetime:
    return NOON + timedelta(**elapsed)


def order(order_id: str = "O1", **overrides: object) -> dict:
    defaults = ["C1", "P1", NOON, 1, 10.0, 0.0, 10.0, "shipped", "Europe", "card", NOON]
    return _build_raw_row(ORDERS, [order_id, *defaults], overrides)


def product(product_id: str = "P1", **overrides: object) -> dict:
    return _build_raw_row(
        PRODUCTS,
        [product_id, "Tent", "Camping", "Tents", 10.0, "Budget", True, "V1", NOON],
        overrides,
    )


def customer(customer_id: str = "C1", **overrides: object) -> dict:
    defaults = [
        f"{customer_id}@shop.example",
        "Ada",
        "Zu",
        "Europe",
        "New",
        NOON,
        True,
        NOON,
    ]
    return _build_raw_row(CUSTOMERS, [customer_id, *defaults], overrides)


def event(event_id: str = "E1", **overrides: object) -> dict:
    return _build_raw_row(
        EVENTS,
        [event_id, "C1", "P1", "page_view", NOON, "S1", "mobile", "/", NOON],
        overrides,
    )


def create_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    columns = (column.split() for column in schema.split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    rows = (
        row if isinstance(row, Mapping) else dict(zip(column_names, row))
        for row in rows
    )
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet part file to a table in the data directory."""
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[table_name]),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all nine tables to the data directory and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def csv_line(values: Iterable[object], quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
    ).writerow(values)
    return buffer.getvalue()


def order_line(row: Mapping) -> str:
    return csv_line(row[name] for name in ORDERS.field_names)


def build_landing_rows(
    file_name: str, lines: Iterable[str], landed_at: datetime = datetime(2025, 1, 2)
) -> list[dict]:
    """Build one landing table row for each line of a file."""
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": landed_at,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def write_landing_files(data_dir: str, landing_dir: Path) -> str:
    """Reconstruct the source files from the landing tables in the data directory."""
    for feed in FEEDS:
        (landing_dir / feed.name).mkdir(parents=True)
        lines_by_file: dict[str, list[str]] = {}
        for row in sorted(
            read_table(data_dir, f"landing_{feed.name}"),
            key=lambda row: row.get("line_no", 0),
        ):
            lines_by_file.setdefault(row["file_name"], []).append(
                row.get("file_text", row.get("line_text"))
            )
        for name, lines in lines_by_file.items():
            (landing_dir / feed.name / name).write_text(
                "\n".join(lines) + "\n", encoding="utf-8"
            )
    return str(landing_dir)


def build_overflow_tables() -> dict[str, list[dict]]:
    """Build tables with a duplicated normal order and, in later months, orders whose cents overflow a long."""
    orders = [
        order("usual"),
        order("usual"),
        order("huge", order_date=after_noon(days=31), revenue=1e17),
        order("absurd", order_date=after_noon(days=62), revenue=1e300, product_id="P3"),
        order(
            "costly",
            order_date=after_noon(days=93),
            quantity=2 * 10**9,
            unit_price=1e18,
            product_id="P2",
        ),
    ]
    products = [product(), product("P2", unit_price=1e10), product("P3")]
    return {
        "raw_orders": orders,
        "raw_products": products,
        "raw_customers": [customer()],
        "raw_web_events": [event()],
    }


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build tables with nulls, ties, duplicates, boundary values and skew (each hot key gets a third of the rows)."""
    generator = _EdgeCaseRowGenerator(seed)
    rows_by_feed = {
        ORDERS: [generator.order() for _ in range(1200)],
        PRODUCTS: [generator.product() for _ in range(240)],
        CUSTOMERS: [generator.customer() for _ in range(300)],
        EVENTS: [generator.event() for _ in range(1800)],
    }
    tables = {}
    for feed, rows in rows_by_feed.items():
        if feed != ORDERS:
            # In every feed except orders, rows with the same key and load timestamp are exact duplicates.
            rows = list(
                {(row[feed.key], row["_loaded_at"]): row for row in rows}.values()
            )
        tables[feed.raw_table] = rows + rows[::9] + rows[:1] * 40
        generator.random.shuffle(tables[feed.raw_table])
    return {
        **tables,
        "landing_orders": generator.csv_files(ORDERS, generator.order),
        "landing_products": generator.csv_files(PRODUCTS, generator.product),
        "landing_events": generator.event_files(),
        "landing_customers": generator.customer_files(),
    }


def build_high_cardinality_tables() -> dict[str, list[dict]]:
    """Build tables whose cardinality within one month exceeds the capacity of every sketch."""
    orders = [
        order(f"O{n}", customer_id=f"C{n % 30_011}", revenue=(n * n % 99_991 + 1) / 100)
        for n in range(60_000)
    ]
    events = [
        event(
            f"E{n}",
            customer_id=f"C{n}",
            event_ts=after_noon(minutes=n),
            page_url=f"/{n if n % 3 else math.isqrt(n)}",
        )
        for n in range(60_000)
    ]
    return {"raw_orders": orders, "raw_web_events": events}


def _build_raw_row(feed: Feed, defaults: list, overrides: Mapping) -> dict:
    assert overrides.keys() <= set(feed.raw_columns)
    return {**dict(zip(feed.raw_columns, defaults, strict=True)), **overrides}


class _EdgeCaseRowGenerator:
    # Timestamps cluster around the calendar bounds, a month-end close, the split dates and both DST transitions.
    ANCHORS = [
        datetime(2023, 1, 1),
        datetime(2023, 11, 5, 6),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 7, 1),
        datetime(2024, 12, 1),
        datetime(2025, 10, 2),
        datetime(2026, 1, 1),
    ]
    ODD_TEXT = {
        "int": ["+7", "007", "2147483648", "1.0", " 1", "1e1", "two", "٣"],
        "double": [
            "1e2",
            "+.5",
            "5.",
            "2.5E-1",
            "NaN",
            "Infinity",
            "1e999",
            "12d",
            "0x10",
            " 1",
            "1,5",
            "-",
            ".",
        ],
        "timestamp_ntz": [
            "2025-02-30",
            "2025-01-05",
            "2025-01-05T24:00:00",
            "2025-01-05T23:59:60",
            "2025-01-01T01:00:00+05:30",
            "2025-01-31 23:30:00.000001-00:45",
            "2024-03-10T02:30:00Z",
            "2025-01-05T10:00:00.1234567",
            "2025-1-5",
            "2025-01-05Z",
            "2025-01-05T10:00",
            "2025",
            "now",
        ],
        "boolean": ["TRUE", "true", " true", "1", "yes"],
        "string": [
            "",
            " ",
            'a "b", c',
            "back\\slash\\",
            "#1",
            "😀" * 20,
            "x" * 21,
            "y" * 51,
            "null",
        ],
    }

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values: object) -> object:
        return self.random.choice(values)

    def maybe(self, value: object) -> object:
        return None if self.random.random() < 0.05 else value

    def id(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality)}"

    def code(self, *values: str) -> str | None:
        value = self.pick(*values)
        return self.maybe(
            self.pick(
                *[value] * 12,
                value.upper(),
                f" {value.lower()}  ",
                f"{value}\t",
                f"{value}\xa0",
            )
        )

    def time(self) -> datetime:
        offset = timedelta(
            days=self.pick(-7, 0, 0, 0, 7), minutes=10 * self.random.randint(-6, 6)
        )
        return (
            self.pick(*self.ANCHORS)
            + offset
            + timedelta(microseconds=self.pick(-1, 0, 0, 0, 0, 1))
        )

    def price(self) -> float | None:
        return self.maybe(
            self.pick(0.0, 0.01, 1.05, 29.99, 30.0, 149.99, 150.0, 999.99)
        )

    def order(self) -> dict:
        return order(
            self.id("O", 600),
            customer_id=self.maybe(self.id("C", 70)),
            product_id=self.maybe(self.pick(*[self.id("P", 34)] * 20, "UNKNOWN", "p1")),
            order_date=self.maybe(self.time()),
            quantity=self.maybe(self.pick(1, 1, 1, 1, 2, 2, 3, 40, 0, -1)),
            unit_price=self.price(),
            discount_pct=self.maybe(self.pick(0.0, 0.0, 0.05, 0.5, 1.0, -0.1, 25.0)),
            revenue=self.maybe(
                self.pick(
                    0.01, 1.06, 1.07, 30.0, 30.0, 59.98, 150.0, 12345.67, 0.0, -5.0
                )
            ),
            order_status=self.code(
                "shipped",
                "shipped",
                "completed",
                "completed",
                "returned",
                "cancelled",
                "",
            ),
            shipping_region=self.code(
                "North America", "Latin America", "Europe", "Asia Pacific", "Moon"
            ),
            payment_method=self.code("card", "wallet", "z" * 31),
            _loaded_at=self.maybe(self.pick(self.time(), self.pick(*self.ANCHORS))),
        )

    def product(self) -> dict:
        return product(
            self.pick(*[self.id("P", 30)] * 30, "UNKNOWN"),
            category=self.code("Camping", "Camping", "Décor", "😀", "ｱ"),
            unit_price=self.pick(30.0, self.price()),
            price_tier=self.maybe(self.pick("Mid", "Mid", "Mid", "Budget", "premium")),
            in_stock=self.pick(True, False),
            supplier_id=self.maybe(self.pick("V1", "V1", "V1", "V2")),
            _loaded_at=self.time(),
        )

    def customer(self) -> dict:
        customer_id = self.id("C", 60)
        invalid_emails = [
            "",
            "none",
            "@a.example",
            "a@@b.example",
            "a@b",
            "a@b..example",
            "a\x0bb@c.example",
            "é" * 201,
        ]
        own_email = f"{customer_id}@shop.example"
        shared_email = f" c{self.random.randrange(60)}@SHOP.example"
        return customer(
            customer_id,
            email=self.maybe(
                self.pick(
                    own_email,
                    own_email,
                    own_email,
                    own_email,
                    shared_email,
                    self.pick(*invalid_emails),
                )
            ),
            first_name=self.code(
                "ada", "ada", "ada", "éric-élan", "o'zu", "a.b/c&d_e,f;g:h  i", ""
            ),
            segment=self.code("New", "New", "at-risk", "VIP"),
            is_active=self.pick(True, True, True, True, False, None),
            _loaded_at=self.time(),
        )

    def event(self) -> dict:
        return event(
            self.id("E", 2500),
            customer_id=self.maybe(self.id("C", 70)),
            product_id=self.pick("UNKNOWN", *[self.id("P", 34)] * 4),
            event_type=self.code(
                "page_view",
                "page_view",
                "search",
                "add_to_cart",
                "checkout_start",
                "purchase",
            ),
            event_ts=self.maybe(self.time()),
            session_id=self.maybe(self.id("S", 60)),
            device=self.code("mobile", "desktop", ""),
            page_url=self.maybe(self.pick("/", "/basket", "/item", "/?q=" + "q" * 500)),
            _loaded_at=self.time(),
        )

    def record(self, feed: Feed, row: dict) -> dict:
        """Convert a row to a source record, occasionally injecting a null or edge-case value."""
        values = {
            name: (
                row[name].isoformat() if isinstance(row[name], datetime) else row[name]
            )
            for name in row
        }
        return {
            f.name: (
                self.pick(None, *self.ODD_TEXT[f.type])
                if self.random.random() < 0.08
                else values[f.name]
            )
            for f in feed.fields
        }

    def csv_files(self, feed: Feed, make_row) -> list[dict]:
        def generate_line() -> str:
            values = list(self.record(feed, make_row()).values())
            values = self.pick(
                *[values] * 20,
                values[:-1],
                values[:2],
                [*values, ""],
                [*values, "x", "y"],
            )
            return self.pick(
                *[csv_line(values, self.pick(False, False, True))] * 30,
                "",
                "  ",
                "\t",
                "-- junk --",
            )

        header = csv_line(feed.field_names)
        files = {
            f"{name}.csv": [header, *(generate_line() for _ in range(150))]
            for name in ("a 1", "B+2", "c%3", "é")
        }
        files["header_only.csv"] = [header]
        return [
            row
            for name, lines in files.items()
            for row in build_landing_rows(name, lines, self.time())
        ]

    def json_object(self, feed: Feed, row: dict) -> dict:
        extra = self.pick(
            {},
            {},
            {"Event_ID": 1},
            {"n": 1.5},
            {"n": "1.5"},
            {"n": [{"m": 1}]},
            {"n": {feed.key: "x"}},
        )
        members = [
            pair
            for pair in {**self.record(feed, row), **extra, "": False}.items()
            if self.maybe(pair)
        ]
        return dict(self.random.sample(members, len(members)))

    def damaged(self, text: str) -> list[str]:
        return [
            text[:-1],
            text + " junk",
            text + text,
            text + ",",
            f"[{text}]",
            text.replace('"', "'"),
            "null",
            "7",
        ]

    def event_files(self) -> list[dict]:
        def generate_line() -> str:
            text = json.dumps(
                self.json_object(EVENTS, self.event()),
                ensure_ascii=self.pick(True, False),
            )
            return self.pick(
                *[text] * 40, f" {text} ", "{}", "", " ", *self.damaged(text)
            )

        files = {
            f"{name}.json": [generate_line() for _ in range(150)]
            for name in ("a", "B", "c")
        }
        return [
            row
            for name, lines in files.items()
            for row in build_landing_rows(name, lines, self.time())
        ]

    def customer_files(self) -> list[dict]:
        def generate_json() -> str:
            records = [self.json_object(CUSTOMERS, self.customer()) for _ in range(12)]
            return json.dumps(records, indent=self.pick(None, 2))

        invalid_shapes = [
            '[{"customer_id": "X"}, null]',
            '[{"customer_id": "X"}, 1]',
            '{"customer_id": "X"}',
        ]
        payloads = [
            *(generate_json() for _ in range(8)),
            *self.damaged(generate_json()),
            *invalid_shapes,
            "[]",
            "[{}]",
            "",
        ]
        return [
            {"file_name": f"{n:02}.json", "landed_at": NOON, "file_text": text}
            for n, text in enumerate(payloads)
        ]
