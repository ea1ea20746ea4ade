"""Row-by-row reference implementation of the ingestion rules, using standard library parsers to verify the loads."""

import csv
import json
import math
import re
from datetime import UTC, datetime
from itertools import groupby

from tallyhouse.schemas import CUSTOMERS, ORDERS, Feed
from tests.shop import read_table


def read_records(data_dir: str, feed: Feed) -> list[dict]:
    return [
        record
        for records in read_records_by_file(data_dir, feed).values()
        for record in records
    ]


def read_records_by_file(data_dir: str, feed: Feed) -> dict[str, list[dict]]:
    """Return typed records per file, in delivery order.

    A malformed JSON line produces a record with no parsed values; a malformed file produces no records.
    """
    return {
        file_name: [
            _cast_record(raw_record or {}, feed)
            for raw_record in raw_records
            if raw_record is not None or feed != CUSTOMERS
        ]
        for file_name, raw_records in read_untyped_records_by_file(
            data_dir, feed
        ).items()
    }


def read_untyped_records_by_file(
    data_dir: str, feed: Feed
) -> dict[str, list[dict | None]]:
    """Return untyped records per file, in delivery order, with None for each malformed JSON line or file."""
    rows = read_table(data_dir, f"landing_{feed.name}")
    rows.sort(key=lambda row: (row["file_name"], row.get("line_no")))
    return {
        file_name: _parse_untyped_records(list(file_rows), feed)
        for file_name, file_rows in groupby(rows, lambda row: row["file_name"])
    }


def filter_valid_records(records: list[dict], feed: Feed) -> list[dict]:
    return [
        r
        for r in records
        if r[feed.key] is not None and (feed != ORDERS or (r["revenue"] or 0) > 0)
    ]


def expected_batch_records(data_dir: str, feed: Feed) -> list[dict]:
    return list(
        {
            record[feed.key]: record
            for record in filter_valid_records(read_records(data_dir, feed), feed)
        }.values()
    )


def expected_streamed_orders(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Return the accepted order records, with their landing timestamps, and the rejected lines."""
    accepted, rejected = [], []
    for line in filter(_is_csv_record, read_table(data_dir, "landing_orders")):
        landed_at, (record, reason) = line.pop("landed_at"), validate_order_line(
            line["line_text"]
        )
        if reason:
            rejected.append({**line, "reason": reason})
        else:
            accepted.append({**record, "_loaded_at": landed_at})
    return accepted, rejected


def validate_order_line(line_text: str) -> tuple[dict, str | None]:
    """Return the line's typed record and its first rejection reason, which is None for a valid line."""
    fields = _parse_csv_fields(line_text)
    raw_record = dict(zip(ORDERS.field_names, fields))
    record = _cast_record(raw_record, ORDERS)
    failed_casts = {
        name
        for name in raw_record
        if raw_record[name] is not None and record[name] is None
    }
    violations = {
        "field_count": len(fields) != len(ORDERS.fields),
        "missing_key": record["order_id"] is None,
        "bad_number": failed_casts - {"order_date"},
        "bad_timestamp": failed_casts,
        "too_long": any(
            len(record[f.name] or "") > f.max_length for f in ORDERS.text_fields
        ),
    }
    return record, next(
        (reason for reason, violated in violations.items() if violated), None
    )


def _parse_untyped_records(rows: list[dict], feed: Feed) -> list[dict | None]:
    if feed == CUSTOMERS:
        array = _parse_json(rows[0]["file_text"], list)
        return (
            array
            if array is not None and all(isinstance(item, dict) for item in array)
            else [None]
        )
    if feed.file_format == "json":
        return [
            _parse_json(row["line_text"], dict)
            for row in rows
            if row["line_text"].strip(" ")
        ]
    return [
        dict(zip(feed.field_names, _parse_csv_fields(row["line_text"])))
        for row in filter(_is_csv_record, rows)
    ]


def _is_csv_record(line: dict) -> bool:
    return line["line_no"] > 1 and bool(line["line_text"].strip(" "))


def _parse_csv_fields(line_text: str) -> list[str | None]:
    return [field or None for field in next(csv.reader([line_text]))]


def _parse_json(text: str, expected_type: type) -> dict | list | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def _cast_record(raw_record: dict, feed: Feed) -> dict:
    record = {}
    for field in feed.fields:
        value = raw_record.get(field.name)
        if field.type == "boolean" and feed.file_format == "csv":
            value = (value or "").lower() == "true"
        elif field.type == "boolean":
            value = value if isinstance(value, bool) else None
        elif value is not None and field.type != "string":
            value = _read(value, field.type)
        record[field.name] = field.default if value is None else value
    return record


def _read(text: str, data_type: str) -> object:
    try:
        if data_type == "int":
            return (
                int(text)
                if set(text) <= set("+-0123456789") and -(2**31) <= int(text) < 2**31
                else None
            )
        if data_type == "double":
            return (
                float(text)
                if set(text) <= set("+-.eE0123456789") and math.isfinite(float(text))
                else None
            )
        if not re.fullmatch(
            r"9999-99-99([T ]99:99:99(\.9{1,6})?(Z|[+-]99:99)?)?",
            re.sub("[0-9]", "9", text),
        ):
            return None
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
    except ValueError:
        return None
