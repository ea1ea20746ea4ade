"""Parse landed text into typed records that conform to a feed's schema.

Every record retains its source file and position. For JSON arrays, ``line_no`` is the position in the array.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import (
    read_flag,
    read_integer,
    read_json,
    read_number,
    read_time,
)
from tallyhouse.schemas import Feed, Field

FAULT, IS_MALFORMED = "reason", "is_malformed"

_PARSERS_BY_TYPE = {
    "int": read_integer,
    "double": read_number,
    "timestamp_ntz": read_time,
    "boolean": read_flag,
}
_CORRUPT_RECORD_COL = "_miscounted_line"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}
_CSV_MAX_FIELDS = 20_480


def delivery_order_columns(records: DataFrame) -> list[str]:
    """Return the columns that sort records in delivery order."""
    return [
        name
        for name in ("file_name", "line_no", "read_order")
        if name in records.columns
    ]


def parse_records(text_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse text into one typed row per record. Unparseable values and the keys of malformed records are null."""
    records = parse_untyped_records(text_df, feed)
    return records.select(*delivery_order_columns(records), *_conform_columns(feed))


def validate_csv_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate CSV records, skipping headers and blank lines.

    Each row keeps its ``line_text`` and gets a ``reason``: the first strict validation failure, or null if valid.
    """
    return validate_csv_lines(lines.where(_is_csv_record()), feed)


def validate_csv_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add typed fields and a rejection ``reason`` to every line. Blank or null lines fail the field count check."""
    return _parse_csv_fields(lines, feed).select(
        *lines.columns, _rejection_reason(feed).alias(FAULT), *_conform_columns(feed)
    )


def parse_untyped_records(
    text_df: DataFrame, feed: Feed, with_broken_files: bool = False
) -> DataFrame:
    """Parse text into one row per record without casting, matching CSV fields by position and JSON fields by name.

    JSON lines that are not objects are flagged ``is_malformed``. With ``with_broken_files``, each malformed
    JSON array file also yields one flagged row.
    """
    if feed.file_format == "csv":
        return _parse_csv_fields(text_df.where(_is_csv_record()), feed).withColumn(
            IS_MALFORMED, F.lit(False)
        )
    fields_ddl = ", ".join(
        f"{f.name}: {'variant' if f.type == 'boolean' else 'string'}"
        for f in feed.fields
    )
    if "file_text" in text_df.columns:
        records = _explode_json_arrays(
            text_df, f"struct<{fields_ddl}>", with_broken_files
        )
    else:
        records = _parse_json_lines(text_df, f"struct<{fields_ddl}>")
    return records.select(
        *delivery_order_columns(records),
        F.isnull("record").alias(IS_MALFORMED),
        "record.*",
    )


def typed_value(feed: Feed, field: Field) -> Column:
    """Convert an untyped field to its declared type, returning null if it is missing or unparseable."""
    value = F.col(field.name)
    if field.type == "boolean" and feed.file_format == "json":
        return F.when(
            F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean")
        )
    return value if field.type == "string" else _PARSERS_BY_TYPE[field.type](value)


def is_missing(feed: Feed, field: Field) -> Column:
    """Check whether an untyped field is absent or null."""
    if field.type == "boolean" and feed.file_format == "json":
        return F.isnull(field.name) | F.is_variant_null(field.name)
    return F.isnull(field.name)


def is_unreadable(feed: Feed, field: Field) -> Column:
    """Check whether an untyped field has a value that cannot be parsed as its declared type."""
    return ~is_missing(feed, field) & typed_value(feed, field).isNull()


def _conform_columns(feed: Feed) -> list[Column]:
    return [
        F.coalesce(typed_value(feed, field), F.lit(field.default)).alias(field.name)
        for field in feed.fields
    ]


def _rejection_reason(feed: Feed) -> Column:
    def has_parse_error(*types: str) -> Column:
        return reduce(
            or_,
            (
                is_unreadable(feed, field)
                for field in feed.fields
                if field.type in types
            ),
            F.lit(False),
        )

    too_long = reduce(
        or_, (F.length(field.name) > field.max_length for field in feed.text_fields)
    )
    return (
        F.when(
            F.col(_CORRUPT_RECORD_COL).isNotNull() | ~_has_text().eqNullSafe(True),
            "field_count",
        )
        .when(F.col(feed.key).isNull(), "missing_key")
        .when(has_parse_error("int", "double"), "bad_number")
        .when(has_parse_error("timestamp_ntz"), "bad_timestamp")
        .when(too_long, "too_long")
    )


def _parse_csv_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    schema = ", ".join(
        f"{name} string" for name in [*feed.field_names, _CORRUPT_RECORD_COL]
    )
    fields = F.from_csv(
        _truncate_extra_fields(F.col("line_text"), feed), schema, _CSV_OPTIONS
    )
    # ``inline`` is a generator, so it stops predicate pushdown from duplicating the parse expression.
    return lines.select("*", F.inline(F.array(fields)))


def _truncate_extra_fields(line: Column, feed: Feed) -> Column:
    """Reduce extra fields to one on lines that reach Spark's CSV column limit, which would otherwise fail the job."""
    declared_fields_pattern = rf'\A(?:(?:"[^"]*+"|[^",]++)*+,){{{len(feed.fields)}}}'
    delimiter_count = F.length(
        F.regexp_replace(line, r'(?<![^,])(?:"[^"]*+")++(?![^,])|[^,]++', "")
    )
    too_many_fields = (F.octet_length(line) >= _CSV_MAX_FIELDS - 1) & (
        delimiter_count >= _CSV_MAX_FIELDS - 1
    )
    return F.when(
        too_many_fields, F.regexp_extract(line, declared_fields_pattern, 0)
    ).otherwise(line)


def _parse_json_lines(lines: DataFrame, record_type: str) -> DataFrame:
    record = F.explode(F.array(read_json(F.col("line_text"), record_type)))
    return lines.where(_has_text()).select("*", record.alias("record"))


def _explode_json_arrays(
    files: DataFrame, record_type: str, with_broken_files: bool
) -> DataFrame:
    parsed = F.array(read_json(F.col("file_text"), f"array<{record_type}>"))
    fallback = F.array(F.lit(None)) if with_broken_files else F.array()
    objects = F.transform(
        parsed,
        lambda array: F.when(F.forall(array, F.isnotnull), array).otherwise(fallback),
    )[0]
    exploded_df = files.select(
        "file_name", F.posexplode(objects).alias("index", "record")
    )
    return exploded_df.withColumn("line_no", F.col("index").cast("bigint") + 1)


def _is_csv_record() -> Column:
    return F.coalesce(F.col("line_no") > 1, F.lit(True)) & _has_text()


def _has_text() -> Column:
    return F.trim("line_text") != ""
