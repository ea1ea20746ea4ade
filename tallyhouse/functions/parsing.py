"""Strict parsers for raw input text. Malformed values become null instead of raising an error.

A plain cast is too lenient for files from other systems: it accepts ``'NaN'`` and ``'12d'`` as numbers and
``'2025'`` as a timestamp, and drops a timestamp's UTC offset instead of applying it.
"""

import json
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DAY = r"\d{4}-\d\d-\d\d"
_CLOCK = rf"[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?"
_UTC_TIME_PATTERN = rf"\A{_DAY}(?:{_CLOCK}Z?)?\z"
_OFFSET_TIME_PATTERN = rf"\A{_DAY}{_CLOCK}[+-]{_HOUR_MINUTE_PATTERN}\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def read_number(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and exponent as a finite double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def read_flag(text: Column) -> Column:
    """Parse a boolean: true for ``true`` (case-insensitive), false for any other text."""
    return F.lower(text) == "true"


def read_time(text: Column) -> Column:
    """Parse an ISO date, with an optional time of day and offset, as a UTC timestamp."""
    local_time = F.left(text, F.length(text) - len("+HH:mm"))
    offset = F.right(text, F.lit(len("+HH:mm")))
    utc_time = local_time.try_cast("timestamp_ntz") - offset.try_cast(
        "interval hour to minute"
    )
    return F.when(text.rlike(_UTC_TIME_PATTERN), text.try_cast("timestamp_ntz")).when(
        text.rlike(_OFFSET_TIME_PATTERN), utc_time
    )


def read_json(text: Column, schema_ddl: str) -> Column:
    """Parse the text as exactly one JSON value with the given schema; return null for anything else.

    The schema must be a map, a struct whose first field is a string, or an array of either. ``from_json`` ignores
    trailing content after the first value. To detect it, the text is parsed as the first of two array elements.
    The second must be a random sentinel, which input that closes the array early cannot forge.
    """
    schema = DataType.fromDDL(schema_ddl)
    sentinel = uuid4().hex
    is_array = isinstance(schema, ArrayType)
    record_type = schema.elementType if is_array else schema
    sentinel_field = (
        record_type.names[0] if isinstance(record_type, StructType) else "marker"
    )
    sentinel_json = json.dumps(
        [{sentinel_field: sentinel}] if is_array else {sentinel_field: sentinel}
    )

    def extract_if_sentinel_matches(pair: Column) -> Column:
        sentinel_record = F.get(F.get(pair, 1), 0) if is_array else F.get(pair, 1)
        return F.when(
            sentinel_record[sentinel_field].try_cast("string") == sentinel,
            F.get(pair, 0),
        )

    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel_json}]")),
        f"array<{schema_ddl}>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(F.array(parsed), extract_if_sentinel_matches)[0]
