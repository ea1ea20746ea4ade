"""Data quality checks on landing files: schema drift and values that the load cannot parse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import read_json
from tallyhouse.operators.tallies import build_summary_rows
from tallyhouse.schemas import EVENTS, FEEDS, Feed
from tallyhouse.sources.landing import open_landing
from tallyhouse.sources.records import (
    IS_MALFORMED,
    is_missing,
    is_unreadable,
    parse_untyped_records,
)

# Maps variant types to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def profile_json_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count each top-level field and JSON type in a feed's well-formed lines, with first and last landing times."""
    json_fields = F.explode(
        read_json(F.col("line_text"), "map<string, variant>")
    ).alias("member_name", "value")
    variant_type = F.coalesce(
        F.substring_index(F.schema_of_variant("value"), "<", 1), F.lit("VOID")
    )
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    json_type = F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number"))
    return (
        lines.select("landed_at", json_fields)
        .groupBy("member_name", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("declared", F.col("member_name").isin(feed.field_names))
    )


def count_field_errors(raw_text: DataFrame, feed: Feed) -> DataFrame:
    """Count missing and unparseable values per field, and report the last file with an unparseable value.

    Field counts cover well-formed records only. Malformed JSON is counted as unreadable in a separate '(line)'
    row, or '(file)' for a feed of JSON arrays, which reports the same well-formed record count.
    """
    malformed = F.col(IS_MALFORMED)
    checks = {
        field.name: (is_missing(feed, field) & ~malformed, is_unreadable(feed, field))
        for field in feed.fields
    }
    if feed.file_format == "json":
        checks["(file)" if "file_text" in raw_text.columns else "(line)"] = (
            F.lit(False),
            malformed,
        )
    row_specs = []
    for name, (missing, unreadable) in checks.items():
        last_file = F.max(F.when(unreadable, F.col("file_name")))
        row_specs.append(
            (
                feed.name,
                name,
                *map(F.count_if, (~malformed, missing, unreadable)),
                last_file,
            )
        )
    columns = [
        "feed",
        "field_name",
        "records",
        "missing",
        "unreadable",
        "last_unreadable_file",
    ]
    return build_summary_rows(
        parse_untyped_records(raw_text, feed, with_broken_files=True),
        columns,
        row_specs,
    )


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types of landed events to detect fields that the load drops."""
    return profile_json_fields(open_landing(spark, data_dir).read(EVENTS), EVENTS)


def landing_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish values missing at the source from those the batch load cannot parse; both are null in RAW."""
    landing = open_landing(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        (count_field_errors(landing.read(feed), feed) for feed in FEEDS),
    )
