"""Load repaired order lines into RAW exactly once, and keep lines that still fail validation in quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators.newest import latest_per_key
from tallyhouse.schemas import LOADED_AT_COL, ORDERS
from tallyhouse.sources.landing import LandingTables
from tallyhouse.sources.parquet import read_parquet, table_path
from tallyhouse.sources.records import FAULT, validate_csv_lines
from tallyhouse.storage.loads import AppendTable
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.ingest import rejected_orders_table, start_order_ingest

REPAIRS_SCHEMA = (
    "file_name string, line_no bigint, repaired_at timestamp_ntz, line_text string"
)

_LINE_KEY = ["file_name", "line_no"]
_OUTCOME_COLUMNS = ["outcome", FAULT, "line_text"]


def quarantine_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each quarantined line's latest outcome: 'unrepaired', or 'rejected' or 'loaded' with the repaired text."""
    originals = (
        rejected_orders_table(warehouse)
        .read()
        .withColumns({"outcome": F.lit("unrepaired"), "replay_no": F.lit(0)})
    )
    attempts = originals.unionByName(
        _repair_attempts_table(warehouse).read(), allowMissingColumns=True
    )
    return latest_per_key(attempts, _LINE_KEY, ["replay_no"]).select(
        *_LINE_KEY, *_OUTCOME_COLUMNS, *ORDERS.raw_columns
    )


def quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Return the unresolved lines with their latest text and validation error."""
    return (
        quarantine_outcomes(warehouse)
        .where(F.col("outcome") != "loaded")
        .select(*_LINE_KEY, *_OUTCOME_COLUMNS)
    )


def replay_repairs(warehouse: Warehouse, repairs: DataFrame) -> None:
    """Validate each unresolved line's latest repair with the streaming ingest rules, and load the valid ones.

    Validation results are persisted first and RAW is loaded from them, so the next replay completes an interrupted
    one with exactly the same rows. The remaining lines are written last, to the ``unresolved_orders`` table.
    """
    raw = warehouse.raw(ORDERS)
    attempts = _repair_attempts_table(warehouse)
    unresolved = warehouse.table("unresolved_orders")
    replay_no = unresolved.version().number + 1
    load_id = f"replay-{replay_no}"
    is_valid = F.isnull(FAULT)
    latest_repairs = latest_per_key(repairs, _LINE_KEY, ["repaired_at", "line_text"])
    validated = validate_csv_lines(
        latest_repairs.join(quarantined_lines(warehouse), _LINE_KEY, "left_semi"),
        ORDERS,
    )
    outcomes = validated.withColumn(
        LOADED_AT_COL, timestamp_ntz_literal(raw.next_stamp())
    ).withColumns(
        {
            "replay_no": F.lit(replay_no),
            "outcome": F.when(is_valid, "loaded").otherwise("rejected"),
            **{name: F.when(is_valid, F.col(name)) for name in ORDERS.raw_columns},
        }
    )
    attempts.append(outcomes, load_id)
    raw.append(attempts.read_load(load_id).where(is_valid), load_id)
    unresolved.replace(quarantined_lines(warehouse))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream in the landed orders, replay the submitted repairs, and return each quarantined line's outcome."""
    warehouse = Warehouse.temporary(spark)
    start_order_ingest(LandingTables(spark, data_dir), warehouse).awaitTermination()
    replay_repairs(
        warehouse,
        read_parquet(spark, REPAIRS_SCHEMA, table_path(data_dir, "order_repairs")),
    )
    return quarantine_outcomes(warehouse)


def _repair_attempts_table(warehouse: Warehouse) -> AppendTable:
    outcome_schema = ", ".join(f"{name} string" for name in _OUTCOME_COLUMNS)
    return warehouse.quarantine(
        "order_repairs", f"{ORDERS.loaded_schema}, replay_no int, {outcome_schema}"
    )
