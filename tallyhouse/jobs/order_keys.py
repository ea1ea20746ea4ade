"""Auto-increment surrogate keys for orders. Keys are immutable and never reused."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.ranking import with_sequential_keys
from tallyhouse.storage.scratch import checkpoint
from tallyhouse.storage.tables import Table
from tallyhouse.storage.warehouse import Warehouse


def order_keys(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "order_keys", ["order_id"], bucket_by="order_id", serial="order_key"
    )


def assign_order_keys(warehouse: Warehouse, orders: DataFrame, load_no: int) -> None:
    """Assign the next ``order_key`` to each order without one, sorted by id. Order ids must be distinct."""
    table = order_keys(warehouse)
    orders = orders.select("order_id")
    if table.exists():
        orders = checkpoint(orders)
        orders = anti_join(orders, table.matching(orders), table.keys)
    new_keys = with_sequential_keys(
        orders, ["order_id"], "order_key", after=table.version().last_serial
    )
    table.merge(new_keys.withColumn("load_no", F.lit(load_no)))
