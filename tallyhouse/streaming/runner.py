"""Run streaming queries with a ``foreachBatch`` sink and resume them from their checkpoints."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import session_settings
from tallyhouse.storage.warehouse import Warehouse

# State is never evicted, so keep it on disk in RocksDB. Changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. All distinct rows are kept in state.

    Unlike ``dropDuplicates``, this aggregates map-side before the shuffle, so duplicates don't overload one task.
    In a streaming query, ``current_timestamp`` is the batch timestamp and does not change when a batch is replayed.
    """
    grouped = df.withColumn("_seen", F.current_timestamp()).groupBy(*df.columns)
    seen_df = grouped.agg(F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
    return seen_df.where(F.col("_first") == F.col("_last")).select(*df.columns)


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its batch ID.

    An interrupted batch is replayed with the same ID, which lets writers detect the replay. For stateful queries,
    writers must evaluate every batch exactly once, including replays; checkpointing the batch ensures this.
    ``every`` is the trigger interval, e.g. '1 minute'. Without it, the query processes all available data and stops.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Spark disables AQE for stateful queries; re-enable it so joins within the batch can handle skew.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, f"{query_id.result()}-{epoch_id}")

    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_progress(job_name))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    spark = df.sparkSession
    with session_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        },
    ):
        query = writer.start()
    query_id.set_result(query.id)
    return query
