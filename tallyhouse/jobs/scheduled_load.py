"""Scheduled batch load: each run ingests only unprocessed files and records them in the load history."""

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.jobs.batch_load import is_valid_record, load_feed
from tallyhouse.jobs.transform import publish_staging
from tallyhouse.plans.staging import STAGING_VIEWS
from tallyhouse.schemas import FEEDS, Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import Landing, LandingTables
from tallyhouse.sources.parquet import create_names_df
from tallyhouse.sources.records import parse_records
from tallyhouse.storage.loads import AppendTable
from tallyhouse.storage.warehouse import Warehouse

_COUNTS_SCHEMA = "records_read bigint, records_invalid bigint, records_repeated bigint, rows_loaded bigint"


def load_history(warehouse: Warehouse) -> AppendTable:
    """Return the load history table: one row per loaded file, with its run number and record counts."""
    return warehouse.state_log(
        "load_history",
        f"table_name string, file_name string, run_no int, {_COUNTS_SCHEMA}",
    )


def run_scheduled_load(landing: Landing, warehouse: Warehouse) -> int:
    """Load the new files of all feeds, regardless of arrival time or file name, and return the run number.

    The history is written last. If a run fails before that, the next call resumes it with the same run number.
    """
    history = load_history(warehouse)
    run_no = history.receipts("rows_written bigint").count() + 1
    file_stats = run_concurrently(
        warehouse.spark,
        *(
            partial(_load_feed_with_file_stats, landing, warehouse, feed, run_no)
            for feed in FEEDS
        ),
    )
    history.append(reduce(DataFrame.union, file_stats).repartition(1), _load_id(run_no))
    return run_no


def scheduled_ingest(
    spark: SparkSession,
    data_dir: str,
    late: tuple[datetime, datetime] = (datetime(2025, 2, 1), datetime(2025, 3, 1)),
) -> DataFrame:
    """Replay the landed files in three runs, with the ``late`` period arriving last, and return the load history.

    ``staged_rows`` is the row count of the feed's staging view, read from a separate session right after each run.
    """
    warehouse = Warehouse.temporary(spark)
    reader_session = spark.newSession()
    publish_staging(Warehouse(reader_session, warehouse.root.path))
    before_period = F.col("landed_at") < timestamp_ntz_literal(late[0])
    after_period = F.col("landed_at") >= timestamp_ntz_literal(late[1])
    staged_rows = F.lit(None).cast("bigint")
    for is_visible in (before_period, before_period | after_period, F.lit(True)):
        run_no = run_scheduled_load(
            replace(LandingTables(spark, data_dir), visible=is_visible), warehouse
        )
        counts = run_concurrently(
            reader_session,
            *(
                lambda view=view: reader_session.table(view).count()
                for view in STAGING_VIEWS
            ),
        )
        for feed, count in zip(STAGING_VIEWS.values(), counts):
            matches_feed_run = (F.col("table_name") == feed.raw_table) & (
                F.col("run_no") == run_no
            )
            staged_rows = F.when(matches_feed_run, count).otherwise(staged_rows)
    return load_history(warehouse).read().withColumn("staged_rows", staged_rows)


def _load_feed_with_file_stats(
    landing: Landing, warehouse: Warehouse, feed: Feed, run_no: int
) -> DataFrame:
    """Load one feed's new files and return the record counts per file."""
    files = load_feed(landing, warehouse, feed, _load_id(run_no), new_files_only=True)[
        "files"
    ]
    validated = parse_records(landing.read(feed, files), feed).select(
        "file_name", is_valid_record(feed).alias("valid")
    )
    loaded = (
        warehouse.raw(feed)
        .read_load(_load_id(run_no))
        .select("file_name", F.lit(True).alias("loaded"))
    )
    record_flags = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [create_names_df(warehouse.spark, files, "file_name"), validated, loaded],
    )
    return record_flags.groupBy("file_name").agg(
        F.lit(feed.raw_table).alias("table_name"),
        F.lit(run_no).alias("run_no"),
        F.count("valid").alias("records_read"),
        F.count_if(~F.col("valid")).alias("records_invalid"),
        (F.count_if("valid") - F.count("loaded")).alias("records_repeated"),
        F.count("loaded").alias("rows_loaded"),
    )


def _load_id(run_no: int) -> str:
    return f"run-{run_no}"
