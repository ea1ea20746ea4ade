"""Read the tables in a corpus directory and materialise intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import session_settings
from tallyhouse.sources.parquet import table_path
from tallyhouse.storage.scratch import materialize_as_parquet

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and let Spark clean up its shuffle files immediately."""
    with session_settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize_as_parquet(df)
