"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.storage.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = _create_temp_dir(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted on application exit."""
    return _create_temp_dir(spark, get_checkpoint_dir(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute the given aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and count its rows in the same pass."""
    rows, metrics = checkpoint_with_metrics(rows, count=F.count("*"))
    return rows, metrics["count"]


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write the DataFrame as Parquet and read it back.

    A checkpoint inherits the size estimate of its original plan, which is far too high after an aggregation
    and grows without bound over repeated joins. Parquet files have a known size, so Spark can broadcast small
    results. Unlike a checkpoint, the files remain until application exit, making this unsuitable for streaming.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be collected by the next action on the DataFrame.

    Call this after the last shuffle: Spark only avoids double-counting retried tasks in a job's final stage.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    temp_dir = Folder(spark, f"{parent_dir}/tallyhouse-{uuid4().hex}")
    temp_dir.create_temporary()
    return temp_dir.path
