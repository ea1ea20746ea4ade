"""Helpers to control and inspect Spark physical plans."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.history import MAX_JOINED_VERSIONS_SETTING
from tallyhouse.operators.ordered import HOT_KEY_ROWS_SETTING

# Force small datasets through the code paths for hot keys and for tables too large to broadcast.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "25",
    MAX_JOINED_VERSIONS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

UNSCALABLE_PLAN_PATTERNS = {
    "a join that pairs every two rows": r"CartesianProduct|NestedLoopJoin",
    "Python called row by row": r"BatchEvalPython",
    "Python in the data path": r"EvalPython|InPandas|InArrow",
    "a whole table sorted in one task": r"Sort \[.*\n.*Exchange SinglePartition",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_job_group_metrics(spark: SparkSession, job_group: str) -> Counter:
    """Count the rows read from files, shuffled and written by a job group's finished jobs.

    Each streaming query run has its own job group.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    metrics = Counter()
    context.listenerBus().waitUntilEmpty(120_000)
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage_data = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage_data.inputRecords(),
            rows_shuffled=stage_data.shuffleWriteRecords(),
            rows_written=stage_data.outputRecords(),
        )
    return metrics


@contextmanager
def work_of(spark: SparkSession) -> Iterator[Counter]:
    """Yield row metrics for the jobs started inside the ``with`` block. The counter is populated on exit."""
    metrics, job_group = Counter(), uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    metrics.update(get_job_group_metrics(spark, job_group))


def assert_scalable(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    for description, pattern in list(UNSCALABLE_PLAN_PATTERNS.items()):
        assert not re.search(pattern, plan), f"{description}:\n{plan}"
