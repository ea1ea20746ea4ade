"""Run full queries ahead of the tests that check them. Run sequentially, their small jobs leave most cores idle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tallyhouse.functions.times import utc_now
from tallyhouse.session import session_settings
from tests.plans import LARGE_SCALE_SETTINGS


@dataclass(frozen=True)
class Run:
    query: Callable
    data_dir: str
    started: datetime
    table: pa.Table
    finished: datetime

    @property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()


def parametrize_runs(
    *queries: Callable, on: Sequence[str] = ("sample", "awkward")
) -> pytest.MarkDecorator:
    """Parametrize the ``run`` fixture with each query on each dataset named in ``on``."""
    cases = [
        pytest.param((query, data), id=f"{data}-{query.__name__}")
        for data in on
        for query in queries
    ]
    return pytest.mark.parametrize("run", cases, indirect=True)


def execute(spark: SparkSession, query: Callable, data: str, data_dir: str) -> Run:
    """Run a query in an isolated session, applying the large-scale settings for the ``awkward`` dataset."""
    session = spark.newSession()
    with session_settings(session, LARGE_SCALE_SETTINGS if data == "awkward" else {}):
        return Run(
            query, data_dir, utc_now(), query(session, data_dir).toArrow(), utc_now()
        )
