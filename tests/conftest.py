import os
import random
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from statistics import mode

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import build_session, session_settings
from tests.comparing import get_spec_rows
from tests.plans import LARGE_SCALE_SETTINGS, assert_scalable
from tests.running import Run, execute
from tests.shop import (
    build_edge_case_tables,
    build_high_cardinality_tables,
    build_overflow_tables,
    read_table,
    write_tables,
)


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Move tests that wait on a background query to the end, so other tests run while the queries execute."""
    items.sort(key=lambda item: "run" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a SparkSession in a time zone with DST to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny jobs, for which the JVM's optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Performance tests look up jobs in the status tracker, possibly after many later jobs have run.
            "spark.ui.retainedJobs": "100000",
            "spark.ui.retainedStages": "100000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def only_scalable_plans(spark: SparkSession) -> Iterator[None]:
    """Assert that every DataFrame a test writes, checkpoints or collects for comparison has a scalable query plan."""

    def with_plan_check(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            assert_scalable(df)
            return action(df)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        for name in ("checkpoint", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
            )
        yield


@pytest.fixture(scope="session", autouse=True)
def started_runs(
    request: pytest.FixtureRequest, spark, only_scalable_plans
) -> Iterator[dict[tuple, Future]]:
    """Run each distinct query that the selected tests request via ``parametrize_runs`` in the background."""
    cases = dict.fromkeys(
        item.callspec.params["run"]
        for item in request.session.items
        if "run" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        case: pool.submit(
            execute, spark, *case, request.getfixturevalue(f"{case[1]}_dir")
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request: pytest.FixtureRequest, started_runs: dict[tuple, Future]) -> Run:
    return started_runs[request.param].result()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples: Path) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("crowded"), **build_high_cardinality_tables()
    )


@pytest.fixture(scope="session")
def outsized_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("outsized"), **build_overflow_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def altered_sample(tmp_path_factory, large_sample_dir):
    """Return a factory that copies the large sample, applying a transform to each order and dropping falsy results."""
    orders = get_spec_rows(large_sample_dir, "newest_orders")
    products = read_table(large_sample_dir, "raw_products")
    orders.sort(key=lambda row: row["order_id"])
    return lambda transform: write_tables(
        tmp_path_factory.mktemp("altered"),
        raw_orders=filter(None, map(transform, orders)),
        raw_products=products,
    )


@pytest.fixture(scope="session")
def opened_in_july_dir(altered_sample) -> str:
    return altered_sample(
        lambda row: (row["order_date"] or datetime.min) >= datetime(2024, 7, 5) and row
    )


@pytest.fixture(scope="session")
def opened_in_january_dir(altered_sample) -> str:
    return altered_sample(
        lambda row: (row["order_date"] or datetime.min) >= datetime(2024, 1, 5) and row
    )


@pytest.fixture(scope="session")
def lopsided_dir(altered_sample, large_sample_dir: str) -> str:
    """Write a skewed sample that reassigns a third of the orders to the top customer and a third to the top product."""
    rng = random.Random(0)
    orders = read_table(large_sample_dir, "raw_orders")
    hot_keys = {
        key: mode(row[key] for row in orders) for key in ("customer_id", "product_id")
    }
    return altered_sample(
        lambda row: row
        | {
            key: hot_value
            for key, hot_value in hot_keys.items()
            if rng.random() < 1 / 3
        }
    )


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield
