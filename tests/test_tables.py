"""Tests for table storage: atomic writes, merges and the checkpoint directory."""

import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.schemas import ORDERS
from tallyhouse.session import session_settings
from tallyhouse.sources.parquet import read_raw
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import CHECKPOINT_SETTING, get_checkpoint_dir
from tallyhouse.storage.tables import BUCKET_ROWS_SETTING
from tallyhouse.storage.warehouse import Warehouse
from tests.plans import work_of
from tests.shop import create_df, order
from tests.stopping import stop_at_write

ROWS = "key int, value int"
CHANGES = "key int, value int, _deleted boolean"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def test_append_is_idempotent_and_resolves_columns_by_name(spark, warehouse):
    table = warehouse.state_log("log", ROWS)
    df = create_df(spark, [(10, "x", 1)], "value int, extra string, key int")
    with stop_at_write(warehouse, 1):
        table.append(df, "night")
    assert table.read().isEmpty()
    assert (
        table.append(df, "night") == table.append(df, "night") == table.receipt("night")
    )
    assert table.receipt("night")["rows_written"] == 1
    assert table.read().collect() == [(1, 10)]
    with pytest.raises(ValueError, match="cannot name a folder"):
        table.append(df, "../elsewhere")


def test_partial_append_is_invisible_and_completes_on_retry(
    spark, warehouse, tmp_path, monkeypatch
):
    table = warehouse.raw(ORDERS)
    reader = spark.newSession()
    original_rename_to = Folder.rename_to
    orders_df = create_df(
        spark, [order(str(i)) for i in range(9)], ORDERS.loaded_schema
    ).repartition(3)
    reader.sql(
        f"CREATE TEMPORARY VIEW raw AS {Warehouse(reader, str(tmp_path)).raw(ORDERS).statement()}"
    )

    def copy_one_file_and_fail(source: Folder, target: Folder) -> None:
        if Path(source.path).is_dir():
            target.create()
            shutil.copy(next(Path(source.path).glob("part-*")), target.path)
            raise OSError("stopped on purpose")
        original_rename_to(source, target)

    def get_row_counts() -> set[int]:
        return {
            df.count()
            for df in (
                table.read(),
                reader.table("raw"),
                read_raw(spark, raw_dir, ORDERS),
            )
        }

    raw_dir = str(tmp_path / "raw")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(Folder, "rename_to", copy_one_file_and_fail)
        table.append(orders_df, "night")
    assert get_row_counts() == {0}
    table.append(orders_df, "night")
    assert get_row_counts() == {9}


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(create_df(spark, [(1, 1)], ROWS))
    with stop_at_write(warehouse, 1):
        table.replace(create_df(spark, [(2, 2)], ROWS))
    assert table.read().collect() == [(1, 1)]
    table.replace(create_df(spark, [(3, 3)], ROWS))
    assert (snapshot_df.collect(), table.read().collect()) == ([(1, 1)], [(3, 3)])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, warehouse
):
    table = warehouse.table("numbers", partition_by="key")
    table.replace(create_df(spark, [(1, 1), (2, 2), (3, 3)], ROWS))
    table.replace_partitions(create_df(spark, [(2, 20)], ROWS), [2, 3])
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(create_df(spark, [(1, 10)], ROWS), [2])
    assert sorted(table.read().collect()) == [(1, 1), (2, 20)]


def test_merge_applies_upserts_and_deletes_as_bucket_count_grows(spark, warehouse):
    table, expected, rng = (
        warehouse.table("numbers", ["key"], bucket_by="key"),
        {},
        random.Random(5),
    )
    for batch_no in range(1, 7):
        changes = [
            (key, batch_no, rng.random() < 0.3)
            for key in [None, *rng.sample(range(90), 20)]
        ]
        with session_settings(spark, {BUCKET_ROWS_SETTING: "2"}):
            table.merge(create_df(spark, changes, CHANGES), label=f"turn {batch_no}")
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        actual = warehouse.table("numbers").read().collect()
        assert dict(actual) == {
            key: value for key, value in expected.items() if value is not None
        }
        assert (
            len(actual) == len(dict(actual))
            and table.version().label == f"turn {batch_no}"
        )
    assert table.version().buckets >= 16


def test_small_merge_cost_is_independent_of_table_size(spark, warehouse):
    costs = []
    batch_df = create_df(spark, [(1, 1), (2, 2)], ROWS)
    for size in (1000, 10_000):
        table = warehouse.table(f"numbers{size}", ["key"], bucket_by="key")
        with session_settings(spark, {BUCKET_ROWS_SETTING: "125"}):
            table.replace(spark.range(size).selectExpr("int(id) AS key", "0 AS value"))
            with work_of(spark) as metrics:
                assert sorted(table.matching(batch_df).collect()) == [(1, 0), (2, 0)]
                table.merge(batch_df)
        costs.append(metrics.total())
    assert costs[1] < 1.3 * costs[0]


def test_only_paths_unreferenced_by_current_version_are_retired(
    spark, warehouse, tmp_path
):
    table = warehouse.table("numbers", partition_by="key")
    table.replace(create_df(spark, [(1, 0)], ROWS))
    table.replace(create_df(spark, [(1, 1), (2, 2)], ROWS))
    with stop_at_write(warehouse, 1):
        table.replace_partitions(create_df(spark, [(2, 0)], ROWS), [2])
    table.replace_partitions(create_df(spark, [(2, 20)], ROWS), [2])

    retired = [Path(path) for path in warehouse.retired_paths()]
    retained = {
        file.name
        for file in tmp_path.rglob("part-*.parquet")
        if not set(file.parents) & set(retired)
    }
    assert retained >= {Path(file).name for file in table.read().inputFiles()}
    assert (
        sum(path.is_dir() for path in retired),
        sum(path.is_file() for path in retired),
    ) == (3, 2)


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(sparkContext=context, conf={CHECKPOINT_SETTING: "/shared"})
        )
        == "/shared"
    )
    assert checkpoint_dirs == ["/shared"]
