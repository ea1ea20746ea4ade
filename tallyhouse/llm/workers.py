"""Run vectorised Arrow functions on the executors, over blocks of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.arrays import lengths_to_offsets, is_run_start
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import create_scratch_dir

# Working memory is tens of times the size of a block's text. A text is never split across blocks.
BLOCK_BYTES = 1 << 20

# Sending a batch to a worker creates several copies of it, outside the heap that Spark manages.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-library.zip"
_SHIP_LOCK = threading.Lock()

# Per-worker cache of objects such as tokenizers, and the keys accessed by the current task.
_WORKER_CACHE: dict[tuple, object] = {}
_ACCESSED_CACHE_KEYS: set[tuple] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that they don't need it installed."""
    with _SHIP_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        scratch_dir = Folder(spark, create_scratch_dir(spark))
        scratch_dir.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile((scratch_dir / _ARCHIVE_NAME).qualified_path())


def get_or_build_cached(factory: Callable, source: str | bytes) -> object:
    """Return ``factory(source)``, cached on the worker until a task finishes without accessing it."""
    if (key := (factory, source)) not in _WORKER_CACHE:
        _WORKER_CACHE[key] = factory(source)
    _ACCESSED_CACHE_KEYS.add(key)
    return _WORKER_CACHE[key]


def apply_block_udf(
    func: Callable,
    return_type: str,
    *columns: ColumnOrName,
    block_size: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of the given columns. It returns a struct as a dict of fields.

    The first column must hold texts or arrays, whose lengths determine the block boundaries.
    """
    _prepare_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        with _task_scope():
            for batch in batches:
                arrays = batch if isinstance(batch, tuple) else (batch,)
                for block in iter_block_slices(get_lengths(arrays[0]), block_size):
                    yield _to_arrow_array(
                        func(*(array[block] for array in arrays)), arrow_type
                    )

    # Mark the UDF nondeterministic so the optimiser doesn't duplicate the call in each filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches through ``func``, which yields output batches as dicts of columns."""
    _prepare_session(df.sparkSession)
    arrow_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _task_scope():
            yield from (
                pa.RecordBatch.from_struct_array(_to_arrow_array(columns, arrow_type))
                for columns in func(batches)
            )

    return df.mapInArrow(process_batches, schema)


def map_text_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Map each block of rows, sized by the ``text`` column, to any number of output rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        for batch in batches:
            yield from (
                func(batch[block])
                for block in iter_block_slices(get_lengths(batch["text"]), BLOCK_BYTES)
            )

    return map_batches(df, process_batches, schema)


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each array. Nulls have length 0."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy()


def iter_block_slices(lengths: np.ndarray, block_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total length, excluding the last row, is at most ``block_size``."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(lengths)[:-1] // block_size)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(lengths)])
    )


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and cap the session's Arrow batch size, unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


@contextmanager
def _task_scope() -> Iterator[None]:
    """Free unused cache entries and Arrow memory when a task ends, since Spark reuses workers across stages."""
    _ACCESSED_CACHE_KEYS.clear()
    yield
    for key in _WORKER_CACHE.keys() - _ACCESSED_CACHE_KEYS:
        del _WORKER_CACHE[key]
    pa.default_memory_pool().release_unused()


def _to_arrow_array(values: object, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        fields = list(arrow_type)
        return pa.StructArray.from_arrays(
            [_to_arrow_array(values[f.name], f.type) for f in fields], fields=fields
        )
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
