import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.workers import (
    BATCH_BYTES,
    BATCH_SETTING,
    iter_block_slices,
    get_lengths,
    map_batches,
)
from tallyhouse.session import session_settings

TEXT_BYTES = 100_000


@pytest.mark.parametrize(
    ("settings", "limit"), [({}, BATCH_BYTES), ({BATCH_SETTING: "1m"}, 1 << 20)]
)
def test_worker_batch_size_is_bounded_for_long_texts(spark, settings, limit):
    def get_batch_sizes(batches):
        return ({"size": [get_lengths(batch["text"]).sum()]} for batch in batches)

    texts_df = spark.range(0, 200, 1, 1).select(
        F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    )
    with session_settings(spark, settings):
        batch_sizes = [
            size
            for (size,) in map_batches(
                texts_df, get_batch_sizes, "size bigint"
            ).collect()
        ]
    assert (
        sum(batch_sizes) == 200 * TEXT_BYTES
        and abs(max(batch_sizes) - limit) <= TEXT_BYTES
    )


def test_block_ends_at_row_that_reaches_size_limit():
    assert list(iter_block_slices(np.array([4, 0, 7, 30, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(iter_block_slices(np.array([], int), 10)) == []
