"""Partition documents into size-balanced shards with similar metadata, using a k-d tree.

Each node is split at the weighted median of its widest dimension until the leaves reach the target size. All
nodes of a level are split together. Medians are found by iteratively refining histograms, which are partially
aggregated before the shuffle, so no node is ever sorted and only one row per node is collected to the driver.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions import ColumnOrName, to_column, integer_divide
from tallyhouse.llm.corpus import read_documents, materialise
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import OrderedRows, running_sum

# As fractions of the target size: a split's allowed error from the median, and the largest group never split.
SPLIT_TOLERANCE = 0.001
WHOLE_GROUP_SHARE = 0.02

# An axis position packs a grid cell in the dimension's range, then two hashes that break ties within the cell.
_CELL_BITS, _HASH_BITS = 20, 21
_HISTOGRAM_BINS = 1024


@dataclass
class _SplitSearch:
    """Search state for a node's split position, where the cumulative weight from ``low`` reaches ``wanted``."""

    axis: int = 0
    low: int = 0
    high: int = 0
    wanted: int = 0
    position: int | None = None


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[ColumnOrName],
    target_bytes: int | None = None,
    shards: int | None = None,
    group: ColumnOrName = "doc_id",
) -> DataFrame:
    """Add zero-based ``shard`` and consecutive per-shard ``slot`` numbers to rows of ``doc_id``, ``size`` and metadata.

    Pass either ``target_bytes`` per shard or the number of ``shards``. A node with an odd number of leaves is
    split proportionally. Widths are normalised to each dimension's full range; numeric values keep their order,
    other values are hashed, and null or NaN sorts first. Ties are broken by hash, so a heavily skewed value
    spreads over several shards.

    Rows with the same ``group`` use the coordinates of its first row. They share a shard unless their total size
    exceeds both the largest row and ``WHOLE_GROUP_SHARE`` of a shard. Slots are ordered by ``doc_id``, nulls first;
    duplicate rows each get a slot. A null size counts as 0. With too few rows, some shards stay empty. Existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError(
            "give either a positive target_bytes or a positive number of shards"
        )
    data_types = [field.dataType for field in df.select(*dimensions).schema]
    points = materialise(
        df.select(
            F.struct("*").alias("row"),
            F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("weight"),
            F.xxhash64(group).alias("group"),
            F.array(*map(_coordinate, dimensions, data_types)).alias("place"),
        )
    )
    stats = points.agg(
        *_bounding_box_aggregates(len(dimensions)), F.max("weight").alias("heaviest")
    ).first()
    total_weight = stats["weight"] or 0
    leaf_counts = [shards or max(1, math.ceil(total_weight / target_bytes))]
    target_weight = total_weight / leaf_counts[0]
    points = _map_to_grid(
        points,
        stats["lows"],
        stats["highs"],
        max(stats["heaviest"] or 0, target_weight * WHOLE_GROUP_SHARE),
    )
    points = materialise(points).withColumn("node", F.lit(0))

    while max(leaf_counts) > 1:
        splits = _find_median_splits(
            points, leaf_counts, len(dimensions), target_weight * SPLIT_TOLERANCE
        )
        goes_right = _split_axis_position(splits) > _lookup_by_node(
            [split.position for split in splits]
        )
        points = points.withColumn(
            "node", F.col("node") * 2 + F.when(goes_right, 1).otherwise(0)
        )
        leaf_counts = [
            half for count in leaf_counts for half in (count - count // 2, count // 2)
        ]

    shard_ids = iter(range(len(leaf_counts)))
    shard = _lookup_by_node(
        [next(shard_ids) if count else None for count in leaf_counts]
    ).cast("int")
    ordered = OrderedRows.of(
        points.select("row", "row.doc_id", shard.alias("shard")), ["shard"], ["doc_id"]
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("taken") - 1)
    )
    return (
        ordered.add(taken=running_sum(F.lit(1)))
        .rows.select(row.alias("row"))
        .select("row.*")
    )


def document_shards(
    docs: DataFrame, target_bytes: int | None = None, shards: int | None = None
) -> DataFrame:
    """Shard documents by language, source and length, co-locating identical texts.

    Returns ``doc_id``, ``size`` (text bytes plus a separator), ``text_crc32``, ``shard`` and ``slot``.
    Null text is treated as empty.
    """
    return _assign_document_shards(docs, target_bytes, shards).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, output_dir: str, target_bytes: int) -> None:
    """Write the documents to a new directory as Parquet, partitioned by ``shard`` and sorted by ``doc_id``.

    Rows with duplicate or null ids are each assigned by their own text. An existing ``shard`` column is overwritten.
    """
    join_keys = ["doc_id", "text_hash"]
    shards = (
        _assign_document_shards(docs, target_bytes, None)
        .groupBy(*join_keys)
        .agg(F.min("shard").alias("shard"))
    )
    keyed_docs = docs.drop("shard").select(
        "doc_id",
        F.xxhash64(_text_or_empty()).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    sharded = lookup_join(keyed_docs, shards, join_keys).select("row.*", "shard")
    sharded.repartition("shard").sortWithinPartitions("shard", "doc_id").write.parquet(
        output_dir, partitionBy="shard"
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so ``grown_shard`` is always null."""
    assignments = document_shards(read_documents(spark, data_dir), shards=shards)
    balance_strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _assign_document_shards(
    docs: DataFrame, target_bytes: int | None, shards: int | None
) -> DataFrame:
    metadata = docs.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(_text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
        F.xxhash64(_text_or_empty()).alias("text_hash"),
    )
    return assign_shards(
        metadata,
        ["lang", "source", F.log("size")],
        target_bytes,
        shards,
        group="text_hash",
    )


def _coordinate(dimension: ColumnOrName, kind: object) -> Column:
    if not isinstance(kind, NumericType):
        return F.when(F.isnotnull(dimension), F.hash(dimension).cast("double"))
    value = to_column(dimension).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _bounding_box_aggregates(n_axes: int) -> list[Column]:
    """Return aggregate expressions for the total weight and bounding box of a set of points."""
    lows, highs = (
        F.array(*(agg_fn(F.col("place")[axis]) for axis in range(n_axes)))
        for agg_fn in (F.min, F.max)
    )
    return [F.sum("weight").alias("weight"), lows.alias("lows"), highs.alias("highs")]


def _map_to_grid(
    points: DataFrame, lows: list, highs: list, max_group_weight: float
) -> DataFrame:
    """Give each point its group's coordinates, quantised to integer grid positions with hash tie-breakers."""
    groups = points.groupBy("group").agg(
        F.min(F.struct("row.doc_id", "place"))["place"].alias("place"),
        F.sum("weight").alias("group_weight"),
    )
    salt = F.when(F.col("group_weight") > max_group_weight, F.col("row.doc_id"))
    group_hash, salted_hash = (
        F.pmod(hashed, 1 << _HASH_BITS)
        for hashed in ("group", F.xxhash64("group", salt))
    )
    positions = []
    for axis, (low, high) in enumerate(zip(lows, highs)):
        normalised = (F.col("place")[axis] - F.lit(low)) / (
            high - low if high != low else 1
        )
        cell = F.coalesce(F.floor(normalised * ((1 << _CELL_BITS) - 2)) + 1, F.lit(0))
        positions.append(
            F.shiftleft(cell, 2 * _HASH_BITS)
            + F.shiftleft(group_hash, _HASH_BITS)
            + salted_hash
        )
    return lookup_join(points.drop("place"), groups, ["group"]).select(
        "row", "weight", F.array(*positions).alias("place")
    )


def _find_median_splits(
    points: DataFrame, leaf_counts: list[int], n_axes: int, tolerance: float
) -> list[_SplitSearch]:
    """Find a split for each node of a level. Empty nodes and leaves get no split position, so their rows go left."""
    splits = [_SplitSearch() for _ in leaf_counts]
    pending_nodes = set()
    for node, weight, lows, highs in (
        points.groupBy("node").agg(*_bounding_box_aggregates(n_axes)).collect()
    ):
        if leaf_counts[node] > 1 and weight:
            axis = max(
                range(n_axes),
                key=lambda a: (highs[a] >> 2 * _HASH_BITS)
                - (lows[a] >> 2 * _HASH_BITS),
            )
            splits[node] = _SplitSearch(
                axis,
                lows[axis],
                highs[axis],
                weight - weight * (leaf_counts[node] // 2) // leaf_counts[node],
            )
            pending_nodes.add(node)
    while pending_nodes:
        for node, weight_before, weight, low, high in _find_median_bins(
            points, splits, pending_nodes
        ).collect():
            split = splits[node]
            split.low, split.high, split.wanted = (
                low,
                high,
                split.wanted - weight_before,
            )
            if low == high or weight <= 2 * tolerance:
                split.position = high if 2 * split.wanted >= weight else low - 1
                pending_nodes.remove(node)
    return splits


def _find_median_bins(
    points: DataFrame, splits: list[_SplitSearch], pending_nodes: set[int]
) -> DataFrame:
    """For each pending node's search range, return the histogram bin where cumulative weight reaches the target."""
    low = _lookup_by_node(
        [
            split.low if node in pending_nodes else None
            for node, split in enumerate(splits)
        ]
    )
    high = _lookup_by_node([split.high for split in splits])
    target_weight = _lookup_by_node([split.wanted for split in splits])
    bins = (
        points.withColumn("position", _split_axis_position(splits))
        .where(F.col("position").between(low, high))
        .groupBy(
            "node",
            integer_divide(
                F.col("position") - low, integer_divide(high - low, _HISTOGRAM_BINS) + 1
            ).alias("bin"),
        )
        .agg(
            F.sum("weight").alias("weight"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("low", "high", "weight"))).alias(
                "bins"
            )
        )
    )

    def advance_to_target(acc: Column, next_bin: Column) -> Column:
        cumulative_weight = acc["before"] + acc["weight"]
        return F.when(
            cumulative_weight < target_weight,
            next_bin.withField("before", cumulative_weight),
        ).otherwise(acc)

    first_bin = F.get("bins", 0).withField("before", F.lit(0).cast("bigint"))
    median_bin = F.aggregate(
        F.slice("bins", 2, _HISTOGRAM_BINS), first_bin, advance_to_target
    )
    return bins.select("node", F.inline(F.array(median_bin))).select(
        "node", "before", "weight", "low", "high"
    )


def _split_axis_position(splits: list[_SplitSearch]) -> Column:
    return F.get("place", _lookup_by_node([split.axis for split in splits]).cast("int"))


def _lookup_by_node(values: list[int | None]) -> Column:
    """Look up the value for each row's node. A JSON literal adds a long list to the query plan in a single call."""
    return F.get(F.from_json(F.lit(json.dumps(values)), "array<bigint>"), "node")
