"""Find each item's top co-occurring items (its partners), with exact counts for baskets of any size.

Counting pairs is quadratic in basket size, and a single crawler session can contain the whole catalogue. *Wide*
baskets, however many there are, are therefore never exploded into pairs. Each item gets a bitmask of the wide baskets
that contain it, and the overlap of two masks counts how many they share. An item's top partners then come from two
short candidate lists: its partners in regular baskets, and the few items whose masks overlap most with its own. Any
other item ranks below everything in the second list.

Exact counts leave two quadratic steps. Regular baskets are exploded into pairs, which are partially aggregated before
the shuffle. Distinct masks are compared pairwise, 64 baskets at a time; this happens within a row and keeps only the
top candidates, so its shuffle size scales with the number of items rather than pairs.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.newest import top_per_key
from tallyhouse.operators.ranking import with_sequential_keys
from tallyhouse.storage.scratch import checkpoint_and_count, materialize_as_parquet

BLOCK_SIZE = 128

# A basket above the block size is wide if it has at least this fraction of all items; a mask bit is then cheaper than pairs.
WIDE_BASKET_FRACTION = 1 / 16

_MASKS_PER_BLOCK = 4096


def top_cooccurring_items(
    basket_items: DataFrame, limit: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each item's top ``limit`` co-occurring items, given distinct ``basket`` and ``item`` rows.

    Returns ``item``, ``partner``, the number of ``shared`` baskets, and a 1-based ``rank`` ordered by that count
    descending, then by partner.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize_as_parquet(
        basket_sizes.where(F.col("size") > block_size)
    )
    num_items = basket_items.agg(F.count_distinct("item")).scalar()
    wide_baskets, num_wide = checkpoint_and_count(
        large_baskets.where(F.col("size") >= num_items * WIDE_BASKET_FRACTION).select(
            "basket"
        )
    )
    basket_items = lookup_join(basket_items, large_baskets, ["basket"])
    if not num_wide:
        return _top_pairs(_count_item_pairs(basket_items, block_size), limit)

    basket_items = lookup_join(
        basket_items,
        materialize_as_parquet(
            with_sequential_keys(wide_baskets, ["basket"], "bit", after=-1)
        ),
        ["basket"],
    )
    word_indices = range(math.ceil(num_wide / 64))
    masks = materialize_as_parquet(
        _build_bitmasks(basket_items.where(F.isnotnull("bit")), word_indices)
    )
    pairs = _count_item_pairs(basket_items.where(F.isnull("bit")), block_size)
    pairs = lookup_join(
        lookup_join(pairs, masks, ["item"]),
        masks.toDF("partner", "partner_mask"),
        ["partner"],
    )
    overlap = F.coalesce(
        _count_shared_bits(F.col("mask"), F.col("partner_mask"), word_indices), F.lit(0)
    )
    regular_pairs = _top_pairs(
        pairs.select("item", "partner", (F.col("shared") + overlap).alias("shared")),
        limit,
    )
    candidates = regular_pairs.drop("rank").unionByName(
        _top_partners_by_mask(masks, word_indices, limit)
    )
    return _top_pairs(
        candidates.groupBy("item", "partner").agg(F.max("shared").alias("shared")),
        limit,
    )


def _build_bitmasks(basket_items: DataFrame, word_indices: range) -> DataFrame:
    """Build each item's ``mask``: an array of 64-bit words with the ``bit`` of each of its baskets set."""
    word_bits = basket_items.groupBy("item", F.expr("int(bit div 64) AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    word_maps = word_bits.groupBy("item").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
    )
    mask = F.transform(
        F.lit(list(word_indices)), lambda idx: F.zeroifnull(F.col("words")[idx])
    )
    return word_maps.select("item", mask.alias("mask"))


def _count_shared_bits(left: Column, right: Column, word_indices: range) -> Column:
    """Count the bits set in both masks. Recursive halving keeps the expression tree shallow for long masks."""
    if len(word_indices) == 1:
        return F.bit_count(left[word_indices[0]].bitwiseAND(right[word_indices[0]]))
    return _count_shared_bits(
        left, right, word_indices[: len(word_indices) // 2]
    ) + _count_shared_bits(left, right, word_indices[len(word_indices) // 2 :])


def _top_partners_by_mask(
    masks: DataFrame, word_indices: range, limit: int
) -> DataFrame:
    """Return each item's top partners from wide baskets only, computed once per distinct mask.

    Items with equal masks are tied except for their ids, so only those with the lowest ids can be top partners.
    ``limit + 1`` candidates are kept because self-pairs are dropped afterwards.
    """
    candidates, num_candidates = checkpoint_and_count(
        top_per_key(masks, ["mask"], ["item"], limit + 1, "rank")
    )
    num_partitions = int(masks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        candidates.groupBy(
            F.pmod(F.xxhash64("item"), math.ceil(num_candidates / _MASKS_PER_BLOCK))
        )
        .agg(F.sort_array(F.collect_list(F.struct("item", "mask"))).alias("block"))
        .select(
            "block",
            F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1))).alias("lane"),
        )
    )
    distinct_masks = candidates.where(F.col("rank") == 1).select(
        "mask", F.pmod(F.hash("mask"), num_partitions).alias("lane")
    )
    # Pack the negated overlap and the index in the block into one number, so an ascending sort puts the best first.
    scores = F.transform(
        "block",
        lambda other, idx: idx
        - _count_shared_bits(F.col("mask"), other["mask"], word_indices) * 2**32,
    )
    top_per_block = (
        distinct_masks.repartition(num_partitions, "lane")
        .join(blocks.repartition(num_partitions, "lane"), "lane")
        .select(
            "mask",
            F.col("block.item").alias("items"),
            F.slice(F.sort_array(scores), 1, limit + 1).alias("best"),
        )
        .select("mask", F.inline(F.transform("best", _unpack_score)))
    )
    top_per_mask = (
        _top_pairs(top_per_block.where(F.col("shared") > 0), limit + 1, of="mask")
        .groupBy("mask")
        .agg(F.collect_list(F.struct("partner", "shared")).alias("partners"))
    )
    partners = lookup_join(masks, top_per_mask, ["mask"]).select(
        "item", F.inline("partners")
    )
    return partners.where(F.col("item") != F.col("partner"))


def _unpack_score(score: Column) -> Column:
    partner = F.get("items", F.pmod(score, 2**32).cast("int"))
    return F.struct(
        partner.alias("partner"), (-F.shiftright(score, 32)).alias("shared")
    )


def _count_item_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets shared by each item pair. ``size`` is required only for baskets above the block size.

    Those baskets are hashed into blocks, and each pair of blocks forms its own group, so no group holds more
    than about two blocks of items. Pairs are generated in one direction and partially aggregated before the shuffle.
    """
    num_blocks = F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
    replicated_items = basket_items.select(
        "basket",
        F.struct("item", F.pmod(F.xxhash64("item"), num_blocks).alias("block")).alias(
            "member"
        ),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("met"),
    )
    block_pairs = replicated_items.groupBy(
        "basket",
        F.least("member.block", "met").alias("low"),
        F.greatest("member.block", "met").alias("high"),
    ).agg(F.collect_list("member").alias("members"))
    matches_block_pair = (F.col("low") == F.col("high")) | (
        F.col("one.block") != F.col("other.block")
    )
    return (
        block_pairs.withColumn("one", F.explode("members"))
        .withColumn("other", F.explode("members"))
        .where(matches_block_pair & (F.col("one.item") < F.col("other.item")))
        .groupBy(
            F.col("one.item").alias("lesser"), F.col("other.item").alias("greater")
        )
        .agg(F.count("*").alias("shared"))
        .select(
            F.stack(F.lit(2), "lesser", "greater", "greater", "lesser").alias(
                "item", "partner"
            ),
            "shared",
        )
    )


def _top_pairs(pairs: DataFrame, limit: int, of: str = "item") -> DataFrame:
    return top_per_key(pairs, [of], [F.desc("shared"), "partner"], limit, "rank")
