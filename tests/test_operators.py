"""Compare each operator with a brute-force Python reference on data with hot keys, ties and nulls."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import top_cooccurring_items
from tallyhouse.operators.changes import compute_changes, apply_changes
from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.operators.history import join_as_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    OrderedRows,
    lead,
    has_hot_key,
    last_non_null,
    lag,
    running_sum,
)
from tallyhouse.operators.ranking import (
    exact_median,
    with_sequential_keys,
    with_unique_keys,
)
from tallyhouse.operators.spans import join_within_interval, not_followed_within
from tallyhouse.session import session_settings
from tests.plain_ranking import exact_page_rank
from tests.plans import work_of
from tests.shop import create_df, after_noon


@pytest.fixture
def dice() -> random.Random:
    return random.Random(3)


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def test_window_functions_match_python_reference(spark, dice, either_size):
    rows = [
        (
            dice.choice(["hot", None, f"k{n % 40}"]),
            n,
            dice.choice([n, *[None] * 9]),
            n % 7,
        )
        for n in range(400)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        _, positions, values, weights = zip(*(row for row in rows if row[0] == key))
        forward_filled = accumulate(
            values, lambda acc, value: acc if value is None else value
        )
        expected += zip(
            positions,
            (None, *values),
            (*values[1:], None),
            forward_filled,
            accumulate(weights),
        )
    unordered_df = create_df(
        spark,
        dice.sample(rows, len(rows)),
        "key string, place int, value int, weight int",
    )
    result = OrderedRows.of(
        unordered_df, ["key"], ["place"], has_hot_key(["key"], unordered_df)
    ).add(
        before=lag("value"),
        after=lead("value"),
        known=last_non_null("value"),
        total=running_sum("weight"),
    )
    assert sorted(result.rows.drop("key", "value", "weight").collect()) == sorted(
        expected
    )


def test_hot_key_detection_counts_rows_across_all_inputs(spark, as_if_huge):
    base_df = create_df(spark, zip([*range(1000), *[None] * 500]), "key int")
    skewed_df = create_df(spark, [(7,)] * 500, "key int")
    assert (
        has_hot_key(["key"], base_df),
        has_hot_key(["key"], base_df, skewed_df),
    ) == (False, True)


def test_duplicate_rows_are_distributed_across_partitions(spark, as_if_huge):
    duplicates_df = create_df(spark, [("hot", 1)] * 4000, "key string, place int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = (
            OrderedRows.of(duplicates_df, ["key"], ["place"])
            .add(number=running_sum(F.lit(1)))
            .rows
        )
        row_numbers, partition_ids = zip(
            *numbered_df.select("number", F.spark_partition_id()).collect()
        )
    assert sorted(row_numbers) == list(range(1, 4001))
    assert max(Counter(partition_ids).values()) < 4000 / 3


def test_sequential_keys_follow_sort_order_without_gaps(spark, dice, either_size):
    ids = [f"id{number}" for number in dice.sample(range(10**6), 300)]
    keyed_df = with_sequential_keys(
        create_df(spark, zip(ids), "id string"), ["id"], "key", after=10
    )
    assert dict(keyed_df.collect()) == {
        row_id: key for key, row_id in enumerate(sorted(ids), start=11)
    }


def test_unique_keys_neither_collide_nor_depend_on_partitioning(spark):
    keys, repartitioned_keys = (
        dict(
            with_unique_keys(
                spark.range(0, 5000, 1, num_partitions), ["id"], "key", 9
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert keys == repartitioned_keys
    assert len(set(keys.values())) == 5000 and min(keys.values()) > 9


def test_medians_are_exact(spark, dice, either_size):
    hot_key_values = [dice.random() for _ in range(200)]
    groups = {
        "hot": hot_key_values,
        None: [1.0, 1.0, 2.0, 9.0],
        "odd": [3.0, 1.0, 1.0],
        "one": [5.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    result_df = exact_median(
        create_df(spark, rows, "group string, value double"),
        ["group"],
        "value",
        "median",
    )
    assert dict(result_df.collect()) == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_as_of_join_returns_later_version_at_boundary_and_null_in_gaps(
    spark, either_size
):
    intervals = [(hour, hour + 2) for hour in range(0, 60, 2) if hour % 10] + [
        (60, None)
    ]
    versions = [
        ("P", after_noon(hours=start), end and after_noon(hours=end), start)
        for start, end in intervals
    ]
    rows = [("P", after_noon(hours=hour), hour) for hour in range(-1, 70)] + [
        ("P", None, 98),
        ("other", after_noon(hours=3), 99),
    ]
    result_df = join_as_of(
        create_df(spark, rows, "id string, time timestamp_ntz, hour int"),
        create_df(
            spark,
            versions,
            "id string, _valid_from timestamp_ntz, _valid_to timestamp_ntz, price int",
        ),
        "id",
        "time",
    )
    prices = {
        hour: start for start, end in intervals for hour in range(start, end or 70)
    }
    assert sorted(result_df.select("hour", "price").collect()) == [
        (hour, prices.get(hour)) for *_, hour in rows
    ]


def test_lookup_join_is_null_safe(spark):
    lookup_df = create_df(spark, [("a", 1), (None, 2)], "key string, value int")
    result_df = lookup_join(
        create_df(spark, [("a",), (None,), ("b",)], "key string"), lookup_df, ["key"]
    )
    assert dict(result_df.collect()) == {"a": 1, None: 2, "b": None}


def test_changes_reproduce_new_snapshot_and_omit_unchanged_rows(spark):
    old_df = create_df(
        spark,
        [("same", None), ("gone", 1), ("changed", 1), (None, 1)],
        "key string, value int",
    )
    new_df = create_df(
        spark,
        [("same", None), ("added", 1), ("changed", None), (None, 2)],
        "key string, value int",
    )
    changes_df = compute_changes(old_df, new_df, ["key"])
    assert {row.key for row in changes_df.collect()} == {
        "gone",
        "added",
        "changed",
        None,
    }
    assert Counter(apply_changes(old_df, changes_df, ["key"]).collect()) == Counter(
        new_df.collect()
    )


@pytest.fixture
def timed_rows(dice) -> list[tuple]:
    """Return rows with timestamps at or next to time bucket boundaries, before and after the Unix epoch."""
    offsets = (
        timedelta(minutes=5 * dice.randint(-150, 150), microseconds=dice.randint(-1, 1))
        for _ in range(400)
    )
    return [
        (row_id, dice.choice("aab"), datetime(1970, 1, 1) + offset)
        for row_id, offset in enumerate(offsets)
    ]


@pytest.mark.parametrize("lanes", [1, 3])
def test_interval_join_returns_exactly_the_pairs_within_tolerance(
    spark, timed_rows, lanes
):
    left = timed_rows[:200]
    right = timed_rows[200:]
    tolerance = timedelta(minutes=10)
    left_df = create_df(spark, left, "one int, key string, time timestamp_ntz")
    right_df = create_df(
        spark, right, "other int, key string, other_time timestamp_ntz"
    )
    expected = [
        (a[0], b[0])
        for a in left
        for b in right
        if a[1] == b[1] and abs(a[2] - b[2]) <= tolerance
    ]
    pairs_df = join_within_interval(
        left_df, right_df, ["key"], ("time", "other_time"), tolerance, lanes
    )
    assert sorted(pairs_df.select("one", "other").collect()) == expected


def test_not_followed_within_uses_inclusive_bounds(spark, timed_rows, either_size):
    left = timed_rows[:200]
    right = timed_rows[200:]
    interval = timedelta(minutes=10)
    left_df = create_df(spark, left, "number int, key string, time timestamp_ntz")
    right_df = create_df(
        spark, [*right, (0, "a", None)], "number int, key string, time timestamp_ntz"
    )
    expected = [
        a
        for a in left
        if not any(a[1] == b[1] and a[2] <= b[2] <= a[2] + interval for b in right)
    ]
    assert (
        sorted(
            not_followed_within(left_df, right_df, ["key"], "time", interval).collect()
        )
        == expected
    )


@pytest.mark.parametrize("large_baskets", [0, 3, 70])
def test_top_cooccurring_items_are_exact_for_any_basket_size(
    spark, dice, large_baskets
):
    sizes = [dice.randint(1, 5) for _ in range(40)] + [
        dice.randint(6, 40) for _ in range(large_baskets)
    ]
    baskets = [dice.sample(range(60), size) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in range(60):
        top_items = sorted(
            (-count, item_b)
            for (item_a, item_b), count in pair_counts.items()
            if item_a == item
        )[:3]
        expected += [
            (item, rank, item_b, -neg_count)
            for rank, (neg_count, item_b) in enumerate(top_items, start=1)
        ]
    basket_items_df = create_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    result_df = top_cooccurring_items(basket_items_df, limit=3, block_size=5)
    assert (
        sorted(result_df.select("item", "rank", "partner", "shared").collect())
        == expected
    )


@pytest.mark.parametrize("crawlers", [20, 100])
def test_shuffle_for_crawler_baskets_scales_linearly_with_item_count(spark, crawlers):
    rows_shuffled = []
    for num_items in (400, 800):
        basket_items_df = spark.range(crawlers * num_items).selectExpr(
            f"id div {num_items} AS basket", f"id % {num_items} AS item"
        )
        with work_of(spark) as metrics:
            assert (
                len(
                    top_cooccurring_items(
                        basket_items_df.where("hash(basket, item) > 0"), 5
                    ).collect()
                )
                == 5 * num_items
            )
        rows_shuffled.append(metrics["rows_shuffled"])
    assert rows_shuffled[1] < 2.2 * rows_shuffled[0]


def test_connected_components_handles_long_chains_and_large_stars(
    spark, dice, as_if_huge
):
    nodes = dice.sample(range(300), 300)
    chain = nodes[:60]
    star = nodes[60:298]
    pair = nodes[298:]
    edges = [*pairwise(chain), *((max(star), node) for node in star), pair, pair[::-1]]
    result_df = connected_components(create_df(spark, edges, "one int, other int"))
    assert sorted(result_df.collect()) == sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )


def test_page_rank_is_within_tolerance_with_hub_cycle_and_dangling_nodes(spark, dice):
    edges = {(0, target): dice.randint(1, 9) for target in range(1, 40)}
    edges |= {pair: 1 for pair in pairwise([39, *range(40, 50), 40])}
    edges |= {tuple(dice.sample(range(20), 2)): 2 for _ in range(30)}
    result_df = page_rank(
        create_df(spark, zip(range(52)), "node int"),
        create_df(
            spark,
            [(*pair, weight) for pair, weight in edges.items()],
            "source int, target int, weight int",
        ),
        links_per_lane=8,
    )
    assert dict(result_df.collect()) == pytest.approx(
        exact_page_rank(range(52), edges), rel=1e-3
    )
