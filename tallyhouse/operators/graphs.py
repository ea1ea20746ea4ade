"""Connected components and PageRank, implemented as iterative joins and aggregations."""

from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import checkpoint_with_metrics, materialize_as_parquet

EDGES_PER_SALT_BUCKET = 100_000

# A node's score at the start of a pass and after each power iteration step in that pass.
_SCORE_HISTORY_COLUMNS = [f"score_{step}" for step in range(7)]
_EXTRAPOLATED_PASSES = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of passes is logarithmic in the length of the longest path, the edge count
    never grows, and no node's full adjacency list is collected in one place.
    """
    src_col, dst_col = edges.columns
    edges = materialize_as_parquet(
        edges.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .where(F.col("node") != F.col("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_small_star(_large_star(edges)))
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), "root").distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one. Edges always point to the smaller id."""
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its target."""
    target_minimums = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, target_minimums, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum target, and reattach its other targets to that minimum."""
    new_source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = lookup_join(edges, _min_neighbours(edges), ["node"])
    return edges_with_min.select(
        new_source.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    links_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Add a PageRank ``score`` to each ``node``, given edges with a ``source``, ``target`` and positive ``weight``.

    Scores sum to 1, and each is within the relative ``tolerance`` of its limit. The convergence check guarantees
    this bound: with a teleport term of 1 per node, a step that changes no score by more than *e* leaves
    every score within a factor of 1 ± *e* of its limit.

    Edges are partitioned by source once, so each step shuffles only partial sums of scores. The edges of a node with
    very high out-degree are salted (the ``lane`` column), and its score is replicated to each salt bucket.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_edge_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / links_per_lane).alias("lanes"),
    )
    indexed_nodes, metrics = checkpoint_with_metrics(
        nodes.join(out_edge_stats, "node", "left")
        .fillna({"lanes": 1})
        .withColumn("id", F.monotonically_increasing_id()),
        lanes=F.max("lanes"),
    )
    if metrics["lanes"] is None:
        return nodes.withColumn("score", F.lit(0.0))
    join_keys = ["id", "lane"] if metrics["lanes"] > 1 else ["id"]
    transitions = (
        _build_transition_weights(indexed_nodes, edges, damping)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        scores = _iterate_until_converged(
            indexed_nodes.select(
                "id", "lanes", F.lit(1.0).alias(_SCORE_HISTORY_COLUMNS[0])
            ),
            transitions,
            join_keys,
            tolerance,
        )
    finally:
        transitions.unpersist()
    return indexed_nodes.join(scores, "id").select(*nodes.columns, "score")


def _build_transition_weights(
    indexed_nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition weight, and add a zero-weight self-loop for every node.

    The self-loop keeps the node in each step's output and carries its state forward.
    """
    sources = indexed_nodes.select(
        F.col("node").alias("source"), "id", "total", "lanes"
    )
    targets = indexed_nodes.select(
        F.col("node").alias("target"), F.col("id").alias("target_id")
    )
    transitions = lookup_join(
        lookup_join(edges, sources, ["source"]), targets, ["target"]
    ).select(
        "id",
        F.pmod(F.xxhash64("target_id"), "lanes").alias("lane"),
        "target_id",
        (F.col("weight") / F.col("total") * damping).alias("share"),
    )
    self_loops = indexed_nodes.selectExpr(
        "id", "0 AS lane", "id AS target_id", "0 AS share", "lanes AS own_lanes"
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _iterate_until_converged(
    scores: DataFrame, transitions: DataFrame, join_keys: list[str], tolerance: float
) -> DataFrame:
    deltas = [
        f"({after} - {before})" for before, after in pairwise(_SCORE_HISTORY_COLUMNS)
    ]
    inner_products = F.expr(
        f"array({', '.join(f'sum({left} * {right})' for left in deltas for right in deltas)})"
    )
    for pass_num in count(1):
        for step in range(1, len(_SCORE_HISTORY_COLUMNS)):
            scores = _power_iteration_step(scores, transitions, join_keys, step)
        scores, metrics = checkpoint_with_metrics(
            scores,
            mass=F.sum(_SCORE_HISTORY_COLUMNS[-1]),
            moved=F.expr(f"max(abs({deltas[-1]}))"),
            products=inner_products,
        )
        if metrics["moved"] <= tolerance / (2 + tolerance):
            break
        # Fall back to plain power iteration, which always converges, on graphs where extrapolation doesn't help.
        initial_score = (
            _extrapolate_scores(metrics["products"])
            if pass_num <= _EXTRAPOLATED_PASSES
            else F.col(_SCORE_HISTORY_COLUMNS[-1])
        )
        scores = scores.select(
            "id", "lanes", initial_score.alias(_SCORE_HISTORY_COLUMNS[0])
        )
    return scores.select(
        "id", (F.col(_SCORE_HISTORY_COLUMNS[-1]) / metrics["mass"]).alias("score")
    )


def _power_iteration_step(
    scores: DataFrame, transitions: DataFrame, join_keys: list[str], step: int
) -> DataFrame:
    if "lane" in join_keys:
        scores = scores.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )
    history = (
        F.expr(f"max(if(own_lanes IS NULL, NULL, {name})) AS {name}")
        for name in _SCORE_HISTORY_COLUMNS[:step]
    )
    score = F.expr(
        f"1 + sum({_SCORE_HISTORY_COLUMNS[step - 1]} * share) AS {_SCORE_HISTORY_COLUMNS[step]}"
    )
    contributions = transitions.join(scores.hint("merge"), join_keys).groupBy(
        F.col("target_id").alias("id")
    )
    return contributions.agg(F.max("own_lanes").alias("lanes"), *history, score)


def _extrapolate_scores(inner_products: list[float]) -> Column:
    """Return the weighted sum of a pass's scores that minimises the residual, given the deltas' inner products.

    This is reduced rank extrapolation (Sidi, "Vector Extrapolation Methods", 2017). It roughly halves the step count.
    """
    num_steps = len(_SCORE_HISTORY_COLUMNS) - 1
    gram_matrix = np.reshape(inner_products, (num_steps, num_steps))
    weights = np.linalg.solve(
        gram_matrix + np.eye(num_steps) * gram_matrix.trace() * 1e-13,
        np.ones(num_steps),
    )
    return sum(
        F.col(name) * float(weight)
        for name, weight in zip(_SCORE_HISTORY_COLUMNS[1:], weights / weights.sum())
    )
