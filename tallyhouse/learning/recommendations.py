"""Recommend products using a mixture model of each customer's category preferences.

The model assumes that a customer picks a category by preference, then a product by its share of that category's
purchases. Preferences are estimated from the full purchase history, with the overall category mix as a prior.
This factorises the customer-product matrix by category, avoiding product-product and customer-customer pairs.

Only a subset of products needs scoring: the most popular unpurchased ones, both overall and in each category the
customer has bought from. Any other product is outranked by every candidate in one of those lists, so the top ten
are exact and the cost scales with the number of purchases.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.newest import top_per_key
from tallyhouse.operators.ordered import OrderedRows, running_sum
from tallyhouse.plans.sales import read_sales
from tallyhouse.storage.scratch import checkpoint_and_count, materialize_as_parquet

MAX_RECOMMENDATIONS = 10

# Smoothing for short purchase histories: each customer gets this many pseudo-purchases of the overall category mix.
PRIOR_PURCHASES = 3

_RANKING_KEYS = ["whole_shop", "category"]


def recommend_products(sales: DataFrame, limit: int = MAX_RECOMMENDATIONS) -> DataFrame:
    """Return up to ``limit`` top-scoring unpurchased products per customer, chosen from products with sales."""
    purchases, total = checkpoint_and_count(
        sales.select("customer_id", "product_id", "category").distinct()
    )
    products = materialize_as_parquet(
        purchases.groupBy("product_id", "category").agg(F.count("*").alias("buyers"))
    )
    category_counts = lookup_join(
        purchases.groupBy("customer_id", "category").count(),
        products.groupBy("category").agg(F.sum("buyers").alias("category_buyers")),
        ["category"],
    )
    candidates = (
        _get_popular_candidates(purchases, products, limit)
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy(*purchases.columns)
        .agg(
            F.max("buyers").alias("buyers"),
            F.bool_or(F.isnull("buyers")).alias("bought"),
        )
        .where(~F.col("bought"))
    )
    affinity = F.coalesce(
        F.col("count") / F.col("category_buyers"), F.lit(0.0)
    ) + PRIOR_PURCHASES / max(total, 1)
    scored_df = lookup_join(
        candidates, category_counts, ["customer_id", "category"]
    ).withColumn("score", F.col("buyers") * affinity)
    top_df = top_per_key(
        scored_df,
        ["customer_id"],
        [F.desc("score"), "product_id"],
        limit,
        "suggestion_rank",
    )
    return top_df.select("customer_id", "suggestion_rank", "product_id", "score")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Recommend ten products per customer based on sales before the cutoff."""
    return recommend_products(
        read_sales(spark, data_dir, products=True).where(F.col("order_date") < cutoff)
    )


def _get_popular_candidates(
    purchases: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``n + limit`` products of each popularity ranking in which a customer has ``n > 0`` purchases.

    This leaves enough candidates after purchased products are excluded. Each purchase looks up its own rank, so
    a high-volume guest account does not cause data skew.
    """
    popularity_df = products.select(
        "*", F.struct("*").alias("product"), (-F.col("buyers")).alias("descending")
    )
    rankings = _rank_by_category_and_overall(
        popularity_df, [], ["descending", "product_id"]
    ).select(*_RANKING_KEYS, "nth", "product")
    row_num = F.col("nth")
    ranks = F.sequence(
        F.when(row_num == 1, 1).otherwise(row_num + limit), row_num + limit
    )
    candidate_ranks = _rank_by_category_and_overall(
        purchases, ["customer_id"], ["product_id"]
    ).withColumn("nth", F.explode(ranks))
    candidates = lookup_join(candidate_ranks, rankings, [*_RANKING_KEYS, "nth"]).where(
        F.isnotnull("product")
    )
    return candidates.select("customer_id", "product.*")


def _rank_by_category_and_overall(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Emit each row twice, with its row number per ``keys`` as ``nth``: once within its category, once overall."""
    df = df.withColumn("whole_shop", F.explode(F.lit([False, True])))
    df = df.withColumn("category", F.when(~F.col("whole_shop"), F.col("category")))
    return (
        OrderedRows.of(df, [*keys, *_RANKING_KEYS], order_by)
        .add(nth=running_sum(F.lit(1)))
        .rows
    )
