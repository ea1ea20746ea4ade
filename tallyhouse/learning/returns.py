"""Predict which orders will be returned, so that reported revenue can be adjusted for expected returns."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import Calendar
from tallyhouse.learning.regression import fit_logistic_regression
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.sales import CANCELLED, RETURNED, with_products
from tallyhouse.plans.staging import read_orders
from tallyhouse.schemas import PRODUCTS
from tallyhouse.sources.parquet import read_raw
from tallyhouse.storage.scratch import checkpoint_with_metrics, materialize_as_parquet

# Columns to target-encode by historical return rate, each smoothed with this many pseudo-orders at the overall rate.
_PRIOR_ORDERS = {"category": 10, "customer_id": 15}


def return_scores(orders: DataFrame, cutoff: date, calendar: Calendar) -> DataFrame:
    """Train on orders before the cutoff and score those on or after it. Expects staged orders joined to products.

    The logistic regression uses price, discount, and category and customer return rates as features. Rates for
    training orders are computed leave-one-out to avoid target leakage.
    """
    is_train = F.col("order_date") < cutoff
    is_returned = F.col("order_status") == RETURNED
    orders, metrics = checkpoint_with_metrics(
        orders.where(
            calendar.covers("order_date") & (F.col("order_status") != CANCELLED)
        ).select(
            "order_id",
            *_PRIOR_ORDERS,
            F.log1p(
                F.abs(F.coalesce("unit_price", F.col("revenue") / F.col("quantity")))
            ).alias("log_price"),
            F.when(F.col("discount_pct").between(0, 1), F.col("discount_pct"))
            .otherwise(0)
            .alias("discount"),
            is_returned.alias("returned"),
            F.when(is_train, is_returned.cast("int")).alias("outcome"),
        ),
        rate=F.avg("outcome"),
    )
    features = [F.col("log_price"), F.col("discount")]
    features_df = orders
    for key, prior_orders in _PRIOR_ORDERS.items():
        stats = F.struct(
            F.count("outcome").alias("orders"),
            F.count_if(F.col("outcome") == 1).alias("returns"),
        )
        features_df = lookup_join(
            features_df,
            materialize_as_parquet(
                orders.groupBy(key).agg(stats.alias(f"{key}_record"))
            ),
            [key],
        )
        features.append(
            _log_odds(F.col(f"{key}_record"), prior_orders, metrics["rate"] or 0.0)
        )
    probability = fit_logistic_regression(
        features_df.where(F.isnotnull("outcome")), features, F.col("outcome")
    )
    return features_df.where(F.isnull("outcome")).select(
        "order_id", "returned", probability.alias("return_probability")
    )


def return_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the return probability of each order placed on or after the cutoff."""
    orders = with_products(
        read_orders(spark, data_dir), read_raw(spark, data_dir, PRODUCTS)
    )
    return return_scores(orders, cutoff, Calendar.of(spark))


def _log_odds(stats: Column, prior_orders: int, overall_rate: float) -> Column:
    overall_rate = min(max(overall_rate, 1e-6), 1 - 1e-6)
    returns = stats["returns"] - F.coalesce("outcome", F.lit(0))
    non_returns = stats["orders"] - F.isnotnull("outcome").cast("int") - returns
    return F.log(
        (returns + prior_orders * overall_rate)
        / (non_returns + prior_orders * (1 - overall_rate))
    )
