"""Predict churn and future revenue for existing buyers.

Both models train on a snapshot taken one horizon before the cutoff, so its labels are fully observed. With a shorter
sales history, the snapshot is taken at the median sale date instead and predictions are scaled to the full horizon.
"""

import math
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import sum_or_zero
from tallyhouse.functions.money import cents_to_amount
from tallyhouse.learning.regression import fit_logistic_regression
from tallyhouse.plans.sales import read_sales
from tallyhouse.storage.scratch import checkpoint, checkpoint_with_metrics

CHURN_HORIZON = timedelta(days=90)
VALUE_HORIZON = timedelta(days=180)

# Half-lives, in days, of the exponentially decayed purchase frequency features.
_SHORT_MEMORY_DAYS, _LONG_MEMORY_DAYS = 45, 150

# Smoothing priors for buyers with little history: a baseline purchase frequency and a pseudo-count of mean-value orders.
_PRIOR_PACE, _PRIOR_ORDERS = 2, 20


class _BuyerSnapshots(NamedTuple):
    """Buyer snapshots ``lead`` days before the cutoff and at the cutoff, given about ``age`` days of sales history."""

    examples: DataFrame
    buyers: DataFrame
    lead: int
    age: int


def churn_scores(
    sales: DataFrame, cutoff: date, horizon: timedelta = CHURN_HORIZON
) -> DataFrame:
    """Return each existing buyer's probability of no purchase in the horizon after the cutoff, and the actual label."""
    training_df, scoring_df, label_days, history_days = _build_buyer_snapshots(
        sales, cutoff, horizon
    )
    churned = F.col("next_orders") == 0
    # For a purchase rate estimated from ``history_days`` days, log P(no purchase in t days) scales with log(1 + t/history_days).
    horizon_exponent = math.log1p(horizon.days / history_days) / math.log1p(
        label_days / history_days
    )
    probability = F.pow(
        fit_logistic_regression(training_df, _behaviour_features(), churned),
        horizon_exponent,
    ).alias("churn_probability")
    return scoring_df.select(
        "customer_id", "recency_days", churned.alias("churned"), probability
    )


def value_forecasts(
    sales: DataFrame, cutoff: date, horizon: timedelta = VALUE_HORIZON
) -> DataFrame:
    """Return each existing buyer's predicted revenue in the horizon after the cutoff, with past and actual revenue.

    The prediction is purchase probability times purchase frequency times average order value, calibrated to the
    training set's observed orders. Regressing directly on revenue would be dominated by a few very large accounts.
    """
    training_df, scoring_df, label_days, _ = _build_buyer_snapshots(
        sales, cutoff, horizon
    )
    activity = fit_logistic_regression(
        training_df, _behaviour_features(), F.col("next_orders") > 0
    ) * (F.col("long_pace") + _PRIOR_PACE)
    (orders_per_activity,) = training_df.select(
        (sum_or_zero("next_orders") + 1) / (sum_or_zero(activity) + 1)
    ).first()
    (mean_order_cents,) = scoring_df.select(F.sum("cents") / F.sum("orders")).first()
    smoothed_order_cents = (
        F.col("cents") + _PRIOR_ORDERS * (mean_order_cents or 0)
    ) / (F.col("orders") + _PRIOR_ORDERS)
    return scoring_df.select(
        "customer_id",
        cents_to_amount("past_cents").alias("past_revenue"),
        cents_to_amount("next_cents").alias("actual_revenue"),
        cents_to_amount(
            activity
            * (orders_per_activity * horizon.days / label_days)
            * smoothed_order_cents
        ).alias("predicted_revenue"),
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Score each buyer's risk of not buying in the 90 days from the cutoff."""
    return churn_scores(read_sales(spark, data_dir), cutoff)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict each buyer's spending in the 180 days from the cutoff."""
    return value_forecasts(read_sales(spark, data_dir), cutoff)


def _behaviour_features() -> list[Column]:
    """Return recency and frequency features that don't drift as the sales history grows."""
    return [
        F.log1p("recency_days"),
        F.log(F.col("short_pace") + 0.1),
        F.log(F.col("long_pace") + 0.5),
    ]


def _build_buyer_snapshots(
    sales: DataFrame, cutoff: date, horizon: timedelta
) -> _BuyerSnapshots:
    """Build the training and scoring snapshots in one aggregation. The median needs only one counter per day."""
    days_ago = F.datediff(F.lit(cutoff), "order_date")
    sales, metrics = checkpoint_with_metrics(
        sales.select("customer_id", "order_date", "revenue_cents"),
        halfway=F.median(F.when(days_ago > 0, days_ago)),
    )
    median_days_ago = int(metrics["halfway"] or 1)
    label_days = min(horizon.days, median_days_ago)
    history_days = 2 * median_days_ago
    training_stats = _buyer_stats_as_of(
        cutoff - timedelta(days=label_days), label_days, history_days - label_days
    )
    scoring_stats = _buyer_stats_as_of(cutoff, horizon.days, history_days)
    buyers = checkpoint(
        sales.groupBy("customer_id").agg(
            training_stats.alias("then"), scoring_stats.alias("now")
        )
    )
    snapshots = (
        buyers.select("customer_id", f"{snapshot}.*").dropna(subset="recency_days")
        for snapshot in ("then", "now")
    )
    return _BuyerSnapshots(*snapshots, label_days, history_days)


def _buyer_stats_as_of(
    as_of_date: date, horizon_days: int, history_days: int
) -> Column:
    """Aggregate a buyer's features before ``as_of_date``, with labels for the following horizon in the ``next_`` fields."""
    days_ago = F.datediff(F.lit(as_of_date), "order_date")
    in_history = days_ago > 0
    in_horizon = days_ago.between(1 - horizon_days, 0)

    def decayed_frequency(half_life_days: int) -> Column:
        # Correct for a short history by dividing by the fraction of the total decay weight that it covers.
        return F.sum(F.when(in_history, F.pow(0.5, days_ago / half_life_days))) / (
            1 - 0.5 ** (history_days / half_life_days)
        )

    return F.struct(
        F.min(F.when(in_history, days_ago)).alias("recency_days"),
        decayed_frequency(_SHORT_MEMORY_DAYS).alias("short_pace"),
        decayed_frequency(_LONG_MEMORY_DAYS).alias("long_pace"),
        F.count_if(in_history).alias("orders"),
        F.sum(F.when(in_history, F.col("revenue_cents"))).alias("cents"),
        sum_or_zero(
            F.when(days_ago.between(1, horizon_days), F.col("revenue_cents"))
        ).alias("past_cents"),
        F.count_if(in_horizon).alias("next_orders"),
        sum_or_zero(F.when(in_horizon, F.col("revenue_cents"))).alias("next_cents"),
    )
