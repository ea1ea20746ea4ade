"""Demand models: daily revenue forecasts by region, and the effect of discounts on quantity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents_to_amount
from tallyhouse.functions.times import day_of_week
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.sales import order_count, read_sales, revenue_sum
from tallyhouse.storage.scratch import checkpoint

FORECAST_DAYS = 28
MIN_SALES_FOR_FIT = 30

# Half-life, in days, of the observation weights used to fit the level and trend.
_DECAY_DAYS = 90

# Ridge penalty on the trend, in squared days. It keeps a short history from being extrapolated steeply.
_TREND_PENALTY = 60**2


def forecast_revenue(
    sales: DataFrame, cutoff: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Return forecast and actual daily revenue for each region, starting at the cutoff.

    The forecast is a recency-weighted linear trend per region, multiplied by a day-of-week factor shared by all
    regions. The training data has one row per region and calendar day.
    """
    revenue_df = checkpoint(
        sales.where(F.isnotnull("region"))
        .groupBy("region", F.col("order_date").alias("full_date"))
        .agg(revenue_sum())
    )
    dates = F.sequence(
        F.min("full_date"), F.lit(cutoff + timedelta(days=horizon_days - 1))
    )
    date_spine = (
        revenue_df.where(F.col("full_date") < cutoff)
        .groupBy("region")
        .agg(F.explode(dates).alias("full_date"))
    )
    daily_df = lookup_join(date_spine, revenue_df, ["region", "full_date"]).select(
        "region",
        "full_date",
        F.datediff("full_date", F.lit(cutoff)).alias("t"),
        day_of_week("full_date").alias("weekday"),
        cents_to_amount(F.coalesce("revenue_cents", F.lit(0))).alias("revenue"),
    )
    history_df = daily_df.where(F.col("t") < 0)
    future_df = lookup_join(
        daily_df.where(F.col("t") >= 0), _fit_trend_lines(history_df), ["region"]
    )
    future_df = lookup_join(
        future_df, _weekday_factors(history_df), ["weekday"]
    ).fillna({"factor": 1.0})
    forecast = F.greatest(
        (F.col("level") + F.col("slope") * F.col("t")) * F.col("factor"), F.lit(0.0)
    )
    return future_df.select(
        "region",
        "full_date",
        F.col("revenue").alias("actual_revenue"),
        forecast.alias("forecast_revenue"),
    )


def fit_quantity_by_discount(
    sales: DataFrame, min_sales: int = MIN_SALES_FOR_FIT
) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category; null where data is insufficient."""
    x, y = F.col("discount_pct"), F.col("quantity")
    can_fit = (F.count("*") >= min_sales) & (F.min(x) < F.max(x))
    y_varies = F.min(y) < F.max(y)
    return (
        sales.where(x.between(0, 1))
        .groupBy("category")
        .agg(
            order_count(),
            F.when(can_fit & y_varies, F.regr_slope(y, x))
            .when(can_fit, 0.0)
            .alias("slope"),
            F.when(can_fit & y_varies, F.regr_intercept(y, x))
            .when(can_fit, F.min(y))
            .alias("intercept"),
            F.when(can_fit & y_varies, F.regr_r2(y, x)).alias("r_squared"),
        )
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast each region's daily revenue for four weeks from the cutoff, using trend and weekly seasonality."""
    return forecast_revenue(read_sales(spark, data_dir, geography=True), cutoff)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the quantity purchased responds to the discount in each category."""
    return fit_quantity_by_discount(read_sales(spark, data_dir, products=True))


def _fit_trend_lines(history_df: DataFrame) -> DataFrame:
    t = F.col("t").cast("double")
    revenue = F.col("revenue")
    weight = F.pow(0.5, -t / _DECAY_DAYS)
    mean_t, mean_revenue, mean_t_squared, mean_t_revenue = (
        F.sum(weight * value) / F.sum(weight)
        for value in (t, revenue, t * t, t * revenue)
    )
    slope = (mean_t_revenue - mean_t * mean_revenue) / (
        mean_t_squared - mean_t * mean_t + _TREND_PENALTY
    )
    return history_df.groupBy("region").agg(
        (mean_revenue - slope * mean_t).alias("level"), slope.alias("slope")
    )


def _weekday_factors(history_df: DataFrame) -> DataFrame:
    baseline_df = history_df.withColumn(
        "usual", F.avg("revenue").over(Window.partitionBy("region"))
    )
    return baseline_df.groupBy("weekday").agg(
        F.try_divide(F.sum("revenue"), F.sum("usual")).alias("factor")
    )
