"""Daily sales time series. Window partitions hold one row per calendar day, regardless of sales volume."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents_to_amount, percent
from tallyhouse.functions.times import Calendar
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.dimensions import build_date_dimension
from tallyhouse.plans.sales import order_count, read_sales, revenue_sum
from tallyhouse.storage.scratch import checkpoint, checkpoint_with_metrics

BASELINE_WEEKS = 8
ANOMALY_MAD_THRESHOLD = 5


def daily_sales(sales: DataFrame) -> DataFrame:
    """Return daily ``total_orders`` and ``revenue_cents`` per region, zero-filled from the first sale to the last."""
    daily, date_range = checkpoint_with_metrics(
        sales.groupBy("region", F.col("order_date").alias("full_date")).agg(
            order_count(), revenue_sum()
        ),
        first=F.min("full_date"),
        last=F.max("full_date"),
    )
    all_dates = F.sequence(
        F.lit(date_range["first"]).cast("date"), F.lit(date_range["last"]).cast("date")
    )
    date_spine = (
        daily.select("region").distinct().withColumn("full_date", F.explode(all_dates))
    )
    return lookup_join(date_spine, daily, ["region", "full_date"]).fillna(
        {"total_orders": 0, "revenue_cents": 0}
    )


def trailing_revenue(daily: DataFrame) -> DataFrame:
    """Compute rolling 7-day, rolling 28-day and year-to-date revenue from a gap-free daily series."""
    region_window = Window.partitionBy("region").orderBy("full_date")
    ytd_window = Window.partitionBy("region", F.year("full_date")).orderBy("full_date")
    total = F.sum("revenue_cents")
    return daily.select(
        "region",
        "full_date",
        "total_orders",
        cents_to_amount("revenue_cents").alias("revenue"),
        cents_to_amount(total.over(region_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        cents_to_amount(total.over(region_window.rowsBetween(-27, 0))).alias(
            "revenue_28d"
        ),
        cents_to_amount(total.over(ytd_window)).alias("revenue_ytd"),
    )


def detect_daily_anomalies(
    daily: DataFrame,
    weeks: int = BASELINE_WEEKS,
    mad_threshold: float = ANOMALY_MAD_THRESHOLD,
) -> DataFrame:
    """Return days whose order count is an outlier compared with the same weekday in the preceding weeks.

    Uses the median as the baseline and the median absolute deviation (MAD), with a minimum of 1, as the spread,
    so that an earlier spike does not mask the next one.
    """
    weekday_window = Window.partitionBy("region", F.dayofweek("full_date")).orderBy(
        "full_date"
    )
    abs_deviations = F.transform(
        "baseline", lambda count: F.abs(count - F.col("expected_orders"))
    )
    residual = F.col("total_orders") - F.col("expected_orders")
    return (
        daily.withColumn(
            "baseline",
            F.collect_list("total_orders").over(weekday_window.rowsBetween(-weeks, -1)),
        )
        .where(F.size("baseline") == weeks)
        .withColumn("expected_orders", _array_median(F.col("baseline"), weeks))
        .withColumn(
            "spread", F.greatest(_array_median(abs_deviations, weeks), F.lit(1.0))
        )
        .where(F.abs(residual) > mad_threshold * F.col("spread"))
        .withColumn("direction", F.when(residual > 0, "spike").otherwise("drop"))
        .select(
            "region",
            "full_date",
            "total_orders",
            "expected_orders",
            "spread",
            "direction",
        )
    )


def like_for_like_days(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Join daily sales to the date dimension and compare them with the same weekday 52 weeks earlier.

    Dates after the last sale are treated as future dates, so their growth is null.
    """
    dates = build_date_dimension(sales.sparkSession, calendar)
    totals = checkpoint(sales.groupBy("date_key").agg(order_count(), revenue_sum()))
    daily = dates.join(totals, "date_key", "left")
    is_elapsed = F.col("date_key") <= totals.agg(F.max("date_key")).scalar()
    prior_year_cents = F.lag("revenue_cents", 52).over(
        Window.partitionBy("day_of_week").orderBy("full_date")
    )
    return daily.fillna({"total_orders": 0, "revenue_cents": 0}).select(
        *dates.columns,
        "total_orders",
        cents_to_amount("revenue_cents").alias("revenue"),
        cents_to_amount(prior_year_cents).alias("revenue_52_weeks_before"),
        F.when(
            is_elapsed,
            percent(F.col("revenue_cents") - prior_year_cents, prior_year_cents),
        ).alias("growth_pct"),
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue per region, with rolling and year-to-date totals."""
    return trailing_revenue(daily_sales(read_sales(spark, data_dir, geography=True)))


def daily_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List days when a region's sales spike or drop, for example due to promotions, outages or missing loads."""
    return detect_daily_anomalies(
        daily_sales(read_sales(spark, data_dir, geography=True))
    )


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every calendar day with its week, weekday, sales and weekday-aligned year-over-year growth."""
    return like_for_like_days(read_sales(spark, data_dir), Calendar.of(spark))


def _array_median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    return (F.get(sorted_values, (size - 1) // 2) + F.get(sorted_values, size // 2)) / 2
