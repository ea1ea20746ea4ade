"""Each model outperforms a simple baseline on held-out outcomes and handles edge cases and very small datasets."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.learning import recommendations
from tallyhouse.learning.buyers import churn_prediction, customer_value_forecast
from tallyhouse.learning.clusters import customer_clusters
from tallyhouse.learning.demand import revenue_forecast
from tallyhouse.learning.recommendations import product_recommendations
from tallyhouse.learning.returns import return_prediction
from tests.comparing import assert_same_rows, collect_rows, get_spec_rows, drop_columns
from tests.running import parametrize_runs
from tests.shop import order, read_table, write_tables

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)
PREDICTIONS = {
    churn_prediction: (OCTOBER, ["customer_id"], "churn_probability"),
    customer_value_forecast: (JULY, ["customer_id"], "predicted_revenue"),
    return_prediction: (JULY, ["order_id"], "return_probability"),
    revenue_forecast: (OCTOBER, ["region", "full_date"], "forecast_revenue"),
    product_recommendations: (JULY, ["customer_id", "product_id"], "score"),
}
DATASETS_WITH_LARGE_SAMPLE = ["sample", "large_sample", "awkward"]


def table(rows: list[dict], *index_cols: str) -> pd.DataFrame:
    return pd.DataFrame(rows).set_index(list(index_cols)).sort_index()


def split_sales_at_cutoff(
    data_dir: str, cutoff: date, horizon_days: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return sales before ``cutoff`` and in the horizon starting on it, with ``day`` as the offset from the cutoff."""
    sales = pd.DataFrame(get_spec_rows(data_dir, "net_sales"))
    sales["day"] = [(order_date - cutoff).days for order_date in sales.order_date]
    return sales[sales.day < 0], sales[sales.day.between(0, horizon_days - 1)]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def mean_squared_error(predicted: pd.Series | float, actual: pd.Series) -> float:
    return ((actual.astype(float) - predicted) ** 2).mean()


@parametrize_runs(churn_prediction, on=[*DATASETS_WITH_LARGE_SAMPLE, "opened_in_july"])
def test_churn_scores_meet_recency_auc_and_beat_constant_baseline(run):
    result = table(run.rows, "customer_id")
    train, holdout = split_sales_at_cutoff(run.data_dir, OCTOBER, 90)
    assert list(result.recency_days.items()) == list(
        (-train.groupby("customer_id").day.max()).items()
    )
    assert list(result.churned) == list(~result.index.isin(holdout.customer_id))
    assert result.churn_probability.between(0, 1).all()
    if len(result) >= 500:
        scores = result.churn_probability
        churned = result.churned
        assert (
            area_under_curve(scores, churned)
            >= area_under_curve(result.recency_days, churned) - 0.02
        )
        assert mean_squared_error(scores, churned) < mean_squared_error(
            churned.mean(), churned
        )


@parametrize_runs(
    customer_value_forecast, on=[*DATASETS_WITH_LARGE_SAMPLE, "opened_in_january"]
)
def test_value_forecast_meets_past_spend_rank_correlation_and_has_plausible_total(run):
    result = table(run.rows, "customer_id")
    train, holdout = split_sales_at_cutoff(run.data_dir, JULY, 180)
    assert list(result.index) == sorted(set(train.customer_id))
    for column, sales in (
        ("past_revenue", train[train.day >= -180]),
        ("actual_revenue", holdout),
    ):
        assert np.allclose(
            result[column],
            sales.groupby("customer_id")
            .revenue.sum()
            .reindex(result.index, fill_value=0),
        )
    assert result.predicted_revenue.between(0, np.inf, inclusive="left").all()
    if len(result) >= 500:
        correlation = result.rank().corr().actual_revenue
        assert correlation.predicted_revenue >= correlation.past_revenue - 0.02
        assert (
            0.5 <= result.predicted_revenue.sum() / result.actual_revenue.sum() <= 1.5
        )


@parametrize_runs(return_prediction, on=DATASETS_WITH_LARGE_SAMPLE)
def test_return_scores_beat_base_rate_and_meet_category_auc(run):
    result = table(run.rows, "order_id")
    orders = table(get_spec_rows(run.data_dir, "linked_orders"), "order_id").dropna(
        subset=["order_date", "order_status"]
    )
    orders = orders[
        orders.order_date.between(date(2023, 1, 1), date(2025, 12, 31))
    ].fillna({"category": "(none)"})
    orders = orders.assign(returned=orders.order_status == "RETURNED").query(
        "order_status != 'CANCELLED'"
    )
    train = orders[orders.order_date < JULY]
    holdout = orders[orders.order_date >= JULY]
    assert list(result.returned.items()) == list(holdout.returned.items())
    assert result.return_probability.between(0, 1).all()
    if len(result) >= 1000:
        scores = result.return_probability
        returned = result.returned
        base_rate = train.returned.mean()
        category_rates = holdout.category.map(
            train.groupby("category").returned.mean()
        ).fillna(base_rate)
        assert mean_squared_error(scores, returned) < mean_squared_error(
            base_rate, returned
        )
        assert (
            area_under_curve(scores, returned)
            >= area_under_curve(category_rates, returned) - 0.02
        )


@parametrize_runs(revenue_forecast, on=DATASETS_WITH_LARGE_SAMPLE)
def test_revenue_forecast_beats_weekly_seasonal_naive_baseline(run):
    result = table(run.rows, "region", "full_date")
    train, holdout = (
        sales.dropna(subset="region")
        for sales in split_sales_at_cutoff(run.data_dir, OCTOBER, 28)
    )
    grid = [(region, day) for region in sorted(set(train.region)) for day in range(28)]
    revenue = pd.concat([train, holdout]).groupby(["region", "day"]).revenue.sum()
    assert list(result.index) == [
        (region, OCTOBER + timedelta(days=day)) for region, day in grid
    ]
    assert np.allclose(result.actual_revenue, revenue.reindex(grid, fill_value=0))
    assert result.forecast_revenue.between(0, np.inf, inclusive="left").all()
    if len(holdout) >= 1000:
        baseline = revenue.reindex(
            [(region, day % 7 - 7) for region, day in grid], fill_value=0
        ).to_numpy()
        actual = result.actual_revenue
        assert mean_squared_error(result.forecast_revenue, actual) < mean_squared_error(
            baseline, actual
        )


@parametrize_runs(customer_clusters, on=DATASETS_WITH_LARGE_SAMPLE)
def test_clusters_are_compact_and_numbered_by_spend(run):
    rows = run.rows
    expected_rfm = drop_columns(
        get_spec_rows(run.data_dir, "customer_rfm"), "r_score", "f_score", "m_score"
    )
    assert_same_rows(drop_columns(rows, "cluster_id"), expected_rfm)
    result = pd.DataFrame(rows)
    assert list(result.groupby("cluster_id").monetary.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]
    if len(result) >= 500:
        features = np.log(result[["recency_days", "frequency", "monetary"]] + [1, 0, 0])
        features = (features - features.mean()) / features.std(ddof=0)
        centroids = features.groupby(result.cluster_id).mean().to_numpy()
        nearest_cluster = ((features.to_numpy()[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1) + 1
        assert (nearest_cluster == result.cluster_id).mean() >= 0.95
        model_inertia, spend_quartile_inertia = (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
            for labels in (
                result.cluster_id,
                pd.qcut(result.monetary.rank(method="first"), 4, labels=False),
            )
        )
        assert model_inertia < spend_quartile_inertia


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_few_distinct_customer_profiles_get_one_cluster_each(spark, tmp_path, kinds):
    revenues = [10.0] * 200 + [10.0 * profile for profile in range(2, kinds + 1)]
    orders = [
        order(f"O{n}", customer_id=f"C{n}", revenue=revenue)
        for n, revenue in enumerate(revenues)
    ]
    result_df = customer_clusters(
        spark, write_tables(tmp_path, raw_orders=orders)
    ).select("cluster_id", "monetary")
    assert set(result_df.collect()) == {
        (profile, 10.0 * profile) for profile in range(1, kinds + 1)
    }


@parametrize_runs(product_recommendations, on=[*DATASETS_WITH_LARGE_SAMPLE, "lopsided"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(run):
    result = table(run.rows, "customer_id", "suggestion_rank").reset_index()
    train, holdout = split_sales_at_cutoff(run.data_dir, JULY, 10_000)
    buyer_counts = train.groupby("product_id").customer_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    purchased = {
        customer_id: set(sales.product_id)
        for customer_id, sales in train.groupby("customer_id")
    }
    holdout_pairs = set(zip(holdout.customer_id, holdout.product_id))
    assert set(result.customer_id) == set(purchased) and np.isfinite(result.score).all()

    baseline_hits = 0
    for customer_id, rows in result.groupby("customer_id"):
        candidates = [
            product_id
            for product_id in best_sellers
            if product_id not in purchased[customer_id]
        ]
        assert list(rows.suggestion_rank) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert rows.product_id.is_unique and set(rows.product_id) <= set(candidates)
        ranking = list(zip(-rows.score, rows.product_id))
        assert ranking == sorted(ranking)
        baseline_hits += sum(
            (customer_id, product_id) in holdout_pairs for product_id in candidates[:10]
        )
    hits = len(holdout_pairs & set(zip(result.customer_id, result.product_id)))
    if len(purchased) >= 500:
        assert hits >= baseline_hits * (1.2 if len(purchased) >= 5000 else 1)


@parametrize_runs(product_recommendations)
def test_recommendations_match_brute_force_scoring(run):
    train, _ = split_sales_at_cutoff(run.data_dir, JULY, 0)
    purchases = train.drop_duplicates(["customer_id", "product_id"]).fillna(
        {"category": "(none)"}
    )
    buyer_counts = Counter(zip(purchases.product_id, purchases.category))
    category_counts = Counter(purchases.category)

    result = table(run.rows, "customer_id", "suggestion_rank")
    for customer_id, customer_purchases in purchases.groupby("customer_id"):
        purchased, affinity = set(customer_purchases.product_id), Counter(
            customer_purchases.category
        )
        affinity.update(
            {
                name: recommendations.PRIOR_PURCHASES * n / len(purchases)
                for name, n in category_counts.items()
            }
        )
        scores = {
            item: affinity[category] * count / category_counts[category]
            for (item, category), count in buyer_counts.items()
        }
        top_scores = sorted(
            (score for item, score in scores.items() if item not in purchased),
            reverse=True,
        )[:10]
        assert list(result.score[customer_id]) == pytest.approx(top_scores)
        assert [
            scores[item] for item in result.product_id[customer_id]
        ] == pytest.approx(top_scores)


@parametrize_runs(*PREDICTIONS, on=["sample"])
def test_outcomes_after_cutoff_do_not_leak_into_predictions(spark, run, tmp_path):
    cutoff, key_cols, prediction_col = PREDICTIONS[run.query]
    orders = get_spec_rows(run.data_dir, "newest_orders")
    for row in orders:
        if (row["order_date"] or datetime.min).date() >= cutoff and row[
            "order_status"
        ] == "completed":
            row["order_status"] = "returned"
    altered_dir = write_tables(
        tmp_path,
        raw_orders=orders,
        raw_products=read_table(run.data_dir, "raw_products"),
    )
    original, altered = (
        table(rows, *key_cols)[prediction_col]
        for rows in (run.rows, collect_rows(run.query(spark, altered_dir)))
    )
    pd.testing.assert_series_equal(altered, original, rtol=1e-6)
