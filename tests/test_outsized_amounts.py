"""The RAW layer retains everything loaded, so reports must handle invalid amounts far larger than any real order."""

import math

import pytest

from tallyhouse.quality import orders
from tallyhouse.reports import (
    changes,
    customers,
    daily,
    order_history,
    products,
    revenue,
    segments,
)
from tests.running import parametrize_runs

REVENUE_REPORTS = [
    changes.revenue_change_drivers,
    customers.cohort_retention,
    customers.customer_overview,
    customers.customer_rfm,
    daily.daily_revenue_trend,
    daily.sales_calendar,
    order_history.kpi_restatement,
    products.category_gross_margin,
    products.margin_by_price_tier,
    products.product_abc_classes,
    products.top_products_by_category,
    revenue.bi_measures,
    revenue.kpi_cube,
    revenue.payment_method_mix,
    revenue.revenue_growth_by_region,
    revenue.sales_by_local_hour,
    segments.kpis_by_segment,
    segments.revenue_by_buyer_stage,
]


@parametrize_runs(*REVENUE_REPORTS, on=["outsized"])
def test_report_includes_largest_amount_and_only_finite_values(run):
    float_values = [
        value for row in run.rows for value in row.values() if isinstance(value, float)
    ]
    assert (
        all(map(math.isfinite, float_values)) and pytest.approx(1e300) in float_values
    )


@parametrize_runs(orders.dq_revenue_identity, on=["outsized"])
def test_revenue_identity_flags_revenue_inconsistent_with_price(run):
    assert {row["order_id"]: row["expected_revenue"] for row in run.rows} == {
        "huge": 10,
        "absurd": 10,
        "costly": 2e27,
    }


@parametrize_runs(orders.revenue_reconciliation, on=["outsized"])
def test_reconciliation_preserves_small_superseded_revenue_alongside_extreme_amounts(
    run,
):
    assert {"outcome": "superseded", "row_count": 1, "revenue": 10} in run.rows
