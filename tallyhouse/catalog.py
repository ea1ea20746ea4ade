"""Registry of the reports, audits and models that can be run by name on a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import buyers, clusters, demand, recommendations, returns
from tallyhouse.plans import facts, staging
from tallyhouse.quality import attributes, deliveries, orders, raw_tables
from tallyhouse.reports import (
    browsing,
    changes,
    customers,
    daily,
    estimates,
    journeys,
    order_history,
    products,
    revenue,
    segments,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        staging.stg_orders,
        staging.stg_customers,
        staging.stg_web_events,
        facts.fact_orders_point_in_time,
        revenue.bi_measures,
        revenue.revenue_growth_by_region,
        revenue.kpi_cube,
        revenue.sales_by_local_hour,
        revenue.payment_method_mix,
        daily.sales_calendar,
        daily.daily_revenue_trend,
        daily.daily_order_anomalies,
        changes.revenue_change_drivers,
        order_history.kpi_restatement,
        order_history.order_status_transitions,
        products.category_gross_margin,
        products.margin_by_price_tier,
        products.top_products_by_category,
        products.product_abc_classes,
        products.supplier_return_rates,
        segments.kpis_by_segment,
        segments.churn_risk_by_segment,
        segments.revenue_by_buyer_stage,
        segments.segment_transitions,
        customers.customer_rfm,
        customers.cohort_retention,
        customers.customer_overview,
        customers.customer_identity_groups,
        journeys.web_visits,
        journeys.session_funnel,
        journeys.abandoned_carts,
        journeys.order_attribution,
        browsing.stockout_demand,
        browsing.products_viewed_together,
        browsing.product_browse_rank,
        estimates.approx_unique_customers,
        estimates.approx_active_visitors,
        estimates.approx_order_value_quantiles,
        estimates.approx_heavy_hitters,
        raw_tables.raw_row_counts,
        raw_tables.dq_not_null,
        raw_tables.dq_lengths,
        raw_tables.dq_unique_keys,
        raw_tables.dq_column_profile,
        raw_tables.load_audit,
        orders.dq_orphan_keys,
        orders.late_arriving_dimensions,
        orders.dq_revenue_identity,
        orders.dq_amount_ranges,
        orders.revenue_reconciliation,
        attributes.dq_price_tier,
        attributes.dq_invalid_emails,
        deliveries.event_schema_drift,
        deliveries.landing_field_faults,
        buyers.churn_prediction,
        buyers.customer_value_forecast,
        returns.return_prediction,
        clusters.customer_clusters,
        recommendations.product_recommendations,
        demand.revenue_forecast,
        demand.discount_response,
    )
}
