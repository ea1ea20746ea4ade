"""Test report boundary conditions using a few synthetic orders and hand-calculated expected results."""

from datetime import date, datetime

from tallyhouse.jobs.transform import landing_to_kpis, net_sales
from tallyhouse.quality.orders import dq_amount_ranges, dq_revenue_identity
from tallyhouse.reports.daily import sales_calendar
from tallyhouse.reports.products import category_gross_margin, product_abc_classes
from tallyhouse.reports.revenue import revenue_growth_by_region
from tallyhouse.reports.segments import churn_risk_by_segment
from tests.shop import (
    customer,
    build_landing_rows,
    after_noon,
    order,
    order_line,
    product,
    write_tables,
)


def test_churn_risk_excludes_exactly_ninety_days_of_inactivity(spark, tmp_path):
    recency_days = {"today": 0, "ninety": 90, "older": 91}
    orders = [
        order(
            name, customer_id=name, order_date=after_noon(days=-days, hours=-days / 10)
        )
        for name, days in recency_days.items()
    ]
    customers = [customer(name, segment=name) for name in ("ninety", "older", "never")]
    result_df = churn_risk_by_segment(
        spark, write_tables(tmp_path, raw_orders=orders, raw_customers=customers)
    )
    assert sorted(result_df.collect()) == [
        ("Never", 1, 1, 1, 100),
        ("Ninety", 1, 0, 0, 0),
        ("Older", 1, 1, 0, 100),
    ]


def test_growth_is_null_when_comparison_month_has_no_sales(spark, tmp_path):
    revenues = {(2023, 3): 8.0, (2023, 12): 30.0, (2024, 1): 40.0, (2024, 3): 10.0}
    orders = [
        order(str(month), order_date=datetime(*month, 9), revenue=value)
        for month, value in revenues.items()
    ]
    result_df = revenue_growth_by_region(
        spark, write_tables(tmp_path, raw_orders=orders)
    ).drop("region")
    assert sorted(result_df.collect())[2:] == [
        (date(2024, 1, 1), 40, 30, 33.33, None, None),
        (date(2024, 3, 1), 10, None, None, 8, 25),
    ]


def test_tied_margins_share_rank_and_skip_next_rank(spark, tmp_path):
    revenues = {"A": 24.0, "B": 14.0, "C": 14.0, "D": 2.0}
    orders = [
        order(name, product_id=name, revenue=value)
        for name, value in (revenues | {"unknown": 99.0}).items()
    ]
    data_dir = write_tables(
        tmp_path,
        raw_orders=orders,
        raw_products=[product(n, category=n) for n in revenues],
    )
    result_df = category_gross_margin(spark, data_dir).select(
        "category", "gross_margin", "margin_rank"
    )
    assert set(result_df.collect()) == {
        ("A", 20, 1),
        ("B", 10, 2),
        ("C", 10, 2),
        ("D", -2, 4),
        (None, None, None),
    }


def test_revenue_identity_tolerates_exactly_one_cent_difference(spark, tmp_path):
    orders = [
        order(str(value), unit_price=0.1, quantity=3, revenue=value)
        for value in (0.28, 0.29, 0.31, 0.32)
    ]
    result_df = dq_revenue_identity(spark, write_tables(tmp_path, raw_orders=orders))
    assert sorted(result_df.collect()) == [("0.28", 0.28, 0.3), ("0.32", 0.32, 0.3)]


def test_abc_class_changes_when_preceding_cumulative_share_equals_threshold(
    spark, tmp_path
):
    orders = [
        order(name, product_id=name, revenue=value)
        for name, value in zip("abcd", (0.7, 0.1, 0.1, 0.05))
    ]
    data_dir = write_tables(
        tmp_path, raw_orders=[*orders, order("e", product_id="e", revenue=0.05)]
    )
    assert dict(
        product_abc_classes(spark, data_dir).select("product_id", "abc_class").collect()
    ) == dict(zip("abcde", "AABBC"))


def test_growth_is_null_after_last_sale_date(spark, tmp_path):
    orders = [
        order(str(days), order_date=after_noon(days=days))
        for days in (-365, -364, -363, 0)
    ]
    result_df = (
        sales_calendar(spark, write_tables(tmp_path, raw_orders=orders))
        .select("full_date", "growth_pct")
        .dropna()
    )
    assert dict(result_df.collect()) == {date(2024, 5, 14): -100, date(2024, 5, 15): 0}


def test_extreme_amounts_do_not_fail_rebuild_and_are_flagged_by_range_check(
    spark, tmp_path
):
    orders = [
        order("huge", revenue=1e17),
        order("absurd", revenue=1e300),
        order("usual", order_date=after_noon(days=31)),
    ]
    orders.append(
        order(
            "costly",
            product_id="P2",
            quantity=2 * 10**9,
            order_date=after_noon(days=62),
        )
    )
    products = [product(), product("P2", unit_price=1e10)]
    landing_rows = build_landing_rows("1.csv", ["header", *map(order_line, orders)])
    mart_df = landing_to_kpis(
        spark,
        write_tables(
            tmp_path / "landed", landing_orders=landing_rows, raw_products=products
        ),
    )
    assert mart_df.select(
        "total_orders", "total_revenue", "avg_order_value", "total_gross_margin"
    ).collect() == [
        (2, 1e17, 5e16, 1e17),
        (1, 10, 10, 6),
        (1, 10, 10, -8e18),
    ]
    data_dir = write_tables(
        tmp_path / "loaded", raw_orders=orders, raw_products=products
    )
    flagged_df = dq_amount_ranges(spark, data_dir).select(
        "order_id", "beyond_stored_totals"
    )
    assert dict(flagged_df.collect()) == {
        "huge": False,
        "absurd": True,
        "costly": False,
    }
    assert net_sales(spark, data_dir).count() == 4
