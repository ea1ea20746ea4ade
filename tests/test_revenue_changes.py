"""Revenue change attribution identifies an injected driver and reconciles to each month's total change."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import product as combinations_of

import pytest

from tallyhouse.reports.changes import (
    DIMENSIONS,
    REMAINDER_LABEL,
    revenue_change_drivers,
)
from tests.comparing import get_spec_rows
from tests.running import parametrize_runs
from tests.shop import order, product, write_tables


def test_identifies_injected_revenue_drop(spark, tmp_path):
    combinations = combinations_of(
        [1, 2], ["Europe", "Asia Pacific"], ["Tents", "Shoes"], ["card", "wallet"]
    )
    orders = [
        order(
            f"O{index}",
            order_date=datetime(2024, month, 9),
            shipping_region=region,
            product_id=product_id,
            payment_method=payment,
            revenue=(
                10.0 if (month, region, product_id) == (2, "Europe", "Tents") else 100.0
            ),
        )
        for index, (month, region, product_id, payment) in enumerate(combinations)
    ]
    products = [product(name, category=name) for name in ("Tents", "Shoes")]
    drivers_df = revenue_change_drivers(
        spark, write_tables(tmp_path, raw_orders=orders, raw_products=products)
    )
    assert set(drivers_df.collect()) == {
        (
            date(2024, 2, 1),
            1,
            "region=Europe, category=Tents",
            200.0,
            20.0,
            -180.0,
            -180.0,
            1.0,
        ),
        (date(2024, 2, 1), None, REMAINDER_LABEL, 600.0, 600.0, 0.0, -180.0, 0.0),
    }


@parametrize_runs(revenue_change_drivers)
def test_each_sale_is_attributed_to_first_matching_slice(run):
    sales = defaultdict(list)
    slices = defaultdict(list)
    for sale in get_spec_rows(run.data_dir, "sales"):
        terms = {
            f"{name}={'(none)' if sale[name] is None else sale[name]}"
            for name in DIMENSIONS
        }
        sales[sale["month_start"]].append(({*terms, REMAINDER_LABEL}, sale["revenue"]))
    for row in run.rows:
        slices[row["month_start"]].append(row)
    assert set(sales) - {min(sales)} <= set(slices)

    for month, rows in slices.items():
        rows.sort(key=lambda row: (row["slice_rank"] is None, row["slice_rank"]))
        for name, period in (
            ("revenue", month),
            ("prev_month_revenue", (month - timedelta(days=1)).replace(day=1)),
        ):
            remaining = sales[period]
            for row in rows:
                slice_terms = set(row["slice"].split(", "))
                assert row[name] == pytest.approx(
                    sum(revenue for terms, revenue in remaining if slice_terms <= terms)
                )
                remaining = [
                    (terms, revenue)
                    for terms, revenue in remaining
                    if not slice_terms <= terms
                ]
            assert not remaining
        assert sum(row["revenue_change"] for row in rows) == pytest.approx(
            rows[0]["month_change"], abs=1e-6
        )
