"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tallyhouse.quality.raw_tables import dq_column_profile
from tallyhouse.reports.browsing import product_browse_rank
from tallyhouse.reports.estimates import (
    QUANTILES,
    approx_active_visitors,
    approx_heavy_hitters,
    approx_order_value_quantiles,
    approx_unique_customers,
)
from tests.comparing import assert_matches_spec, get_spec_rows
from tests.plain_ranking import exact_page_rank
from tests.running import parametrize_runs
from tests.shop import read_table

DATASETS_WITH_HIGH_CARDINALITY = ["sample", "awkward", "crowded"]
DISTINCT_COUNT_COLUMNS = {
    approx_unique_customers: ["approx_customers"],
    approx_active_visitors: ["active_1d", "active_7d", "active_30d"],
    dq_column_profile: ["approx_distinct"],
}


@parametrize_runs(*DISTINCT_COUNT_COLUMNS, on=DATASETS_WITH_HIGH_CARDINALITY)
def test_distinct_counts_are_within_five_percent(run):
    approx_columns = DISTINCT_COUNT_COLUMNS[run.query]

    def index_by_exact_columns(rows: list[dict]) -> dict:
        return {
            tuple(item for item in row.items() if item[0] not in approx_columns): row
            for row in rows
        }

    rows = run.rows
    expected = index_by_exact_columns(get_spec_rows(run.data_dir, run.query.__name__))
    assert (
        len(rows) == len(expected)
        and index_by_exact_columns(rows).keys() == expected.keys()
    )
    for key, row in index_by_exact_columns(rows).items():
        for name in approx_columns:
            exact_count = expected[key][name]
            assert abs(row[name] - exact_count) <= (
                max(0.05 * exact_count, 2) if exact_count else 0
            ), (row, exact_count)


@parametrize_runs(dq_column_profile, on=["empty"])
def test_empty_tables_are_profiled_as_all_zero(run):
    assert_matches_spec(run.table, run.data_dir, "dq_column_profile")


@parametrize_runs(approx_order_value_quantiles, on=DATASETS_WITH_HIGH_CARDINALITY)
def test_quantiles_are_observed_values_within_rank_error(run):
    revenues = defaultdict(list)
    for sale in get_spec_rows(run.data_dir, "net_sales"):
        revenues[sale["order_date"].replace(day=1), sale["region"]].append(
            sale["revenue"]
        )
    rows = run.rows
    assert len(rows) == len(revenues)
    for row in rows:
        values = sorted(revenues[row["month_start"], row["region"]])
        assert (row["total_orders"], row["min_revenue"], row["max_revenue"]) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in QUANTILES.items():
            min_rank = math.floor((quantile - 0.002) * len(values))
            max_rank = math.ceil((quantile + 0.002) * len(values))
            assert row[name] in values[max(min_rank, 1) - 1 : max_rank]


@parametrize_runs(approx_heavy_hitters, on=["crowded"])
def test_heavy_hitters_are_detected_in_high_cardinality_data(run):
    page_counts = Counter(
        row["page_url"] for row in read_table(run.data_dir, "raw_web_events")
    )
    total = page_counts.total()
    rows = list(run.table.to_pandas().query("column_name == 'page_url'").itertuples())
    frequent_pages = {
        page for page, count in page_counts.items() if count >= 0.001 * total
    }
    assert frequent_pages and frequent_pages <= {row.item_value for row in rows}
    for row in rows:
        assert (
            row.total_count == total and page_counts[row.item_value] >= 0.0005 * total
        )
        assert abs(row.approx_count - page_counts[row.item_value]) <= 0.0005 * total


@parametrize_runs(product_browse_rank)
def test_browse_rank_matches_exact_page_rank_within_tolerance(run):
    views = get_spec_rows(run.data_dir, "browse_moves")
    edges = [(view["source"], view["target"]) for view in views if view["source"]]
    scores = exact_page_rank({view["target"] for view in views}, Counter(edges))
    out_degree, in_degree = map(Counter, zip(*edges))
    expected = [
        (node, in_degree[node], out_degree[node], pytest.approx(scores[node], rel=1e-3))
        for node in sorted(scores)
    ]
    assert sorted(tuple(row.values()) for row in run.rows) == expected
    assert sum(row["score"] for row in run.rows) == pytest.approx(1, abs=1e-9)
