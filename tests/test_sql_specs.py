"""Every query that is fully expressible in SQL matches its SQL spec exactly."""

from tallyhouse.catalog import REPORTS
from tallyhouse.jobs.incremental import surrogate_keys
from tallyhouse.jobs.transform import (
    dq_report,
    mart_revenue_kpis,
    net_sales,
    transform_run,
)
from tests.comparing import assert_matches_spec
from tests.running import parametrize_runs

# These reports have approximate or model-derived columns and are tested separately.
APPROXIMATE_REPORTS = {
    "approx_active_visitors",
    "approx_order_value_quantiles",
    "approx_unique_customers",
    "churn_prediction",
    "customer_clusters",
    "customer_value_forecast",
    "dq_column_profile",
    "product_browse_rank",
    "product_recommendations",
    "return_prediction",
    "revenue_change_drivers",
    "revenue_forecast",
}
# This report parses files, so it is checked against Python's parsers instead.
REPORTS_WITHOUT_SQL = {"landing_field_faults"}
JOBS = [mart_revenue_kpis, net_sales, dq_report, transform_run, surrogate_keys]
EXACT_JOBS = [
    *JOBS,
    *(
        report
        for name, report in REPORTS.items()
        if name not in APPROXIMATE_REPORTS | REPORTS_WITHOUT_SQL
    ),
]


@parametrize_runs(*EXACT_JOBS, on=["sample", "awkward", "empty"])
def test_query_matches_sql_spec(run):
    assert_matches_spec(run.table, run.data_dir, run.query.__name__)


@parametrize_runs(
    *(REPORTS[name] for name in sorted(APPROXIMATE_REPORTS - {"dq_column_profile"})),
    on=["empty"]
)
def test_approximate_reports_return_no_rows_for_empty_input(run):
    assert run.rows == []
