"""Each report with reference SQL must return the same rows as DuckDB over the same tables."""

import pytest

from tailorbook.operators.reference_sql import REFERENCE_SQL
from tailorbook.plans import refresh, reports

from helpers import assert_same_rows, duckdb_conn, rows_of_duckdb, rows_of_spark

# Number of leading columns that identify a row of each report.
KEY_COLUMNS = {
    "currency_summary": 2, "order_revenue_cash_basis": 2, "promotion_costs_yearly": 2,
    "conversion_funnel_monthly": 2, "ad_action_totals": 2, "weekly_sales_yoy": 2,
    "material_demand_weekly": 3, "factory_performance": 2, "headline_kpis": None,
    "traffic_kpis": 2, "first_touch_attribution": 2, "make_time_by_product": 2,
    "fit_return_rates": 2, "sales_concentration_quintiles": 2, "quarterly_style_ranks": 2,
    "ltv_by_city": 2, "ad_yoy_monthly": 2, "campaign_products": 2, "line_customization_ids": 2,
    "collection_sales_by_year": 3, "customization_trend_weekly": 2, "customization_margin_yearly": 2,
    "collection_share_by_cohort": 2, "nps_by_cohort": 2, "units_by_size_height": 2,
    "units_by_length_year": 2, "funnel_by_campaign": 3, "app_member_sales_mix": 2, "chat_transcripts": 2,
    "event_lead_times": 2, "chat_engagement": 2, "daily_sales_split": 3, "custom_colour_rate_monthly": 2,
    "customization_revenue_monthly": 2, "size_survey_comparison": 2, "ad_spend_traffic": 2,
    "style_tier_stats": 2, "make_time_curve": 2, "cohort_order_mix": 2, "segment_conversion": 2,
}

# Reports that publish a table take the folder to write into.
WRITES = {"daily_kpis": refresh.daily_kpis_published, "product_cull": refresh.product_cull_export,
          "returns_reconciliation": refresh.returns_reconciliation,
          "warehouse_returns_reconciliation": refresh.warehouse_returns_reconciliation,
          "accepted_sales_fact": refresh.accepted_sales_fact, "ad_spend_traffic": refresh.ad_spend_traffic,
}


@pytest.fixture(scope="module")
def con(data_dir):
    return duckdb_conn(data_dir)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, con, name, out_dir):
    df = WRITES[name](spark, data_dir, out_dir) if name in WRITES else getattr(reports, name)(spark, data_dir)
    cols, got = rows_of_spark(df)
    want = rows_of_duckdb(con, REFERENCE_SQL[name], cols)
    assert_same_rows(got, want, KEY_COLUMNS.get(name, 1))
