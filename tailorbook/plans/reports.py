"""Report jobs: each reads the store tables under a folder and returns one report.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame; nothing
is collected. Parameters keep the shop's defaults and can be overridden.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tailorbook.operators import customers as CU
from tailorbook.operators import finance as FI
from tailorbook.operators import forecasting as FC
from tailorbook.operators import marketing as MK
from tailorbook.operators import merchandising as MD
from tailorbook.operators import planning as PL
from tailorbook.operators import quality as QA
from tailorbook.operators import returns as RT
from tailorbook.operators import sales as S
from tailorbook.operators import seasonal as SE
from tailorbook.operators import statistics as ST
from tailorbook.operators import warehouse as WH
from tailorbook.sources.tables import Store


# Sales fact components
def line_revenue_allocation(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return S.line_revenue_allocation(s.orders, s.lines)


def line_adjustment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return S.line_adjustment_allocation(s.orders, s.lines, s.adjustments)


def order_coupon_labels(spark: SparkSession, folder: str) -> DataFrame:
    return S.order_coupons(Store(spark, folder).adjustments)


def order_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return S.order_payment_summary(s.orders, s.lines, s.payments)


def line_customization_ids(spark: SparkSession, folder: str) -> DataFrame:
    return S.line_customization_ids(Store(spark, folder).lines)


def line_personalization_flags(spark: SparkSession, folder: str) -> DataFrame:
    return S.line_personalization_flags(Store(spark, folder).lines)


def product_length_tags(spark: SparkSession, folder: str) -> DataFrame:
    return S.product_length_tags(Store(spark, folder).products)


def line_ship_dates(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return S.line_ship_dates(s.orders, s.lines, s.shipments)


def line_status(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return S.line_status(s.orders, s.lines, s.returns, s.shipments)


def return_reason_labels(spark: SparkSession, folder: str) -> DataFrame:
    return S.return_reason_labels(Store(spark, folder).returns)


def line_size_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return S.line_size_normalization(Store(spark, folder).lines)


def line_costs(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return S.line_costs(s.orders, s.lines, s.products)


# Customers
def customer_acquisitions(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return CU.customer_acquisitions(s.orders, s.lines, s.returns)


def new_vs_repeat_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return CU.new_vs_repeat(s.orders, s.lines, s.returns)


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return CU.purchase_history(s.orders, s.lines)


def engagement_levels(spark: SparkSession, folder: str, since: dt.date = dt.date(2018, 1, 1)) -> DataFrame:
    s = Store(spark, folder)
    return CU.engagement_levels(s.orders, s.lines, since)


def purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return CU.purchase_intervals(Store(spark, folder).orders)


def nps_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return CU.nps_monthly(s.surveys, s.orders)


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    return CU.approx_monthly_customers(Store(spark, folder).orders)


def ltv_by_city(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return CU.ltv_by_city(s.orders, s.lines)


# Finance
def demand_kpis_daily(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.demand_kpis_daily(s.orders, s.lines, s.adjustments)


def demand_returns_monthly(spark: SparkSession, folder: str, estimate_from: str = "2018-11") -> DataFrame:
    s = Store(spark, folder)
    return FI.demand_returns_monthly(s.orders, s.lines, s.returns, estimate_from)


def factory_performance(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.factory_performance(s.orders, s.lines, s.products, s.shipments)


def shipped_actuals_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.shipped_actuals_monthly(s.orders, s.lines, s.products, s.shipments, s.returns)


def currency_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.currency_summary(s.orders, s.lines, s.shipments)


def customer_contribution(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.customer_contribution(s.orders, s.lines, s.products, s.shipments, s.returns)


def order_revenue_cash_basis(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.order_revenue_cash_basis(s.orders, s.payments)


def promotion_costs_yearly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.promotion_costs_yearly(s.orders, s.adjustments)


def contribution_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.contribution_margin_monthly(s.orders, s.lines, s.products, s.returns, s.ads)


def kpi_ledger(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.kpi_ledger(FI.monthly_board_measures(
        s.orders, s.lines, s.products, s.returns, s.shipments, s.surveys, s.touches))


def board_scorecard(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    s = Store(spark, folder)
    return FI.board_scorecard(s.orders, s.lines, s.products, s.shipments, s.returns, s.surveys,
                              s.ads, grain)


# Merchandising
def style_ranking_dashboard(spark: SparkSession, folder: str, start=None, end=None,
                            ship_countries=(), collections=()) -> DataFrame:
    s = Store(spark, folder)
    return MD.style_ranking(s.orders, s.lines, s.products, s.returns, start, end,
                            ship_countries, collections)


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.headline_kpis(s.orders, s.lines)


def sales_by_country_top5(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.sales_by_country(s.orders, s.lines, 5)


def weekly_sales_yoy(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.weekly_sales_yoy(s.orders, s.lines)


def top_customizations(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.top_customizations(s.orders, s.lines, 10)


def monthly_customization_share(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.monthly_customization_share(s.orders, s.lines)


def sales_concentration_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.sales_concentration(s.orders, s.lines, s.products, s.returns)


def quarterly_style_ranks(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.quarterly_style_ranks(s.orders, s.lines, s.returns)


def product_page_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return MD.product_page_traffic(Store(spark, folder).touches)


def product_first_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.product_first_last_sale(s.products, s.orders, s.lines)


def make_time_by_product(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.make_time_by_product(s.orders, s.lines, s.shipments)


def catalog_live_on_date(spark: SparkSession, folder: str, on: dt.date = dt.date(2018, 6, 30)) -> DataFrame:
    return MD.catalog_live_on_date(Store(spark, folder).products, on)


# Returns
def monthly_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.monthly_return_rates(s.orders, s.lines, s.shipments, s.returns)


def return_rate_by_product(spark: SparkSession, folder: str, min_lines: int = 20) -> DataFrame:
    s = Store(spark, folder)
    return RT.return_rate_by_product(s.orders, s.lines, s.returns, min_lines)


def return_reason_mix(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.return_reason_mix(s.lines, s.returns)


def fit_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.fit_return_rates(s.orders, s.lines, s.products, s.returns)


def unify_processor_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return RT.unify_processor_refunds(Store(spark, folder).refund_feed)


def refund_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.refund_discrepancies(s.returns, s.refund_feed)


def return_timing_deciles(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.return_timing_deciles(s.lines, s.shipments, s.returns)


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.duplicate_charges(s.refund_feed, s.payments)


def recover_refund_amounts(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.recover_refund_amounts(s.returns, s.shipments, s.lines)


def key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.key_coverage(s.orders, s.returns)


# Marketing
def conversion_funnel_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MK.conversion_funnel(s.orders, s.lines)


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MK.last_touch_attribution(s.orders, s.touches)


def first_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MK.first_touch_attribution(s.orders, s.touches)


def sales_cycle_buckets(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MK.sales_cycle_buckets(s.orders, s.touches)


def cohort_assignment(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MK.order_cohorts(s.orders, s.touches)


def touch_paths(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MK.touch_paths(s.touches, s.orders)


def ad_attribute_split(spark: SparkSession, folder: str) -> DataFrame:
    return MK.ad_attributes(Store(spark, folder).ads)


def ad_kpis_by_attribute(spark: SparkSession, folder: str, attribute: str = "theme") -> DataFrame:
    return MK.ad_kpis_by_attribute(Store(spark, folder).ads, attribute)


def ad_action_totals(spark: SparkSession, folder: str) -> DataFrame:
    return MK.ad_action_totals(Store(spark, folder).ads)


def campaign_products(spark: SparkSession, folder: str) -> DataFrame:
    return MK.campaign_products(Store(spark, folder).ads)


def referrer_domains(spark: SparkSession, folder: str, source: str = "google") -> DataFrame:
    return MK.referrer_domains(Store(spark, folder).touches, source)


def ad_yoy_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return MK.ad_yoy_monthly(Store(spark, folder).ads)


def duplicate_keys_audit(spark: SparkSession, folder: str) -> DataFrame:
    return MK.duplicate_touch_ids(Store(spark, folder).touches)


# Quality
def payment_state_audit(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return QA.payment_state_audit(s.orders, s.payments)


def shipment_audit(spark: SparkSession, folder: str) -> DataFrame:
    return QA.shipment_audit(Store(spark, folder).shipments)


def order_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return QA.order_total_audit(s.orders, s.lines)


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return QA.order_status_counts(s.orders, s.returns)


# Materials, forecasting and statistics
def material_demand_weekly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FC.material_demand(s.orders, s.lines, s.products, "week")


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FC.seasonality_index(s.orders, s.lines)


def fabric_demand_forecast(spark: SparkSession, folder: str,
                           as_of: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    s = Store(spark, folder)
    return FC.fabric_demand_forecast(s.orders, s.lines, s.products, as_of)


def demand_tree_model(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FC.demand_tree_model(s.orders, s.lines, s.products)


def recursive_weekly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FC.recursive_weekly_forecast(s.orders, s.lines, s.products)


def return_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return ST.return_rate_outliers(s.orders, s.lines, s.returns)


def style_cohort_clusters(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return ST.style_cohort_clusters(s.orders, s.lines, s.touches)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ST.approx_order_value_quantiles(Store(spark, folder).orders)


# Further reports of the shop's own analyses
def cohort_order_mix(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MK.cohort_order_mix(s.orders, s.touches)


def segment_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return MK.segment_conversion(Store(spark, folder).touches)


def traffic_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return MK.traffic_kpis(Store(spark, folder).touches)


def demand_kpis_monthly_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.demand_kpis_monthly_by_cohort(s.orders, s.lines, s.touches)


def order_revenue_recognised(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.order_revenue_recognised(s.orders, s.shipments, s.payments)


def return_details(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.return_details(s.returns, s.lines, s.orders, s.shipments)


def order_refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.order_refund_summary(s.orders, s.lines, s.returns)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.reconcile_payments(s.refund_feed, s.payments)


def reconciled_returns_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.reconciled_returns_monthly(
        RT.reconcile_refunds(s.refund_feed, s.orders, s.payments, s.returns, s.shipments))


def monthly_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return CU.monthly_repeat_rate(s.orders, s.lines, s.shipments)


def style_tier_stats(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.style_tier_stats(MD.quarterly_style_ranks(s.orders, s.lines, s.returns))


def collection_comparison(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.collection_comparison(s.orders, s.lines, s.products, s.shipments, s.returns)


def make_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.make_time_curve(s.orders, s.lines, s.shipments)


def order_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return QA.order_completeness(Store(spark, folder).orders)


def seasonality_zscore(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FC.seasonality_zscore(s.orders, s.lines)


def forecast_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FC.compare_models(s.orders, s.lines, s.products)


# Sales breakdowns, customization and catalogue activity
def colour_sales_top10(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.colour_sales(s.orders, s.lines)


def collection_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.collection_sales_by_year(s.orders, s.lines, s.products)


def customization_trend_weekly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.customization_trend_weekly(s.orders, s.lines)


def dormant_products(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.dormant_products(s.products, s.orders, s.lines)


def customization_margin_yearly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.customization_margin_yearly(s.orders, s.lines, s.products)


def collection_share_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MK.collection_share_by_cohort(s.orders, s.lines, s.products, s.touches)


def kpi_matrix(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    """The board ledger for one calendar year, one column per month."""
    months = [f"{year}-{m:02d}" for m in range(1, 13)]
    return FI.kpi_matrix(kpi_ledger(spark, folder), months)


def ship_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.ship_time_histogram(s.orders, s.shipments)


def return_request_rates_yearly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return RT.return_request_rates_yearly(s.orders, s.lines, s.returns)


def nps_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MK.nps_by_cohort(s.surveys, s.orders, s.touches)


def catalog_launches(spark: SparkSession, folder: str) -> DataFrame:
    return MD.catalog_launches(Store(spark, folder).products)


def units_by_size_height(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.units_by_size_height(s.orders, s.lines)


def units_by_length_year(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.units_by_length_year(s.orders, s.lines, s.products)


def customization_option_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.customization_option_counts(s.orders, s.lines)


def signup_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return PL.signup_to_purchase(s.app_users, s.orders)


def app_member_sales_mix(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return PL.member_sales_mix(s.app_users, s.orders, s.lines, s.products)


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return PL.chat_transcripts(s.chat_messages)


def board_engagement(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return PL.board_engagement(s.boards, s.chat_messages, s.app_users)


def return_transit_days(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return WH.return_transit_days(s.warehouse_receipts, s.orders, s.shipments)


def style_profitability(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.style_profitability(s.orders, s.lines, s.products, s.shipments, s.returns)


def sales_fact_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return QA.sales_exclusions(s.orders, s.lines, s.payments)


def budget_variance(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return FI.budget_variance(s.orders, s.lines, s.products, s.shipments, s.returns, s.budgets)


def funnel_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MK.funnel_by_campaign(s.orders, s.lines, s.touches)


# Planning app and dashboard splits
def fabric_forecast_next_year(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return SE.fabric_forecast_next_year(s.orders, s.lines, s.products)


def seasonal_model_test(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return SE.seasonal_model_test(s.orders, s.lines, s.products)


def event_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return PL.event_lead_times(s.boards, s.app_users, s.orders)


def chat_engagement(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return PL.chat_engagement(s.chat_messages, s.app_users, s.orders)


def app_signups_timeline(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    s = Store(spark, folder)
    return PL.signups_timeline(s.app_users, s.orders, grain)


def board_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return PL.board_activity(s.boards, s.app_users)


def daily_sales_split(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.daily_sales_split(s.orders, s.lines, s.products, s.shipments, s.returns)


def custom_colour_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.custom_colour_rate(s.orders, s.lines)


def customization_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return MD.customization_revenue(s.orders, s.lines)


def size_survey_comparison(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return CU.size_survey_comparison(s.orders, s.lines, s.surveys)


def subscriber_retention(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return CU.subscriber_retention(s.orders, s.surveys)


def make_time_vs_score(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return CU.make_time_vs_score(s.surveys, s.orders, s.shipments)


def cohort_plan_scorecard(spark: SparkSession, folder: str, year: int = 2018) -> DataFrame:
    s = Store(spark, folder)
    return MK.cohort_plan_scorecard(s.orders, s.touches, s.budgets, year)
