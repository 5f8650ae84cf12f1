"""Each analytics and data-quality job against the SQL statement of its result."""

from __future__ import annotations

import pytest

from table_checks import assert_matches_sql, data_dir
from ordernest.plans import delivery, extracts, quality, sales

CASES = {
    "orders_since": (extracts.orders_since_job, extracts.ORDERS_SINCE_SQL),
    "customer_orders_since": (extracts.customer_orders_since_job, extracts.CUSTOMER_ORDERS_SINCE_SQL),
    "format_datetimes": (extracts.format_datetimes_job, extracts.FORMAT_DATETIMES_SQL),
    "late_share_by_supplier_region": (delivery.late_share_by_supplier_region_job,
                                      delivery.LATE_SHARE_BY_SUPPLIER_REGION_SQL),
    "on_time_orders_by_month": (delivery.on_time_orders_by_month_job, delivery.ON_TIME_ORDERS_BY_MONTH_SQL),
    "delay_stats_by_shipmode": (delivery.delay_stats_by_shipmode_job, delivery.DELAY_STATS_BY_SHIPMODE_SQL),
    "supplier_delivery_scorecard": (delivery.supplier_delivery_scorecard_job,
                                    delivery.SUPPLIER_DELIVERY_SCORECARD_SQL),
    "late_streak_by_supplier": (delivery.late_streak_by_supplier_job, delivery.LATE_STREAK_BY_SUPPLIER_SQL),
    "transit_backlog_by_day": (delivery.transit_backlog_by_day_job, delivery.TRANSIT_BACKLOG_BY_DAY_SQL),
    "lead_time_by_priority": (delivery.lead_time_by_priority_job, delivery.LEAD_TIME_BY_PRIORITY_SQL),
    "late_lines_rollup": (delivery.late_lines_rollup_job, delivery.LATE_LINES_ROLLUP_SQL),
    "top_late_parts": (delivery.top_late_parts_job, delivery.TOP_LATE_PARTS_SQL),
    "delay_histogram": (delivery.delay_histogram_job, delivery.DELAY_HISTOGRAM_SQL),
    "supplier_weekly_shipments": (delivery.supplier_weekly_shipments_job, delivery.SUPPLIER_WEEKLY_SHIPMENTS_SQL),
    "revenue_by_customer_region_year": (sales.revenue_by_customer_region_year_job,
                                        sales.REVENUE_BY_CUSTOMER_REGION_YEAR_SQL),
    "customer_order_summary": (sales.customer_order_summary_job, sales.CUSTOMER_ORDER_SUMMARY_SQL),
    "top_customers_per_nation": (sales.top_customers_per_nation_job, sales.TOP_CUSTOMERS_PER_NATION_SQL),
    "repeat_purchase_gap": (sales.repeat_purchase_gap_job, sales.REPEAT_PURCHASE_GAP_SQL),
    "monthly_cohort_retention": (sales.monthly_cohort_retention_job, sales.MONTHLY_COHORT_RETENTION_SQL),
    "trade_flows_by_nation_pair": (sales.trade_flows_by_nation_pair_job, sales.TRADE_FLOWS_BY_NATION_PAIR_SQL),
    "supply_margin_by_part_type": (sales.supply_margin_by_part_type_job, sales.SUPPLY_MARGIN_BY_PART_TYPE_SQL),
    "cheapest_supplier_per_part": (sales.cheapest_supplier_per_part_job, sales.CHEAPEST_SUPPLIER_PER_PART_SQL),
    "segment_priority_matrix": (sales.segment_priority_matrix_job, sales.SEGMENT_PRIORITY_MATRIX_SQL),
    "running_revenue_by_ship_day": (sales.running_revenue_by_ship_day_job, sales.RUNNING_REVENUE_BY_SHIP_DAY_SQL),
    "returned_share_by_brand": (sales.returned_share_by_brand_job, sales.RETURNED_SHARE_BY_BRAND_SQL),
    "line_status_summary": (sales.line_status_summary_job, sales.LINE_STATUS_SUMMARY_SQL),
    "source_quality_report": (quality.source_quality_report_job, quality.SOURCE_QUALITY_REPORT_SQL),
    "quarantine_orphan_lines": (quality.quarantine_orphan_lines_job, quality.QUARANTINE_ORPHAN_LINES_SQL),
    "quarantine_bad_dates": (quality.quarantine_bad_dates_job, quality.QUARANTINE_BAD_DATES_SQL),
    "orders_without_lines": (quality.orders_without_lines_job, quality.ORDERS_WITHOUT_LINES_SQL),
    "unmatched_line_references": (quality.unmatched_line_references_job, quality.UNMATCHED_LINE_REFERENCES_SQL),
    "repeated_line_numbers": (quality.repeated_line_numbers_job, quality.REPEATED_LINE_NUMBERS_SQL),
    "dedupe_lines": (quality.dedupe_lines_job, quality.DEDUPE_LINES_SQL),
    "conflicting_dimension_keys": (quality.conflicting_dimension_keys_job, quality.CONFLICTING_DIMENSION_KEYS_SQL),
    "order_total_mismatch": (quality.order_total_mismatch_job, quality.ORDER_TOTAL_MISMATCH_SQL),
    "order_status_mismatch": (quality.order_status_mismatch_job, quality.ORDER_STATUS_MISMATCH_SQL),
}


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, source):
    job, sql = CASES[name]
    d = data_dir(source)
    assert_matches_sql(job(spark, d), d, sql)
