"""Reports on the small invented store, against results worked out by hand."""

import datetime as dt

import pytest

from fixtures import EDGE, write_tables
from marketlens.plans import reports


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("edge")), EDGE)


def rows(df):
    return sorted(tuple(float(v) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_top_products_merges_names_and_counts_lines(spark, edge):
    assert rows(reports.top_products(spark, edge)) == [("hammer", 5, 340.0), ("kite", 1, 20.0), ("loose", 1, 40.0)]


def test_category_shares_use_all_lines(spark, edge):
    assert rows(reports.category_revenue(spark, edge)) == [(1, "tools", 340.0, 85.0), (2, "toys", 20.0, 5.0)]


def test_monthly_trend_lag_skips_empty_months(spark, edge):
    got = rows(reports.monthly_sales_trend(spark, edge, as_of="2024-06-30"))
    assert got == [(2023, 3, 110.0, None), (2024, 1, 50.0, 110.0), (2024, 3, 40.0, 50.0)]


def test_customers_without_orders(spark, edge):
    assert rows(reports.customers_without_orders(spark, edge)) == [(4, "Cy", "Orr", "South", None)]


def test_low_stock_excludes_exactly_twenty(spark, edge):
    got = rows(reports.low_stock_alerts(spark, edge))
    assert got == [(2, "hammer", 5, dt.date(2024, 1, 1), 2), (4, "kite", 19, None, 1)]


def test_payment_shares_count_orphan_payments(spark, edge):
    assert rows(reports.payment_status_rates(spark, edge)) == [("Refunded", 1, 25.0), ("Succeeded", 2, 50.0)]


def test_margin_rank_lowest_first(spark, edge):
    got = rows(reports.product_profit_margin(spark, edge))
    assert got == [(1, "hammer", 88.0, 40.0, 2), (2, "hammer", 90.0, 75.0, 4), (3, "kite", 4.0, 20.0, 1), (4, "loose", 20.0, 50.0, 3)]


def test_inactive_seller_reports_largest_line(spark, edge):
    assert rows(reports.inactive_sellers(spark, edge, as_of="2024-06-30")) == [(2, dt.date(2023, 3, 1), 100.0)]


def test_segments_match_status_case_sensitively(spark, edge):
    assert rows(reports.customer_segments(spark, edge)) == [("Ann Lee", 4, 2, "New"), ("Bo ", 3, 0, "New")]


def test_carrier_days_weighted_by_lines(spark, edge):
    assert rows(reports.shipping_provider_revenue(spark, edge)) == [("a", 2, 200.0, 0.0), ("b", 3, 150.0, 8.0)]


def test_revenue_decline_smallest_first(spark, edge):
    got = rows(reports.revenue_decline(spark, edge))
    assert got == [(1, 100.0, 90.0, 10.0, -10.0), (2, 100.0, 20.0, 80.0, -80.0)]


def test_shipping_delay_boundary(spark, edge):
    got = [(r.shipping_id, r.days_to_ship) for r in reports.shipping_delays(spark, edge).collect()]
    assert got == [(2, 6)]
