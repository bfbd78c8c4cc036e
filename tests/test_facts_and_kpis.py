"""Facts, KPIs and reports over a few orders made up for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.operators import analytics, facts, kpis
from ledgerline.operators.dimensions import build_dim_date

DAY = dt.date(2024, 6, 30)
MAY, JUNE = dt.date(2024, 5, 1), dt.date(2024, 6, 1)


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(
        [("o1", "c1", "p1", "w1", dt.date(2024, 5, 6), dt.date(2024, 5, 10), 3, D("10.25"), D("0.10"), "PAID"),
         ("o2", "c2", "gone", "w9", DAY, None, 1, D("100.00"), D("0.00"), "NEW"),
         ("o3", "c2", "p1", "w1", dt.date(2024, 5, 31), dt.date(2024, 6, 2), 2, D("1.00"), D("0.00"), "NEW")],
        "order_id string, customer_id string, product_id string, warehouse_id string, order_date date, "
        "delivery_date date, quantity int, unit_price decimal(10,2), discount decimal(5,2), order_status string")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(
        [(10, "c1", "Oslo", JUNE, None, True), (11, "c2", "Bonn", dt.date(2024, 1, 1), JUNE, False),
         (12, "c2", "Rome", JUNE, None, True)],
        "customer_sk bigint, customer_id string, city string, start_date date, end_date date, is_current boolean")


@pytest.fixture(scope="module")
def keys(spark):
    return (spark.createDataFrame([("p1", 1)], "product_id string, product_sk bigint"),
            spark.createDataFrame([("w1", 5)], "warehouse_id string, warehouse_sk bigint"))


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(
        [("a", 10, 1, 1, 20240630, 2, D("6000.00")), ("b", 10, 1, 2, 20240701, 1, D("-1000.50")),
         ("c", None, 2, None, 20240701, 1, D("10.00")), ("d", 12, 9, 1, 20240707, 5, D("1.00"))],
        "order_id string, customer_sk bigint, product_sk bigint, warehouse_sk bigint, date_key int, "
        "quantity int, net_revenue decimal(14,2)")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(1, "Toys"), (2, "Audio"), (3, "Garden")], "product_sk bigint, category string")


@pytest.fixture(scope="module")
def calendar(spark):
    return build_dim_date(spark, JUNE, dt.date(2024, 7, 31))


def test_sales_fact_takes_current_keys_and_rounds_revenue_once(orders, customers, keys):
    assert rows(facts.build_fact_sales(orders, customers, *keys, DAY)) == {
        ("o1", 10, 1, 5, 20240506, 3, D("13.02"), D("0.10"), D("39.05"), D("35.15"), "PAID", DAY),
        ("o2", 12, None, None, 20240630, 1, D("127.00"), D("0.00"), D("127.00"), D("127.00"), "NEW", DAY),
        ("o3", 12, 1, 5, 20240531, 2, D("1.27"), D("0.00"), D("2.54"), D("2.54"), "NEW", DAY)}


def test_point_in_time_fact_takes_the_version_of_the_order_date(orders, customers, keys):
    fact = facts.build_fact_sales_point_in_time(orders, customers, *keys, DAY)
    assert rows(fact.select("order_id", "customer_sk")) == {("o1", 10), ("o2", 12), ("o3", 11)}


def test_inventory_fact(spark, keys):
    stock = spark.createDataFrame(
        [("p1", "w1", DAY, 5, 7, 1, 2), ("gone", "w1", DAY, None, 7, None, 0)],
        "product_id string, warehouse_id string, snapshot_date date, stock_on_hand int, "
        "reorder_threshold int, units_received int, units_dispatched int")
    assert rows(facts.build_fact_inventory(stock, *keys, DAY)) == {
        (1, 5, 20240630, 5, 7, 1, 2, -2, DAY), (None, 5, 20240630, None, 7, None, 0, None, DAY)}


def test_monthly_revenue_and_its_subtotals(sales, products, calendar):
    monthly = {(2024, 6, "Toys", D("6000.00"), 2, 1), (2024, 7, "Toys", D("-1000.50"), 1, 1),
               (2024, 7, "Audio", D("10.00"), 1, 1), (2024, 7, None, D("1.00"), 5, 1)}
    assert rows(kpis.kpi_monthly_revenue(sales, products, calendar)) == monthly
    assert rows(analytics.revenue_rollup_by_period(sales, products, calendar)) == {
        *(("year_month_category", *row) for row in monthly),
        ("year_month", 2024, 6, None, D("6000.00"), 2, 1), ("year_month", 2024, 7, None, D("-989.50"), 7, 3),
        ("year", 2024, None, None, D("5010.50"), 9, 4), ("total", None, None, None, D("5010.50"), 9, 4)}


def test_lifetime_value_and_top_customers(sales, customers):
    clv = kpis.kpi_customer_clv(sales)
    assert rows(clv) == {(10, D("4999.50"), "Silver"), (None, D("10.00"), "Bronze"), (12, D("1.00"), "Bronze")}
    assert rows(analytics.top_customers_by_lifetime_value(clv, customers, 1)) == {
        (1, 10, "c1", "Oslo", D("4999.50"), "Silver")}


def test_inventory_turnover(spark, products):
    stock = spark.createDataFrame([(1, 5, 2), (1, 1, None), (1, None, 1), (2, 1, 3), (3, 4, 0)],
                                  "product_sk bigint, units_dispatched int, stock_on_hand int")
    assert rows(kpis.kpi_inventory_turnover(stock, products)) == {
        ("Toys", 6, D("1.50"), D("4.0000")), ("Audio", 1, D("3.00"), D("0.3333")), ("Garden", 4, D("0.00"), None)}


def test_revenue_by_region_and_trailing_week(spark, sales, calendar):
    sites = spark.createDataFrame([(1, "North", "DE"), (2, "North", "DE")],
                                  "warehouse_sk bigint, region string, country string")
    assert rows(analytics.revenue_by_warehouse_region(sales, sites, calendar)) == {
        (2024, 2, "North", "DE", D("6000.00"), 1, 2, 1), (2024, 3, "North", "DE", D("-999.50"), 2, 6, 2),
        (2024, 3, None, None, D("10.00"), 1, 1, 0)}
    assert rows(analytics.rolling_7day_revenue(sales)) == {
        (DAY, D("6000.00"), D("6000.00"), 1), (dt.date(2024, 7, 1), D("-990.50"), D("5009.50"), 3),
        (dt.date(2024, 7, 7), D("1.00"), D("-989.50"), 3)}


def test_order_reports(spark, orders):
    assert rows(analytics.order_status_mix_monthly(orders)) == {
        (MAY, "PAID", 1, 0.5), (MAY, "NEW", 1, 0.5), (JUNE, "NEW", 1, 1.0)}
    assert rows(analytics.order_fulfilment_lead_time(orders)) == {("w1", MAY, 2, 3.0, 4)}
    catalogue = spark.createDataFrame([("p1",)], "product_id string")
    assert rows(analytics.orders_without_catalogue_match(orders, catalogue)) == {("gone", 1, 1, DAY, DAY)}
    assert rows(analytics.approx_distinct_customers_monthly(orders)) == {(MAY, 2, 2), (JUNE, 1, 1)}


def test_stock_at_the_threshold_counts_as_low(spark):
    stock = spark.createDataFrame(
        [("p1", "w1", DAY, 5, 7), ("p1", "w2", DAY, 7, 7), ("p2", "w1", DAY, 8, 7), ("p2", "w2", DAY, None, 7)],
        "product_id string, warehouse_id string, snapshot_date date, stock_on_hand int, reorder_threshold int")
    catalogue = spark.createDataFrame([("p1", "Toys")], "product_id string, category string")
    assert rows(analytics.stock_below_threshold(stock, catalogue)) == {
        ("p1", "w1", DAY, 5, 7, 2, "Toys"), ("p1", "w2", DAY, 7, 7, 0, "Toys")}


def test_an_over_large_order_does_not_stop_the_others(spark):
    """Made-up order whose revenue doesn't fit its column: NULL for that row alone."""
    orders = spark.createDataFrame([(2_000_000_000, D("99999999.99"), D("0.00")),
                                    (2, D("10.00"), D("0.50"))],
                                   "quantity int, unit_price decimal(10,2), discount decimal(5,2)")
    got = facts.add_revenue(orders).select("gross_revenue", "net_revenue").collect()
    assert [tuple(r) for r in got] == [(None, None), (D("25.40"), D("12.70"))]
