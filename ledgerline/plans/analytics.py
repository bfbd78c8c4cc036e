"""Report entry points over the warehouse: each takes the landing folder and a load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import analytics, kpis, order_history, quality, related
from ledgerline.operators.dimensions import build_dim_date
from ledgerline.plans.common import builds, resolve_day
from ledgerline.plans.gold import DATE_RANGE
from ledgerline.operators.snapshots import silver_catalogue_snapshot
from ledgerline.operators.punctuality import missed_loads
from ledgerline.sources.landing import Landing

#: The account that all guests of the shop order through.
GUEST_CHECKOUT = "CU0000000001"


def _calendar(spark: SparkSession) -> DataFrame:
    return build_dim_date(spark, *DATE_RANGE)


def top_customers_by_lifetime_value(spark: SparkSession, landing_root: str, load_date=None,
                                    k: int = 100) -> DataFrame:
    b = builds(spark, landing_root, load_date)
    customers = b.customer_dim().checkpoint()
    from ledgerline.operators.facts import build_fact_sales
    sales = build_fact_sales(b.silver_orders(), customers, b.product_dim(), b.warehouse_dim(),
                             b.day)
    return analytics.top_customers_by_lifetime_value(kpis.kpi_customer_clv(sales), customers, k)


def revenue_by_warehouse_region(spark: SparkSession, landing_root: str,
                                load_date=None) -> DataFrame:
    b = builds(spark, landing_root, load_date)
    return analytics.revenue_by_warehouse_region(b.fact_sales(), b.warehouse_dim(),
                                                 _calendar(spark))


def order_status_mix_monthly(spark: SparkSession, landing_root: str,
                             load_date=None) -> DataFrame:
    return analytics.order_status_mix_monthly(builds(spark, landing_root, load_date)
                                              .silver_orders())


def stock_below_threshold(spark: SparkSession, landing_root: str, load_date=None) -> DataFrame:
    b = builds(spark, landing_root, load_date)
    return analytics.stock_below_threshold(b.inventory(), b.catalogue())


def inventory_movement_monthly(spark: SparkSession, landing_root: str,
                               load_date=None) -> DataFrame:
    landing = Landing(spark, landing_root)
    day = resolve_day(load_date)
    return analytics.inventory_movement_monthly(
        landing.stock_snapshots, silver_catalogue_snapshot(landing.catalogue_snapshots, day))


def stock_daily_by_warehouse(spark: SparkSession, landing_root: str) -> DataFrame:
    return analytics.stock_daily_by_warehouse(Landing(spark, landing_root).stock_snapshots)


def rolling_7day_revenue(spark: SparkSession, landing_root: str, load_date=None) -> DataFrame:
    return analytics.rolling_7day_revenue(builds(spark, landing_root, load_date).fact_sales())


def revenue_rollup_by_period(spark: SparkSession, landing_root: str,
                             load_date=None) -> DataFrame:
    b = builds(spark, landing_root, load_date)
    return analytics.revenue_rollup_by_period(b.fact_sales(), b.product_dim(), _calendar(spark))


def order_fulfilment_lead_time(spark: SparkSession, landing_root: str,
                               load_date=None) -> DataFrame:
    return analytics.order_fulfilment_lead_time(builds(spark, landing_root, load_date)
                                                .silver_orders())


def orders_without_catalogue_match(spark: SparkSession, landing_root: str,
                                   load_date=None) -> DataFrame:
    b = builds(spark, landing_root, load_date)
    return analytics.orders_without_catalogue_match(b.silver_orders(), b.catalogue())


def approx_monthly_order_count(spark: SparkSession, landing_root: str,
                               load_date=None) -> DataFrame:
    b = builds(spark, landing_root, load_date)
    return analytics.approx_monthly_order_count(b.fact_sales(), b.product_dim(),
                                                _calendar(spark))


def approx_lifetime_value_quantiles(spark: SparkSession, landing_root: str,
                                    load_date=None) -> DataFrame:
    b = builds(spark, landing_root, load_date)
    return analytics.approx_lifetime_value_quantiles(kpis.kpi_customer_clv(b.fact_sales()))


def approx_distinct_customers_monthly(spark: SparkSession, landing_root: str,
                                      load_date=None) -> DataFrame:
    return analytics.approx_distinct_customers_monthly(builds(spark, landing_root, load_date)
                                                       .silver_orders())


def late_order_events(spark: SparkSession, landing_root: str) -> DataFrame:
    return quality.late_order_events(Landing(spark, landing_root).order_feed)


def duplicate_order_events(spark: SparkSession, landing_root: str) -> DataFrame:
    return quality.duplicate_order_events(Landing(spark, landing_root).order_feed)


def data_quality_summary(spark: SparkSession, landing_root: str) -> DataFrame:
    landing = Landing(spark, landing_root)
    return quality.data_quality_summary(landing.order_feed, landing.crm_extracts,
                                        landing.stock_snapshots, landing.catalogue_snapshots,
                                        landing.warehouse_sites)


def order_lifecycle_fact(spark: SparkSession, landing_root: str) -> DataFrame:
    """When each order was placed, paid, shipped, delivered, cancelled or returned."""
    return order_history.order_lifecycle(Landing(spark, landing_root).order_feed)


def customer_cohort_retention(spark: SparkSession, landing_root: str, load_date=None) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return order_history.cohort_retention(builds(spark, landing_root, load_date).silver_orders())


def related_products(spark: SparkSession, landing_root: str, load_date=None, k: int = 10,
                     shared_accounts=(GUEST_CHECKOUT,)) -> DataFrame:
    """The products that most buyers of each product bought too."""
    return related.related_products(builds(spark, landing_root, load_date).silver_orders(),
                                    shared_accounts, k)


def stock_cover_by_product(spark: SparkSession, landing_root: str, load_date=None,
                           days: int = 30) -> DataFrame:
    """How many days the stock of each product lasts at the recent rate of orders."""
    b = builds(spark, landing_root, load_date)
    return order_history.stock_cover(b.silver_orders(), b.inventory(), b.day, days)


def missed_source_loads(spark: SparkSession, landing_root: str) -> DataFrame:
    """Scheduled loads of active sources that never arrived."""
    landing = Landing(spark, landing_root)
    days = None
    for source in landing.source_control.collect():
        feed = landing.feed_of(source.asDict())
        if feed is None:
            continue
        landed = landing.feed(feed).select(F.lit(source.source_system).alias("source_system"),
                                           F.to_date("landed_at").alias("day")).distinct()
        days = landed if days is None else days.unionByName(landed)
    return missed_loads(landing.source_control, days)


def pii_column_scan(spark: SparkSession, landing_root: str) -> DataFrame:
    """Personal-data classification of the text columns of the customer and order feeds.

    Bronze and Silver carry the same columns as these feeds, so the tags
    apply to every layer.
    """
    from ledgerline.operators.privacy import pii_column_scan as scan
    from ledgerline.sources.api_pages import parse_order_pages
    landing = Landing(spark, landing_root)
    api_rows, _ = parse_order_pages(landing.order_api_pages)
    return scan({"crm_extracts": landing.crm_extracts, "order_feed": landing.order_feed,
                 "order_api_pages": api_rows})
