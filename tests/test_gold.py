import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.kpis import bucket_by_thresholds
from ledgerline.plans.common import builds
from ledgerline.plans.gold import gold_star_load, kpi_reconciliation


def test_clv_bucket_boundaries(spark):
    values = ["10000.00", "9999.99", "5000.00", "1000.00", "999.99", "-5.00", None]
    df = spark.createDataFrame([(Decimal(v) if v else None,) for v in values], "v decimal(14,2)")
    got = [r.b for r in df.select(bucket_by_thresholds(F.col("v")).alias("b")).collect()]
    assert got == ["Platinum", "Gold", "Gold", "Silver", "Bronze", "Bronze", "Bronze"]


def test_fact_rows_and_revenue_rounding(spark, small):
    b = builds(spark, small, "2024-06-30")
    silver = b.silver_orders()
    fact = b.fact_sales().checkpoint()
    assert fact.count() == silver.count()
    assert fact.select("order_id").distinct().count() == fact.count()
    exact = silver.select("order_id", (F.col("quantity") * F.col("unit_price") * F.lit(
        Decimal("1.27"))).alias("p"))
    joined = fact.join(exact, "order_id")
    assert joined.filter(F.round("p", 2) != F.col("gross_revenue")).count() == 0


def test_kpis_reconcile_with_facts(spark, small, scratch):
    checks = kpi_reconciliation(spark, small, "2024-06-30", warehouse=scratch)
    assert all(r.ok for r in checks.collect())


def test_gold_load_writes_nine_tables(spark, small, scratch):
    log = {r.table_name: r.row_count for r in gold_star_load(spark, small, "2024-06-30",
                                                             warehouse=scratch).collect()}
    assert len(log) == 9
    assert log["date_dim"] == (dt.date(2030, 12, 31) - dt.date(2020, 1, 1)).days + 1


def test_backfill_matches_single_date_facts(spark, small, scratch):
    from ledgerline.plans.gold import backfill_daily_facts
    out = {r.load_date: r for r in backfill_daily_facts(
        spark, small, "2024-02-10", "2024-02-20", warehouse=scratch).collect()}
    assert len(out) == 11
    for day in (dt.date(2024, 2, 10), dt.date(2024, 2, 20)):
        b = builds(spark, small, day)
        sales = b.fact_sales().agg(F.count(F.lit(1)), F.sum("net_revenue")).first()
        stock = b.fact_inventory().agg(F.count(F.lit(1)), F.sum("units_dispatched")).first()
        got = out[day]
        assert (got.sales_rows, got.net_revenue_total) == (sales[0], sales[1])
        assert (got.inventory_rows, got.units_dispatched_total) == (stock[0], stock[1])
