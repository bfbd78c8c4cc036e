"""Gold KPI tables computed from the facts, and their reconciliation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lifetime-value buckets: lower bound (inclusive) and name, highest first.
CLV_TIERS = ((Decimal("10000"), "Platinum"), (Decimal("5000"), "Gold"),
             (Decimal("1000"), "Silver"))
CLV_FLOOR = "Bronze"


def bucket_by_thresholds(column: Column, tiers=CLV_TIERS, floor: str = CLV_FLOOR) -> Column:
    """First tier whose lower bound the value reaches; NULL and negatives fall to ``floor``."""
    expr = None
    for bound, name in tiers:
        cond = column >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(floor))


def with_category_and_calendar(fact_sales: DataFrame, product_dim: DataFrame,
                               date_dim: DataFrame, calendar_columns=("year", "month")) -> DataFrame:
    """Attach category by product_sk and calendar attributes by date_key.

    The calendar is one row per day of a fixed range, so its broadcast is
    bounded whatever the fact size.
    """
    calendar = F.broadcast(date_dim.select("date_key", *calendar_columns))
    return (fact_sales.join(product_dim.select("product_sk", "category"), "product_sk", "left")
                      .join(calendar, "date_key", "left"))


def kpi_monthly_revenue(fact_sales: DataFrame, product_dim: DataFrame,
                        date_dim: DataFrame) -> DataFrame:
    enriched = with_category_and_calendar(fact_sales, product_dim, date_dim)
    return (enriched.groupBy("year", "month", "category")
                    .agg(F.sum("net_revenue").cast("decimal(16,2)").alias("total_net_revenue"),
                         F.sum("quantity").cast("bigint").alias("total_units_sold"),
                         F.count("order_id").alias("order_count")))


def kpi_customer_clv(fact_sales: DataFrame) -> DataFrame:
    """Lifetime value per customer key (NULL keys form one row) with its bucket."""
    clv = fact_sales.groupBy("customer_sk").agg(
        F.sum("net_revenue").cast("decimal(14,2)").alias("lifetime_value"))
    return clv.withColumn("clv_bucket", bucket_by_thresholds(F.col("lifetime_value")))


def kpi_inventory_turnover(fact_inventory: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Units dispatched over mean stock per category, in exact decimals.

    The mean is per row (not per day) over non-NULL stock; the ratio divides
    by the unrounded mean and is NULL when that mean is 0 or NULL or the
    rounded ratio does not fit decimal(8,4).
    """
    enriched = fact_inventory.join(product_dim.select("product_sk", "category"), "product_sk",
                                   "left")
    sums = enriched.groupBy("category").agg(
        F.sum("units_dispatched").cast("bigint").alias("total_dispatched"),
        F.sum("stock_on_hand").cast("decimal(20,0)").alias("stock_sum"),
        F.count("stock_on_hand").cast("decimal(20,0)").alias("stock_rows"))
    mean = F.try_divide(F.col("stock_sum"), F.col("stock_rows"))
    # Ten-thousandths in whole numbers, so that halves are rounded up once and exactly.
    product = F.col("total_dispatched").cast("decimal(20,0)") * F.col("stock_rows").cast("decimal(12,0)")
    divisor = F.when(F.col("stock_sum") != 0, F.abs("stock_sum"))
    doubled = (F.abs(product) * 20000 + divisor).cast("decimal(38,0)")
    steps = F.floor((doubled - doubled % (2 * divisor)) / (2 * divisor) + F.lit(0.5).cast("decimal(2,1)"))
    ratio = F.signum(product) * F.signum("stock_sum") * steps / 10000
    return sums.select(
        "category", "total_dispatched",
        F.round(mean, 2).cast("decimal(12,2)").alias("avg_stock"),
        F.round(ratio, 4).try_cast("decimal(8,4)").alias("turnover_ratio"))


def kpi_reconciliation(fact_sales: DataFrame, fact_inventory: DataFrame,
                       monthly: DataFrame, clv: DataFrame, turnover: DataFrame) -> DataFrame:
    """One row per check comparing a fact total with the KPI total that summarises it."""
    spark = fact_sales.sparkSession

    def total(df: DataFrame, expr: Column) -> Column:
        return df.agg(expr.cast("decimal(38,2)")).scalar()

    checks = [
        ("monthly_revenue_total", total(fact_sales, F.sum("net_revenue")),
         total(monthly, F.sum("total_net_revenue"))),
        ("monthly_units_total", total(fact_sales, F.sum("quantity")),
         total(monthly, F.sum("total_units_sold"))),
        ("clv_total", total(fact_sales, F.sum("net_revenue")),
         total(clv, F.sum("lifetime_value"))),
        ("clv_customers",
         total(fact_sales, F.count_distinct("customer_sk")
               + F.max(F.col("customer_sk").isNull().cast("int"))),
         total(clv, F.count(F.lit(1)))),
        ("turnover_dispatched_total", total(fact_inventory, F.sum("units_dispatched")),
         total(turnover, F.sum("total_dispatched"))),
    ]
    rows = [spark.range(1).select(F.lit(name).alias("check_name"), exp.alias("expected"),
                                  act.alias("actual"))
            for name, exp, act in checks]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out.withColumn("ok", F.coalesce(F.col("expected") == F.col("actual"),
                                           F.col("expected").isNull() & F.col("actual").isNull()))
