"""Reporting queries over the Silver and Gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.compare import greatest_first
from ledgerline.functions.dates import month_start
from ledgerline.functions.ranking import latest_per_key
from ledgerline.operators.snapshots import INVENTORY_TIE_ORDER


def top_customers_by_lifetime_value(clv: DataFrame, customer_dim: DataFrame,
                                    k: int = 100) -> DataFrame:
    """The k highest lifetime values (ties to the lower key) with the customer's identity.

    ``orderBy().limit()`` plans a distributed top-k: each partition keeps
    its own k rows and only those are merged.
    """
    top = (clv.filter(F.col("customer_sk").isNotNull())
              .orderBy(F.col("lifetime_value").desc(), F.col("customer_sk").asc())
              .limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("lifetime_value").desc(), F.col("customer_sk").asc())))
    return (ranked.join(customer_dim.select("customer_sk", "customer_id", "city"),
                        "customer_sk", "left")
                  .select(F.col("rank").cast("int"), "customer_sk", "customer_id", "city",
                          "lifetime_value", "clv_bucket"))


def revenue_by_warehouse_region(fact_sales: DataFrame, warehouse_dim: DataFrame,
                                date_dim: DataFrame) -> DataFrame:
    calendar = F.broadcast(date_dim.select("date_key", "year", "quarter"))
    enriched = (fact_sales.join(warehouse_dim.select("warehouse_sk", "region", "country"),
                                "warehouse_sk", "left")
                          .join(calendar, "date_key", "left"))
    return (enriched.groupBy("year", "quarter", "region", "country")
                    .agg(F.sum("net_revenue").cast("decimal(24,2)").alias("net_revenue"),
                         F.count("order_id").alias("orders"),
                         F.sum("quantity").cast("bigint").alias("units"),
                         F.count_distinct("warehouse_sk").alias("warehouses")))


def order_status_mix_monthly(silver_orders: DataFrame) -> DataFrame:
    counts = (silver_orders.groupBy(month_start("order_date").alias("order_month"),
                                    "order_status")
                           .agg(F.count(F.lit(1)).alias("orders")))
    month_total = F.sum("orders").over(Window.partitionBy("order_month"))
    return counts.withColumn("share", F.col("orders").cast("double") / month_total)


def stock_below_threshold(inventory: DataFrame, catalogue: DataFrame) -> DataFrame:
    low = inventory.filter(F.col("stock_on_hand").isNotNull()
                           & F.col("reorder_threshold").isNotNull()
                           & (F.col("stock_on_hand") <= F.col("reorder_threshold")))
    return (low.join(catalogue.select("product_id", "category"), "product_id", "left")
               .select("product_id", "warehouse_id", "snapshot_date", "stock_on_hand",
                       "reorder_threshold",
                       (F.col("reorder_threshold") - F.col("stock_on_hand")).alias("shortfall"),
                       "category"))


def daily_stock_records(stock: DataFrame) -> DataFrame:
    """One record per (product, warehouse, snapshot_date) from the newest run holding it."""
    order = greatest_first("landed_at", *INVENTORY_TIE_ORDER)
    return latest_per_key(stock, ["product_id", "warehouse_id", "snapshot_date"], order)


def inventory_movement_monthly(stock: DataFrame, catalogue: DataFrame) -> DataFrame:
    records = daily_stock_records(stock).join(catalogue.select("product_id", "category"),
                                              "product_id", "left")
    return (records.groupBy(month_start("snapshot_date").alias("month"), "category")
                   .agg(F.coalesce(F.sum("units_received"), F.lit(0)).cast("bigint")
                         .alias("units_received"),
                        F.coalesce(F.sum("units_dispatched"), F.lit(0)).cast("bigint")
                         .alias("units_dispatched"),
                        F.count(F.lit(1)).alias("snapshots")))


def stock_daily_by_warehouse(stock: DataFrame) -> DataFrame:
    records = daily_stock_records(stock)
    below = (F.col("stock_on_hand").isNotNull() & F.col("reorder_threshold").isNotNull()
             & (F.col("stock_on_hand") <= F.col("reorder_threshold")))
    return (records.groupBy("warehouse_id", "snapshot_date")
                   .agg(F.coalesce(F.sum("stock_on_hand"), F.lit(0)).cast("bigint")
                         .alias("stock_on_hand_total"),
                        F.count(F.lit(1)).alias("pairs"),
                        F.count_if(below).alias("below_threshold")))


def rolling_7day_revenue(fact_sales: DataFrame) -> DataFrame:
    """Daily net revenue with a trailing seven-calendar-day total.

    The daily table has one row per order date, so the range window over
    it (no partition key) is bounded by the calendar, not by the fact size.
    An order has one order date, so daily distinct orders add up exactly.
    """
    daily = (fact_sales.filter(F.col("date_key").isNotNull())
                       .withColumn("order_date", F.to_date(F.col("date_key").cast("string"),
                                                           "yyyyMMdd"))
                       .groupBy("order_date")
                       .agg(F.sum("net_revenue").alias("day_net_revenue"),
                            F.count("order_id").alias("day_orders")))
    day_no = F.unix_date("order_date")
    trailing = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "order_date", F.col("day_net_revenue").cast("decimal(24,2)").alias("day_net_revenue"),
        F.sum("day_net_revenue").over(trailing).cast("decimal(24,2)")
         .alias("rolling_7d_net_revenue"),
        F.sum("day_orders").over(trailing).cast("bigint").alias("rolling_7d_orders"))


def revenue_rollup_by_period(fact_sales: DataFrame, product_dim: DataFrame,
                             date_dim: DataFrame) -> DataFrame:
    """Monthly category revenue with month, year and grand-total subtotals.

    ``rollup`` keeps data NULLs apart from subtotal NULLs through
    ``grouping_id``, which also names each row's level.
    """
    from ledgerline.operators.kpis import with_category_and_calendar
    enriched = with_category_and_calendar(fact_sales, product_dim, date_dim)
    level = F.grouping_id("year", "month", "category")
    rolled = (enriched.rollup("year", "month", "category")
                      .agg(F.sum("net_revenue").cast("decimal(26,2)").alias("total_net_revenue"),
                           F.sum("quantity").cast("bigint").alias("total_units_sold"),
                           F.count("order_id").alias("order_count"),
                           level.alias("_level")))
    names = (F.when(F.col("_level") == 0, "year_month_category")
              .when(F.col("_level") == 1, "year_month")
              .when(F.col("_level") == 3, "year").otherwise("total"))
    return rolled.select(names.alias("level"), "year", "month", "category",
                         "total_net_revenue", "total_units_sold", "order_count")


def order_fulfilment_lead_time(silver_orders: DataFrame) -> DataFrame:
    delivered = silver_orders.filter(F.col("delivery_date").isNotNull()).withColumn(
        "lead_days", F.datediff("delivery_date", "order_date"))
    return (delivered.groupBy("warehouse_id", month_start("order_date").alias("order_month"))
                     .agg(F.count(F.lit(1)).alias("orders"),
                          F.avg("lead_days").cast("double").alias("avg_lead_days"),
                          F.max("lead_days").cast("int").alias("max_lead_days")))


def orders_without_catalogue_match(silver_orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    unmatched = silver_orders.join(catalogue.select("product_id"), "product_id", "left_anti")
    return (unmatched.groupBy("product_id")
                     .agg(F.count(F.lit(1)).alias("order_count"),
                          F.sum("quantity").cast("bigint").alias("units"),
                          F.min("order_date").alias("first_order_date"),
                          F.max("order_date").alias("last_order_date")))


def approx_monthly_order_count(fact_sales: DataFrame, product_dim: DataFrame,
                               date_dim: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly category revenue with a HyperLogLog++ estimate of distinct orders.

    The sketch merges partial aggregates without a second shuffle on
    order id, which is what makes it cheap on very large facts.
    """
    from ledgerline.operators.kpis import with_category_and_calendar
    enriched = with_category_and_calendar(fact_sales, product_dim, date_dim)
    return (enriched.groupBy("year", "month", "category")
                    .agg(F.sum("net_revenue").cast("decimal(16,2)").alias("total_net_revenue"),
                         F.sum("quantity").cast("bigint").alias("total_units_sold"),
                         F.approx_count_distinct("order_id", rsd).alias("approx_order_count")))


def approx_lifetime_value_quantiles(clv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Deciles of lifetime value from a mergeable quantile sketch (rank error ≤ n/accuracy)."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    values = (clv.filter(F.col("customer_sk").isNotNull())
                 .agg(F.percentile_approx("lifetime_value", probs, accuracy).alias("q")))
    return (values.select(F.posexplode("q").alias("i", "lifetime_value_q"))
                  .select(((F.col("i") + 1) / 10.0).cast("double").alias("p"),
                          F.col("lifetime_value_q").cast("decimal(14,2)")))


def approx_distinct_customers_monthly(silver_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (silver_orders.groupBy(month_start("order_date").alias("order_month"))
                         .agg(F.count(F.lit(1)).alias("orders"),
                              F.approx_count_distinct("customer_id", rsd)
                               .alias("approx_customers")))
