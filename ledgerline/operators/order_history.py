"""What the orders of the past tell: milestones, returning customers and stock cover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, month_start

#: Milestone columns of an order and the status that sets each.
MILESTONES = {"placed_at": "NEW", "paid_at": "PAID", "shipped_at": "SHIPPED",
              "delivered_at": "DELIVERED", "cancelled_at": "CANCELLED", "returned_at": "RETURNED"}


def hours_between(start: str, end: str) -> Column:
    """Hours with fractions between two wall-clock times, whatever the session's time zone."""
    seconds = (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def order_lifecycle(order_events: DataFrame) -> DataFrame:
    """One row per order with the time it first reached each status.

    Events without an order id or update time are left out.  The minimum per status makes repeated
    events and their order of arrival irrelevant, and is computed before rows are shuffled.
    """
    status = F.upper(F.trim("order_status"))
    first_times = [F.min(F.when(status == name, F.col("order_updated_at"))).alias(column)
                   for column, name in MILESTONES.items()]
    return (order_events.where("order_id is not null and order_updated_at is not null")
            .groupBy("order_id")
            .agg(*first_times, F.count_distinct("event_id").alias("events"),
                 F.max("order_updated_at").alias("last_event_at"))
            .withColumn("hours_to_ship", hours_between("placed_at", "shipped_at"))
            .withColumn("hours_to_deliver", hours_between("shipped_at", "delivered_at")))


def cohort_retention(silver_orders: DataFrame) -> DataFrame:
    """Share of the customers who first ordered in a month that order again in each later month.

    Orders are counted per customer and month first, so that an account with very many orders
    reaches the window as one row a month.
    """
    monthly = (silver_orders.groupBy("customer_id", month_start("order_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders")))
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (monthly.withColumn("cohort_month", first_month)
              .groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    return (active.withColumn("cohort_customers", size.over(Window.partitionBy("cohort_month")))
            .select("cohort_month", "months_since", "cohort_customers", "active_customers", "orders",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention")))


def stock_cover(silver_orders: DataFrame, inventory: DataFrame, load_date: dt.date | str,
                days: int = 30) -> DataFrame:
    """Days that the stock of each product lasts at the rate of the last ``days`` days of orders.

    Products with only orders or only stock appear too.  The cover is NULL where the stock is
    unknown or nothing was ordered.
    """
    last = as_date(load_date)
    recent = F.col("order_date").between(F.lit(last - dt.timedelta(days=days - 1)), F.lit(last))
    demand = silver_orders.where(recent).groupBy("product_id").agg(F.sum("quantity").alias("ordered"))
    stock = inventory.groupBy("product_id").agg(F.sum("stock_on_hand").alias("stock_on_hand"))
    units = F.coalesce("ordered", F.lit(0)).cast("bigint")
    cover = F.when(units > 0, F.col("stock_on_hand").cast("double") * days / units)
    return (stock.join(demand, "product_id", "full")
            .select("product_id", "stock_on_hand", units.alias("units_ordered"),
                    cover.alias("days_of_cover")))
