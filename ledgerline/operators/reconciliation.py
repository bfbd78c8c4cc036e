"""Checks of one record against another: stock counts, shipments, closed months and currencies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_start
from ledgerline.operators.analytics import daily_stock_records
from ledgerline.operators.backfill import order_versions
from ledgerline.operators.cleanse import standardise_orders
from ledgerline.operators.facts import add_revenue
from ledgerline.operators.order_history import order_lifecycle


def stock_ledger_breaks(stock: DataFrame) -> DataFrame:
    """Stock counts that don't follow from the count before and the movements since.

    Running totals of movements, and of days with complete movements, give both in one pass over a
    product's days in a warehouse.  A count is unverifiable when a day in between is missing or
    incomplete.
    """
    days = Window.partitionBy("product_id", "warehouse_id").orderBy("snapshot_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    moved = F.col("units_received").cast("bigint") - F.col("units_dispatched")
    rows = (daily_stock_records(stock)
            .withColumns({"_moved": F.coalesce(F.sum(moved).over(so_far), F.lit(0)),
                          "_complete": F.count(moved).over(so_far)})
            .withColumn("_count", F.when(F.col("stock_on_hand").isNotNull(), F.struct(
                F.col("snapshot_date").alias("day"), F.col("stock_on_hand").alias("stock"), "_moved", "_complete"))))
    earlier = F.last("_count", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    counts = rows.withColumn("_last", earlier).where("stock_on_hand IS NOT NULL AND _last IS NOT NULL")
    complete = F.col("_complete") - F.col("_last._complete") == F.date_diff("snapshot_date", "_last.day")
    expected = F.when(complete, F.col("_last.stock") + F.col("_moved") - F.col("_last._moved"))
    return (counts.withColumn("expected_stock", expected)
            .withColumn("difference", F.col("stock_on_hand") - F.col("expected_stock"))
            .where("difference IS NULL OR difference != 0")
            .select("product_id", "warehouse_id", "snapshot_date", F.col("_last.day").alias("previous_date"),
                    F.col("_last.stock").alias("previous_stock"), "stock_on_hand", "expected_stock", "difference",
                    F.when(F.col("difference").isNull(), "unverifiable").otherwise("broken").alias("status")))


def shipped_vs_dispatched(silver_orders: DataFrame, order_events: DataFrame, stock: DataFrame) -> DataFrame:
    """Units of shipped orders beside the units that warehouses report, per month and product.

    Both sides are summed first and then added up by key, so that no join is needed and a missing
    warehouse is a group like any other.
    """
    shipped = order_lifecycle(order_events).where("shipped_at IS NOT NULL").select("order_id", "shipped_at")
    keys, nothing = ("product_id", "warehouse_id"), F.lit(0).cast("bigint")
    orders = (silver_orders.join(shipped, "order_id").groupBy(month_start("shipped_at").alias("month"), *keys)
              .agg(F.count(F.lit(1)).alias("orders_shipped"), F.sum("quantity").alias("units_shipped"))
              .withColumns({"stock_days": nothing, "units_dispatched": nothing}))
    records = (daily_stock_records(stock).groupBy(month_start("snapshot_date").alias("month"), *keys)
               .agg(F.count(F.lit(1)).alias("stock_days"), F.sum("units_dispatched").alias("units_dispatched"))
               .withColumns({"orders_shipped": nothing, "units_shipped": nothing}))
    sums = [F.coalesce(F.sum(name), nothing).alias(name)
            for name in ("orders_shipped", "units_shipped", "stock_days", "units_dispatched")]
    return (orders.unionByName(records).groupBy("month", *keys).agg(*sums)
            .withColumn("difference", F.col("units_dispatched") - F.col("units_shipped")))


def convert_order_currencies(silver_orders: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue of every order in US dollars, at the last rate known for its order date.

    Orders without a currency are in pounds.  Rates are looked up once for each currency and date that
    occurs, a table bounded by the calendar, and orders then meet them by equality.  An amount too
    large for its column is NULL.
    """
    code = F.coalesce(F.expr("nullif(upper(trim(currency)), '')"), F.lit("GBP"))
    orders = silver_orders.join(currencies.select("order_id", "currency"), "order_id", "left").withColumn("currency", code)
    known = rates.where("usd_rate IS NOT NULL").select(F.col("currency").alias("_currency"), "rate_date", "published_at",
                                                       "usd_rate")
    dated = orders.where("currency != 'USD'").select("currency", "order_date").distinct()
    newest = (dated.join(known, (F.col("currency") == F.col("_currency")) & (F.col("rate_date") <= F.col("order_date")))
              .groupBy("currency", "order_date")
              .agg(F.max(F.struct("rate_date", "published_at", "usd_rate")).alias("_rate")))
    rate = F.when(F.col("currency") == "USD", F.lit(1)).otherwise(F.col("_rate.usd_rate")).cast("decimal(12,6)")
    amount = (F.col("quantity") * F.col("unit_price")).try_cast("decimal(18,2)")
    priced = (orders.join(newest, ["currency", "order_date"], "left").withColumn("usd_rate", rate)
              .withColumn("_gross", (amount * F.col("usd_rate")).try_cast("decimal(30,8)")))
    return priced.select("order_id", "order_date", "currency", F.col("_rate.rate_date").alias("rate_date"), "usd_rate",
                         F.round("_gross", 2).cast("decimal(30,2)").alias("gross_revenue_usd"),
                         F.round(F.col("_gross") * (1 - F.col("discount")), 2).try_cast("decimal(30,2)")
                         .alias("net_revenue_usd"))


def closed_month_restatements(order_events: DataFrame, load_dates: Sequence[dt.date]) -> DataFrame:
    """How each month's revenue changed at later load dates since the first one after its end.

    Every order is a few versions, each valid over a range of load dates, so all dates are compared in
    one pass.  An order whose date moves to another month leaves one and joins the other.
    """
    dates = sorted(load_dates)
    all_dates = F.array(*map(F.lit, dates))
    rows = order_versions(order_events, dates[0], dates[-1]).withColumn("delivery_date", F.lit(None).cast("string"))
    rows = add_revenue(standardise_orders(rows)).withColumn("order_month", month_start("order_date"))
    held = F.filter(all_dates, lambda day: (day >= F.col("valid_from")) & (day < F.col("valid_to")))
    versions = rows.groupBy("order_month", "order_id").agg(
        F.collect_list(F.struct(held.alias("days"), F.coalesce("net_revenue", F.lit(0)).alias("revenue"))).alias("held"))

    def at(day):
        return F.get(F.filter("held", lambda version: F.array_contains(version["days"], day)), F.lit(0))["revenue"]
    close = F.array_min(F.filter(all_dates, lambda day: day >= F.last_day("order_month")))
    now, then = F.col("now"), F.col("then")
    compared = (versions.withColumn("close", close)
                .withColumn("load_date", F.explode(F.filter(all_dates, lambda day: day >= F.col("close"))))
                .withColumns({"now": at(F.col("load_date")), "then": at(F.col("close"))})
                .where(now.isNotNull() | then.isNotNull()))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return compared.groupBy("load_date", "order_month").agg(
        F.count(now).alias("orders"), total(now).cast("decimal(24,2)").alias("net_revenue"),
        (total(now) - total(then)).cast("decimal(24,2)").alias("revenue_change"),
        F.count_if(then.isNull()).alias("orders_added"), F.count_if(now.isNull()).alias("orders_removed"),
        F.count_if(now != then).alias("orders_revised"))
