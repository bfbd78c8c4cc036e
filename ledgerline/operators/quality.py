"""Data-quality monitoring of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleanse import INVALID_DATE, MISSING_FIELD, rejection_reason


def late_order_events(order_feed: DataFrame) -> DataFrame:
    """Events landed after an earlier landing already carried a later update time.

    The high-water mark seen before each landing time is computed on a
    table of one row per landing time (bounded by the number of runs) and
    broadcast back to the events.
    """
    per_landing = order_feed.groupBy("landed_at").agg(F.max("order_updated_at").alias("_max"))
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_landing.select("landed_at", F.max("_max").over(earlier).alias("prior_mark"))
    late = (order_feed.join(F.broadcast(marks), "landed_at")
                      .filter(F.col("order_updated_at").isNotNull()
                              & (F.col("order_updated_at") <= F.col("prior_mark"))))
    lag_micros = F.expr("timestampdiff(MICROSECOND, order_updated_at, prior_mark)")
    return late.select("event_id", "order_id", "run_id", "landed_at", "order_updated_at",
                       "prior_mark", (lag_micros / F.lit(3_600_000_000.0)).alias("lag_hours"))


def duplicate_order_events(order_feed: DataFrame) -> DataFrame:
    """Event ids landed more than once, with copies, runs and exact repeats.

    Rows of one event within one run are copies of each other, so exact
    repeats are the rows beyond one for each run.
    """
    distinct_rows = order_feed.groupBy("event_id", "run_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("landed_at").alias("landed_at"))
    per_event = distinct_rows.groupBy("event_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_distinct"),
        F.count("run_id").alias("runs"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    return (per_event.filter(F.col("copies") > 1)
                     .select("event_id", F.col("copies").cast("bigint"), "runs",
                             "first_landed_at", "last_landed_at",
                             (F.col("copies") - F.col("_distinct")).cast("bigint")
                              .alias("exact_repeats")))


def _rule_rows(feed: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("failing_rows"))
        for r in rules])).alias("r"), "total_rows")
    return stacked.select(F.lit(feed).alias("feed"), "r.rule", "r.failing_rows",
                          F.col("total_rows").cast("bigint"))


def data_quality_summary(order_feed: DataFrame, crm: DataFrame, stock: DataFrame,
                         catalogue: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows breaking each rule per feed, zero counts included, in one pass per feed.

    Known product and warehouse ids are joined as distinct-id lists with a
    marker column, so every rule of the order feed is a ``count_if`` over
    the same scan.
    """
    products = catalogue.select("product_id").distinct().withColumn("_known_product", F.lit(1))
    warehouses = sites.select("warehouse_id").distinct().withColumn("_known_wh", F.lit(1))
    orders = (order_feed.join(products, "product_id", "left")
                        .join(warehouses, "warehouse_id", "left")
                        .withColumn("_reason", rejection_reason()))
    order_counts = orders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_reason") == MISSING_FIELD).alias(MISSING_FIELD),
        F.count_if(F.col("_reason") == INVALID_DATE).alias(INVALID_DATE),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1))
         .alias("discount_out_of_range"),
        F.count_if(F.col("product_id").isNotNull() & F.col("_known_product").isNull())
         .alias("unknown_product"),
        F.count_if(F.col("warehouse_id").isNotNull() & F.col("_known_wh").isNull())
         .alias("unknown_warehouse"))
    crm_counts = crm.agg(F.count(F.lit(1)).alias("total_rows"),
                         F.count_if(F.col("customer_id").isNull()).alias("missing_customer_id"))
    stock_counts = stock.agg(F.count(F.lit(1)).alias("total_rows"),
                             F.count_if(F.col("stock_on_hand") < 0).alias("negative_stock"),
                             F.count_if(F.col("stock_on_hand").isNull()).alias("missing_stock"))
    cat_counts = catalogue.agg(F.count(F.lit(1)).alias("total_rows"),
                               F.count_if(F.col("category").isNull()).alias("missing_category"))
    return (_rule_rows("orders", order_counts,
                       [MISSING_FIELD, INVALID_DATE, "negative_quantity", "discount_out_of_range",
                        "unknown_product", "unknown_warehouse"])
            .unionByName(_rule_rows("crm", crm_counts, ["missing_customer_id"]))
            .unionByName(_rule_rows("inventory", stock_counts, ["negative_stock",
                                                                 "missing_stock"]))
            .unionByName(_rule_rows("catalogue", cat_counts, ["missing_category"])))
