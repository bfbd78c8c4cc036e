"""Star-schema facts: sales per order and the periodic inventory snapshot."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, date_key
from ledgerline.operators.cleanse import DEFAULT_RATE

SALES_COLUMNS = ["order_id", "customer_sk", "product_sk", "warehouse_sk", "date_key", "quantity",
                 "unit_price_usd", "discount", "gross_revenue", "net_revenue", "order_status",
                 "load_date"]
INVENTORY_COLUMNS = ["product_sk", "warehouse_sk", "date_key", "stock_on_hand",
                     "reorder_threshold", "units_received", "units_dispatched",
                     "stock_vs_threshold", "load_date"]


def lookup_keys(fact: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left-join natural keys to surrogate keys; each lookup keeps the row count.

    ``dims`` holds (dimension, natural key, surrogate key); each dimension
    must be one row per natural key.  A NULL or unknown key gives NULL.
    Adaptive execution broadcasts a side whose measured size is small and
    splits skewed partitions of the fact side (a guest checkout account can
    own a large share of all orders).
    """
    for dim, natural, surrogate in dims:
        fact = fact.join(dim.select(natural, surrogate), natural, "left")
    return fact


def add_revenue(df: DataFrame, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Exact decimal revenue, rounded half up to cents once at the end.

    An amount too large for its column is NULL; the published contract then rejects that row alone.
    """
    rate_lit = F.lit(Decimal(str(rate)))
    gross = F.col("quantity") * F.col("unit_price") * rate_lit
    net = gross * (F.lit(Decimal("1")) - F.col("discount"))
    return (df.withColumn("unit_price_usd",
                          F.round(F.col("unit_price") * rate_lit, 2).try_cast("decimal(10,2)"))
              .withColumn("gross_revenue", F.round(gross, 2).try_cast("decimal(14,2)"))
              .withColumn("net_revenue", F.round(net, 2).try_cast("decimal(14,2)")))


def build_fact_sales(silver_orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame,
                     warehouse_dim: DataFrame, load_date: dt.date | str,
                     rate: Decimal = DEFAULT_RATE, more: Sequence[str] = ()) -> DataFrame:
    """One row per Silver order keyed to the customer's current version.

    ``more`` names further order columns to carry along.
    """
    day = as_date(load_date)
    current = customer_dim.filter(F.col("is_current"))
    keyed = lookup_keys(silver_orders, [(current, "customer_id", "customer_sk"),
                                        (product_dim, "product_id", "product_sk"),
                                        (warehouse_dim, "warehouse_id", "warehouse_sk")])
    return (add_revenue(keyed, rate)
            .withColumn("date_key", date_key("order_date"))
            .withColumn("load_date", F.lit(day))
            .select(*SALES_COLUMNS, *more))


def build_fact_sales_point_in_time(silver_orders: DataFrame, customer_dim: DataFrame,
                                   product_dim: DataFrame, warehouse_dim: DataFrame,
                                   load_date: dt.date | str,
                                   rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Sales fact keyed to the customer version valid on the order date.

    An order dated before a customer's first version takes that first
    version.  The join is an equi-join on customer id with a date-range
    condition; a customer has at most one version per load day, so each
    order matches exactly one version.
    """
    day = as_date(load_date)
    first = Window.partitionBy("customer_id").orderBy("start_date")
    versions = customer_dim.select(
        F.col("customer_id").alias("v_customer_id"), "customer_sk",
        (F.row_number().over(first) == 1).alias("is_first"),
        F.col("start_date").alias("valid_from"),
        F.col("end_date").alias("valid_to"))
    cond = ((F.col("customer_id") == F.col("v_customer_id"))
            & (F.col("is_first") | (F.col("order_date") >= F.col("valid_from")))
            & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to"))))
    keyed = silver_orders.join(versions, cond, "left").drop("v_customer_id", "is_first",
                                                            "valid_from", "valid_to")
    keyed = lookup_keys(keyed, [(product_dim, "product_id", "product_sk"),
                                (warehouse_dim, "warehouse_id", "warehouse_sk")])
    return (add_revenue(keyed, rate)
            .withColumn("date_key", date_key("order_date"))
            .withColumn("load_date", F.lit(day))
            .select(*SALES_COLUMNS))


def build_fact_inventory(silver_inventory: DataFrame, product_dim: DataFrame,
                         warehouse_dim: DataFrame, load_date: dt.date | str) -> DataFrame:
    """One row per Silver stock row with keys and the position against threshold."""
    day = as_date(load_date)
    keyed = lookup_keys(silver_inventory, [(product_dim, "product_id", "product_sk"),
                                           (warehouse_dim, "warehouse_id", "warehouse_sk")])
    return (keyed.withColumn("date_key", date_key("snapshot_date"))
                 .withColumn("stock_vs_threshold",
                             F.col("stock_on_hand") - F.col("reorder_threshold"))
                 .withColumn("load_date", F.lit(day))
                 .select(*INVENTORY_COLUMNS))
