"""Silver snapshots: the newest full load of a feed, and the newest CRM record per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.compare import greatest_first
from ledgerline.functions.dates import as_date, landed_on_or_before
from ledgerline.functions.ranking import latest_per_key

CATALOGUE_COLUMNS = ["product_id", "product_name", "category", "sub_category",
                     "unit_price_standard", "is_active"]
# Tie order among repeated product rows inside one catalogue load.
CATALOGUE_TIE_ORDER = ["unit_price_standard", "product_name", "category", "sub_category",
                       "is_active"]

INVENTORY_COLUMNS = ["product_id", "warehouse_id", "snapshot_date", "stock_on_hand",
                     "reorder_threshold", "units_received", "units_dispatched"]
# Tie order among repeated (product, warehouse) rows inside one stock load.
INVENTORY_TIE_ORDER = ["snapshot_date", "stock_on_hand", "units_received",
                       "units_dispatched", "reorder_threshold"]

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "city", "loyalty_tier"]
# Newest CRM record first: later landing wins, then later update, then the
# attribute values themselves so the choice is total.
CUSTOMER_ORDER = ["landed_at", "updated_at", "customer_name", "email", "city", "loyalty_tier"]


def newest_full_load(df: DataFrame, load_date: dt.date | str) -> DataFrame:
    """Rows of the one run with the greatest ``landed_at`` on or before ``load_date``.

    The newest landing time is a scalar subquery, evaluated once and then
    used as a plain filter on the scan.
    """
    landed = landed_on_or_before(df, load_date)
    newest = landed.agg(F.max("landed_at")).scalar()
    return landed.filter(F.col("landed_at") == newest)


def silver_catalogue_snapshot(catalogue: DataFrame, load_date: dt.date | str) -> DataFrame:
    """One row per product from the newest catalogue load landed by ``load_date``."""
    day = as_date(load_date)
    load = newest_full_load(catalogue, day)
    best = latest_per_key(load, ["product_id"], greatest_first(*CATALOGUE_TIE_ORDER))
    return best.select(*CATALOGUE_COLUMNS, F.col("run_id").alias("snapshot_run_id"),
                       F.lit(day).alias("load_date"))


def silver_inventory_snapshot(stock: DataFrame, load_date: dt.date | str) -> DataFrame:
    """One row per (product, warehouse) from the newest stock load landed by ``load_date``."""
    day = as_date(load_date)
    load = newest_full_load(stock, day)
    best = latest_per_key(load, ["product_id", "warehouse_id"],
                          greatest_first(*INVENTORY_TIE_ORDER))
    return best.select(*INVENTORY_COLUMNS, F.lit(day).alias("load_date"))


def valid_crm_rows(crm: DataFrame) -> DataFrame:
    """CRM rows usable for the customer history: a customer id is required."""
    return crm.filter(F.col("customer_id").isNotNull())


def latest_customer_snapshot(crm: DataFrame, load_date: dt.date | str) -> DataFrame:
    """Newest CRM record per customer among rows landed by ``load_date``."""
    landed = valid_crm_rows(landed_on_or_before(crm, load_date))
    best = latest_per_key(landed, ["customer_id"], greatest_first(*CUSTOMER_ORDER))
    return best.select(*CUSTOMER_COLUMNS, "updated_at", "landed_at")


def rejected_crm_rows(crm: DataFrame, load_date: dt.date | str) -> DataFrame:
    """CRM rows set aside for lacking a customer id."""
    return landed_on_or_before(crm, load_date).filter(F.col("customer_id").isNull())
