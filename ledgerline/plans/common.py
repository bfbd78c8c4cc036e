"""Shared inputs of the report and job entry points."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.operators.backfill import on_load_date
from ledgerline.operators.cleanse import build_silver_orders
from ledgerline.operators.dimensions import (customer_dim_history, product_dim_upsert,
                                             warehouse_dim)
from ledgerline.operators.facts import build_fact_inventory, build_fact_sales
from ledgerline.operators.snapshots import (silver_catalogue_snapshot,
                                            silver_inventory_snapshot)
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import checkpoint_root, scratch_location
from ledgerline.sources.landing import Landing
from ledgerline.sources.storage import is_complete, replace_partition


#: Load date of reports and jobs that are started without one: the last night of the history.
DEFAULT_LOAD_DATE = dt.date(2024, 6, 30)
#: Load dates that are written side by side.
DAYS_AT_ONCE = 8


def landing_days(landing: Landing, feed: str = "order_feed") -> tuple[dt.date, dt.date]:
    """First and last landing day of a feed (two bounds read back to the driver)."""
    row = landing.feed(feed).agg(F.min("landed_at"), F.max("landed_at")).first()
    return row[0].date(), row[1].date()


def resolve_day(value) -> dt.date:
    """The given load date, or the default one."""
    return DEFAULT_LOAD_DATE if value is None else as_date(value)


def first_day(landing: Landing, feed: str = "crm_extracts") -> dt.date:
    return landing_days(landing, feed)[0]


def stored_warehouses(spark: SparkSession, warehouse: Warehouse) -> DataFrame | None:
    """The warehouse dimension of earlier runs, detached from the files that a run replaces."""
    path = warehouse.gold("warehouse_dim")
    if not is_complete(spark, path):
        return None
    checkpoint_root(spark)
    return spark.read.parquet(path).checkpoint()


def replace_each_day(rows: DataFrame, path: str, days: list[dt.date]) -> None:
    """Replace the partitions of ``days``, each by the ``rows`` that are valid on it, several side by side.

    ``rows`` is a stored table whose rows are valid over ranges of load dates.
    """
    with ThreadPool(DAYS_AT_ONCE) as pool:
        pool.map(lambda day: replace_partition(on_load_date(rows, day), path, "load_date", day), days, chunksize=1)


def fresh_warehouse(spark: SparkSession, warehouse: str | None, name: str) -> Warehouse:
    return Warehouse(warehouse or scratch_location(spark, name))


class Builds:
    """Lazily composed Silver and Gold inputs at one load date."""

    #: The stored warehouse dimension, whose keys are kept; None for a first load.
    known_warehouses = None

    def __init__(self, landing: Landing, load_date: dt.date, first_date: dt.date | None = None):
        self.landing = landing
        self.day = load_date
        self.first = first_date or first_day(landing)

    def catalogue(self):
        return silver_catalogue_snapshot(self.landing.catalogue_snapshots, self.day)

    def inventory(self):
        return silver_inventory_snapshot(self.landing.stock_snapshots, self.day)

    def silver_orders(self):
        return build_silver_orders(self.landing.order_feed, self.catalogue(), self.day)

    # Dimensions are materialised once per instance: their surrogate keys
    # come from a checkpointed ranking, and facts and KPIs reuse them.
    def customer_dim(self):
        if "_customers" not in self.__dict__:
            self._customers = customer_dim_history(self.landing.crm_extracts, self.day,
                                                   self.first)
        return self._customers

    def product_dim(self):
        if "_products" not in self.__dict__:
            self._products = product_dim_upsert(self.landing.catalogue_snapshots, self.day)
        return self._products

    def warehouse_dim(self):
        if "_warehouses" not in self.__dict__:
            self._warehouses = warehouse_dim(self.landing.warehouse_sites, self.known_warehouses)
        return self._warehouses

    def fact_sales(self):
        return build_fact_sales(self.silver_orders(), self.customer_dim(), self.product_dim(),
                                self.warehouse_dim(), self.day)

    def fact_inventory(self):
        return build_fact_inventory(self.inventory(), self.product_dim(), self.warehouse_dim(),
                                    self.day)


def builds(spark: SparkSession, landing_root: str, load_date=None) -> Builds:
    landing = Landing(spark, landing_root)
    return Builds(landing, resolve_day(load_date))
