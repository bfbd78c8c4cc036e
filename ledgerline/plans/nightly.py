"""The nightly run: Bronze, then Silver, then Gold, with one run context and a table log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import RunContext
from ledgerline.operators.cleanse import INVALID_DATE, MISSING_FIELD
from ledgerline.operators.snapshots import (silver_catalogue_snapshot,
                                            silver_inventory_snapshot)
from ledgerline.plans.common import Builds, first_day, fresh_warehouse, resolve_day
from ledgerline.plans.dimensions import run_customer_day, run_product_dim
from ledgerline.plans.gold import gold_steps, write_partition
from ledgerline.plans.ingest import IngestionError, active_sources, ingest_runs, read_bronze
from ledgerline.plans.silver import read_partition, run_silver_orders
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.landing import Landing
from ledgerline.sources.storage import read_snapshot

LOG_SCHEMA = "layer string, table_name string, records_written bigint, status string, reason string"


class BronzeView:
    """The Bronze tables seen through the feed-reader interface used by Silver and Gold."""

    def __init__(self, landing: Landing, warehouse: Warehouse):
        self.landing = landing
        self.spark = landing.spark
        self._wh = warehouse

    def _read(self, source: str, feed: str) -> DataFrame:
        return read_bronze(self.spark, self._wh, source, feed)

    @property
    def order_feed(self):
        return self._read("orders", "order_feed")

    @property
    def crm_extracts(self):
        return self._read("crm", "crm_extracts")

    @property
    def catalogue_snapshots(self):
        return self._read("product_catalogue", "catalogue_snapshots")

    @property
    def stock_snapshots(self):
        return self._read("inventory", "stock_snapshots")

    @property
    def warehouse_sites(self):
        return self.landing.warehouse_sites


def run_nightly(landing: Landing, warehouse: Warehouse, ctx: RunContext,
                first_date: dt.date) -> list[tuple[str, str, int, str, str | None]]:
    """Run every step for ``ctx.load_date`` and return the table log, with the reason of a failure.

    All sources get their turn in Bronze, each with its own outcome.  Nothing runs after a layer in
    which something failed.  Marks move inside the ingestion step, after its Bronze appends succeeded.
    """
    spark, day = landing.spark, ctx.load_date
    log: list[tuple[str, str, int, str, str | None]] = []

    def write(layer: str, steps: dict[str, Callable[[], int]]) -> bool:
        """Write a layer's tables in order, up to the first that fails."""
        for table, step in steps.items():
            try:
                log.append((layer, table, int(step()), "SUCCESS", None))
            except Exception as failure:
                log.append((layer, table, 0, "FAILED", str(failure).splitlines()[0]))
                return False
        return True

    try:
        runs = ingest_runs(landing, warehouse, ctx, F.to_date("landed_at") == F.lit(day))
        totals = runs.groupBy("source_system").agg(F.sum("records_written").alias("n")).collect()
        loaded = {r.source_system: r.n for r in totals}
        log += [("bronze", f"bronze_{s['source_system']}", loaded.get(s["source_system"], 0), "SUCCESS", None)
                for s in active_sources(landing.source_control)]
    except IngestionError as failed:
        return [("bronze", f"bronze_{x.source_system}", sum(x.rows.values()), "FAILED" if x.error else "SUCCESS",
                 x.error) for x in failed.loads]

    bronze = BronzeView(landing, warehouse)
    counts: dict[str, int] = {}

    def silver_orders() -> int:
        catalogue = silver_catalogue_snapshot(bronze.catalogue_snapshots, day)
        counts.update(run_silver_orders(bronze.order_feed, catalogue, warehouse, ctx))
        return counts["written"]

    silver = {
        "silver_orders": silver_orders,
        "silver_orders_quarantine": lambda: counts[MISSING_FIELD] + counts[INVALID_DATE],
        "silver_catalogue_snapshot": lambda: write_partition(
            silver_catalogue_snapshot(bronze.catalogue_snapshots, day), warehouse.silver_catalogue, day,
            "silver_catalogue"),
        "silver_inventory_snapshot": lambda: write_partition(
            silver_inventory_snapshot(bronze.stock_snapshots, day), warehouse.silver_inventory, day,
            "silver_inventory"),
        "customer_dim_history": lambda: run_customer_day(bronze.crm_extracts, warehouse, day,
                                                         first_date)["total_versions"],
        "product_dim_upsert": lambda: run_product_dim(bronze.catalogue_snapshots, warehouse, day),
    }
    if write("silver", silver):
        b = Builds(bronze, day, first_date)
        b.silver_orders = lambda: read_partition(spark, warehouse.silver_orders, day)
        b.inventory = lambda: read_partition(spark, warehouse.silver_inventory, day)
        write("gold", gold_steps(b, warehouse, ctx, read_snapshot(spark, warehouse.customer_dim, day),
                                 read_snapshot(spark, warehouse.product_dim, day)))
    return log


def run_earlier_nights(landing: Landing, warehouse: Warehouse, day: dt.date) -> None:
    """Take every run that landed before ``day`` into Bronze."""
    ingest_runs(landing, warehouse, RunContext.for_date(day - dt.timedelta(days=1)),
                F.to_date("landed_at") < F.lit(day))


def end_to_end_nightly_run(spark: SparkSession, landing_root: str, load_date=None,
                           warehouse: str | None = None) -> DataFrame:
    """Run one nightly flow for a run day, with every earlier run already in Bronze."""
    landing = Landing(spark, landing_root)
    day = resolve_day(load_date)
    wh = fresh_warehouse(spark, warehouse, "nightly")
    run_earlier_nights(landing, wh, day)
    log = run_nightly(landing, wh, RunContext.for_date(day), first_day(landing))
    return spark.createDataFrame(log, LOG_SCHEMA).drop("reason")
