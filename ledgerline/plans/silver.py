"""Silver jobs: clean orders with quarantine and stage counts, and the Silver snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import RunContext
from ledgerline.functions.dates import landed_on_or_before, next_midnight
from ledgerline.operators.backfill import VALID_RANGE, on_load_date, order_versions
from ledgerline.operators.cleanse import (DEFAULT_RATE, FEED_COLUMNS, INVALID_DATE,
                                          MISSING_FIELD, classify_orders, quarantine_rows,
                                          repair_orders, silver_from_classified, silver_from_latest)
from ledgerline.operators.snapshots import (latest_customer_snapshot as latest_customers,
                                            rejected_crm_rows, silver_catalogue_snapshot as
                                            catalogue_snapshot, silver_inventory_snapshot as
                                            inventory_snapshot)
from ledgerline.plans.common import fresh_warehouse, replace_each_day, resolve_day
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.landing import Landing
from ledgerline.sources.storage import (latest_snapshot_before, observed, observed_count, read_snapshot,
                                        replace_partition, write_snapshot)

STAGES = ["read", MISSING_FIELD, INVALID_DATE, "valid", "deduplicated", "unmatched_catalogue",
          "written"]
#: What is kept of the newest event of an order, to compare later events with.
WINNER_COLUMNS = [name for name in FEED_COLUMNS if name != "run_id"]


def run_silver_orders(order_events: DataFrame, catalogue: DataFrame, warehouse: Warehouse,
                      ctx: RunContext, rate: Decimal = DEFAULT_RATE) -> dict[str, int]:
    """Write the Silver orders and quarantine partitions of ``ctx.load_date``.

    Both partitions are replaced, never appended, so a rerun of the same
    date leaves one copy.  Stage counts are gathered by observations on
    the two writes instead of extra scans.
    """
    day = ctx.load_date
    classified = classify_orders(landed_on_or_before(order_events.select(*FEED_COLUMNS), day))
    reasons = Observation("quarantine")
    rejected = quarantine_rows(classified, day, ctx.started_at).observe(
        reasons,
        F.count_if(F.col("quarantine_reason") == MISSING_FIELD).alias(MISSING_FIELD),
        F.count_if(F.col("quarantine_reason") == INVALID_DATE).alias(INVALID_DATE))
    replace_partition(rejected, warehouse.quarantine, "load_date", day)

    incoming = Observation("incoming")
    classified = classified.observe(
        incoming, F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("quarantine_reason").isNull()).alias("valid"))
    written = Observation("written")
    silver = silver_from_classified(classified, catalogue, day, rate, matched_flag="_matched")
    silver = silver.observe(written, F.count(F.lit(1)).alias("written"),
                            F.count_if(F.col("_matched").isNull()).alias("unmatched_catalogue"))
    replace_partition(silver.drop("_matched"), warehouse.silver_orders, "load_date", day)

    counts = {**observed(reasons), **observed(incoming), **observed(written)}
    counts["deduplicated"] = counts.get("written", 0)
    return {stage: int(counts.get(stage, 0)) for stage in STAGES}


def newest_events(order_events: DataFrame, warehouse: Warehouse, days: Sequence[dt.date]) -> DataFrame:
    """The newest valid event of every order on each of ``days``, valid over ranges of load dates.

    Only the events that landed after the newest earlier snapshot are read and ranked against its
    rows; without one, all events are.  An event that lost once can't win later, so both give the
    same rows.  A rerun starts from the same earlier snapshot.
    """
    spark, root = order_events.sparkSession, warehouse.order_winners
    before = latest_snapshot_before(spark, root, days[0])
    events = landed_on_or_before(order_events.select(*WINNER_COLUMNS), days[-1])
    if before is not None:
        dates = {name: F.col(name).cast("string") for name in ("order_date", "delivery_date")}
        earlier = on_load_date(read_snapshot(spark, root, before), before).withColumns(dates)
        events = events.filter(F.col("landed_at") >= next_midnight(before)).unionByName(earlier.select(*WINNER_COLUMNS))
    return order_versions(events, days[0], days[-1], [c for c in WINNER_COLUMNS if c != "order_id"])


def carry_silver_orders(order_events: DataFrame, catalogue: DataFrame, warehouse: Warehouse,
                        *days: dt.date, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Write the Silver orders of ``days`` from the winners before them and the events since, and return them.

    ``days`` ascend and share one catalogue.  Their orders are ranked and enriched once, and stored as
    the last day's snapshot with the range of load dates on which each row is valid.
    """
    spark, path = order_events.sparkSession, warehouse.silver_orders
    silver = silver_from_latest(newest_events(order_events, warehouse, days), catalogue, days[-1], rate,
                                more=["landed_at", *VALID_RANGE])
    write_snapshot(silver, warehouse.order_winners, days[-1])
    replace_each_day(read_snapshot(spark, warehouse.order_winners, days[-1]).drop("landed_at"), path, list(days))
    return spark.read.parquet(path).filter(F.col("load_date").isin(*days))


def read_partition(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """Read a ``load_date``-partitioned table and keep one date (pruned to its folder)."""
    return spark.read.parquet(path).filter(F.col("load_date") == F.lit(day))


def _run(spark: SparkSession, landing_root: str, load_date, warehouse: str | None, name: str):
    landing = Landing(spark, landing_root)
    day = resolve_day(load_date)
    wh = fresh_warehouse(spark, warehouse, name)
    ctx = RunContext.for_date(day)
    counts = run_silver_orders(landing.order_feed, catalogue_snapshot(landing.catalogue_snapshots,
                                                                       day), wh, ctx)
    return wh, day, counts


SILVER_SELECT = ["order_id", "event_id", "customer_id", "product_id", "warehouse_id",
                 "order_date", "delivery_date", "quantity", "unit_price", "unit_price_usd",
                 "discount", "order_status", "order_updated_at", "category", "sub_category",
                 "unit_price_standard", "load_date"]
QUARANTINE_SELECT = FEED_COLUMNS + ["quarantine_reason", "load_date", "quarantine_ts"]


def silver_orders(spark: SparkSession, landing_root: str, load_date=None,
                  warehouse: str | None = None) -> DataFrame:
    """Run the Silver orders job for one date and return the partition it wrote."""
    wh, day, _ = _run(spark, landing_root, load_date, warehouse, "silver-orders")
    return read_partition(spark, wh.silver_orders, day).select(*SILVER_SELECT)


def silver_orders_quarantine(spark: SparkSession, landing_root: str, load_date=None,
                             warehouse: str | None = None) -> DataFrame:
    """Run the Silver orders job for one date and return the quarantine it wrote."""
    wh, day, _ = _run(spark, landing_root, load_date, warehouse, "silver-quarantine")
    return read_partition(spark, wh.quarantine, day).select(*QUARANTINE_SELECT)


def stage_counts(spark: SparkSession, landing_root: str, load_date=None,
                 warehouse: str | None = None) -> DataFrame:
    """Row counts at each stage of the Silver orders build."""
    _, _, counts = _run(spark, landing_root, load_date, warehouse, "silver-stages")
    return spark.createDataFrame([(s, counts[s]) for s in STAGES], "stage string, row_count bigint")


def repair_quarantined_orders(spark: SparkSession, landing_root: str, load_date=None,
                              warehouse: str | None = None) -> DataFrame:
    """Merge orders whose date can be read after all into Silver, and take them out of quarantine.

    Returns the new Silver partition with a flag ``repaired`` on orders that come from the
    quarantine.  The numbers of repaired and remaining rejects are logged.
    """
    landing = Landing(spark, landing_root)
    day = resolve_day(load_date)
    wh = fresh_warehouse(spark, warehouse, "silver-repair")
    ctx = RunContext.for_date(day)
    events = landed_on_or_before(landing.order_feed.select(*FEED_COLUMNS), day)
    repaired = Observation("repaired")
    events = repair_orders(classify_orders(events)).observe(
        repaired, F.count_if("repaired").alias("repaired"))
    remaining, left = observed_count(quarantine_rows(events, day, ctx.started_at), "remaining")
    replace_partition(remaining, wh.quarantine, "load_date", day)

    merged = silver_from_classified(events, catalogue_snapshot(landing.catalogue_snapshots, day), day,
                                    more=["repaired"])
    replace_partition(merged, wh.repaired_orders, "load_date", day)
    merged = read_partition(spark, wh.repaired_orders, day)
    replace_partition(merged.drop("repaired"), wh.silver_orders, "load_date", day)
    spark.createDataFrame([(day, observed(repaired).get("repaired", 0), observed(left).get("rows", 0), ctx.started_at)],
                          "load_date date, repaired bigint, remaining bigint, logged_at timestamp_ntz"
                          ).write.mode("append").parquet(wh.repair_log)
    return merged.select(*SILVER_SELECT, "repaired")


def silver_catalogue_snapshot(spark: SparkSession, landing_root: str, load_date=None,
                              warehouse: str | None = None) -> DataFrame:
    """Write and return the Silver catalogue partition of one date."""
    landing = Landing(spark, landing_root)
    day = resolve_day(load_date)
    wh = fresh_warehouse(spark, warehouse, "silver-catalogue")
    replace_partition(catalogue_snapshot(landing.catalogue_snapshots, day), wh.silver_catalogue,
                      "load_date", day)
    return read_partition(spark, wh.silver_catalogue, day).select(
        "product_id", "product_name", "category", "sub_category", "unit_price_standard",
        "is_active", "snapshot_run_id", "load_date")


def silver_inventory_snapshot(spark: SparkSession, landing_root: str, load_date=None,
                              warehouse: str | None = None) -> DataFrame:
    """Write and return the Silver inventory partition of one date."""
    landing = Landing(spark, landing_root)
    day = resolve_day(load_date)
    wh = fresh_warehouse(spark, warehouse, "silver-inventory")
    replace_partition(inventory_snapshot(landing.stock_snapshots, day), wh.silver_inventory,
                      "load_date", day)
    return read_partition(spark, wh.silver_inventory, day).select(
        "product_id", "warehouse_id", "snapshot_date", "stock_on_hand", "reorder_threshold",
        "units_received", "units_dispatched", "load_date")


def latest_customer_snapshot(spark: SparkSession, landing_root: str, load_date=None,
                             warehouse: str | None = None) -> DataFrame:
    """Write and return the newest CRM record per customer; rows without a customer id are counted in a log."""
    landing = Landing(spark, landing_root)
    day = resolve_day(load_date)
    wh = fresh_warehouse(spark, warehouse, "latest-customers")
    replace_partition(latest_customers(landing.crm_extracts, day), wh.latest_customers, "load_date", day)
    spark.createDataFrame([(day, rejected_crm_rows(landing.crm_extracts, day).count())],
                          "load_date date, rejected bigint").write.mode("append").parquet(wh.customer_log)
    return read_partition(spark, wh.latest_customers, day).drop("load_date")
