"""Nights to catch up: each day's raw files into Bronze, then Silver and both facts of every day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import RunContext
from ledgerline.functions.dates import landed_on_or_before, next_midnight
from ledgerline.operators import control as ctl
from ledgerline.operators.backfill import VALID_RANGE
from ledgerline.operators.dimensions import warehouse_dim
from ledgerline.operators.facts import build_fact_inventory, build_fact_sales
from ledgerline.operators.snapshots import silver_catalogue_snapshot, silver_inventory_snapshot
from ledgerline.plans.common import first_day, fresh_warehouse, stored_warehouses
from ledgerline.plans.dimensions import run_customer_day, run_product_dim
from ledgerline.plans.gold import daily_totals, write_days, write_partition
from ledgerline.plans.ingest import LOADED_MARKS, append_bronze, current_control, ingest_runs, with_marks
from ledgerline.plans.nightly import BronzeView
from ledgerline.plans.raw_files import RAW_FEEDS, land_day, pending_days
from ledgerline.plans.silver import carry_silver_orders
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.landing import Landing
from ledgerline.sources.schemas import FEED_SCHEMAS, ddl_columns
from ledgerline.sources.storage import (latest_snapshot_before, newest_version, overwrite_table, read_snapshot,
                                        write_snapshot, write_version)

#: Landed feed whose form the parsed rows of a source take.
TYPED_FEEDS = {"orders": "order_feed", "inventory": "stock_snapshots"}


def ingest_day(landing: Landing, warehouse: Warehouse, ctx: RunContext) -> tuple[dict[str, int], dt.datetime | None]:
    """Land and append one day's raw files and move the orders mark.

    Returns the rows of each source and the mark.  The day is the Bronze run of its rows, so that a
    fetch that lasts past midnight isn't replaced by its second half.
    """
    spark, rows, newest = landing.spark, {}, None
    for source in RAW_FEEDS:
        landed = land_day(landing, warehouse, source, ctx.load_date)
        batch = landed.select(*ddl_columns(FEED_SCHEMAS[TYPED_FEEDS[source]]))
        rows[source] = landed.count()
        if rows[source]:
            append_bronze(batch, warehouse, source, ctx, run=F.lit(f"raw-{ctx.load_date:%Y%m%d}"))
        if source == "orders":
            newest = batch.agg(F.max("order_updated_at")).first()[0]
    return rows, move_marks(landing, warehouse, ctx, {"orders": newest})["orders"]


def move_marks(landing: Landing, warehouse: Warehouse, ctx: RunContext,
               newest: dict[str, dt.datetime | None]) -> dict[str, dt.datetime | None]:
    """Advance the marks that the day before left, store them as this day's and return them.

    The control table's own marks follow, but don't fall when an earlier day is run again.
    """
    spark, root, day = landing.spark, warehouse.control_by_day, ctx.load_date
    loaded = spark.createDataFrame(list(newest.items()), LOADED_MARKS)
    control = current_control(landing, warehouse)
    before = latest_snapshot_before(spark, root, day)
    if before is None:
        before = day - dt.timedelta(days=1)
        write_snapshot(ctl.advance_watermarks(control, loaded.limit(0), ctx.started_at), root, before)
    carried = with_marks(landing.source_control, read_snapshot(spark, root, before))
    write_snapshot(ctl.advance_watermarks(carried, loaded, ctx.started_at), root, day)
    write_version(ctl.advance_watermarks(control, loaded, ctx.started_at), warehouse.control)
    return {r.source_system: r.last_watermark for r in read_snapshot(spark, root, day).collect()}


def steady_stretches(bronze: BronzeView, days: list[dt.date]) -> list[list[dt.date]]:
    """Cut ``days`` where customers or a catalogue landed: within a stretch the dimensions stay the same."""
    if not days:
        return []
    loads = bronze.crm_extracts.select("landed_at").unionByName(bronze.catalogue_snapshots.select("landed_at"))
    later = landed_on_or_before(loads, days[-1]).filter(F.col("landed_at") >= next_midnight(days[0]))
    landed = [row.day for row in later.select(F.to_date("landed_at").alias("day")).distinct().collect()]
    starts = sorted({days[0], *(min(day for day in days if day >= load) for load in landed)})
    return [[day for day in days if start <= day and (end is None or day < end)]
            for start, end in zip(starts, [*starts[1:], None])]


def build_days(bronze: BronzeView, warehouse: Warehouse, warehouses: DataFrame, days: list[dt.date],
               first_date: dt.date) -> None:
    """Silver, both changing dimensions and both facts of a steady stretch of load dates.

    The dimensions and the stock are carried from day to day.  Orders are ranked and keyed once for all
    days; each day's partition then takes the rows that are valid on it.
    """
    spark, last = bronze.spark, days[-1]
    carry_silver_orders(bronze.order_feed, silver_catalogue_snapshot(bronze.catalogue_snapshots, last), warehouse,
                        *days)
    for day in days:
        run_customer_day(bronze.crm_extracts, warehouse, day, first_date)
        run_product_dim(bronze.catalogue_snapshots, warehouse, day)
        products = read_snapshot(spark, warehouse.product_dim, day)
        write_partition(build_fact_inventory(silver_inventory_snapshot(bronze.stock_snapshots, day), products,
                                             warehouses, day),
                        warehouse.gold("fact_inventory"), day, "fact_inventory")
    orders = read_snapshot(spark, warehouse.order_winners, last)
    sales = build_fact_sales(orders, read_snapshot(spark, warehouse.customer_dim, last),
                             read_snapshot(spark, warehouse.product_dim, last), warehouses, last, more=VALID_RANGE)
    write_days(sales, warehouse.gold("fact_sales"), days)


def catch_up_pending_days(spark: SparkSession, landing_root: str, warehouse: str | None = None) -> DataFrame:
    """Run every night whose raw files have arrived but not landed yet; one row per day.

    A warehouse without earlier runs first takes in everything landed.  Rerunning replaces each
    day's batches, snapshots and partitions by the same ones.
    """
    landing = Landing(spark, landing_root)
    wh = fresh_warehouse(spark, warehouse, "catch-up")
    if newest_version(spark, wh.control) is None:
        ingest_runs(landing, wh, RunContext.for_date(dt.date.today()))
    first = first_day(landing)
    sites = warehouse_dim(landing.warehouse_sites, stored_warehouses(spark, wh))
    overwrite_table(sites, wh.gold("warehouse_dim"))
    days, landed = sorted({day for source in RAW_FEEDS for day in pending_days(landing, source)}), []
    for day in days:
        rows, mark = ingest_day(landing, wh, RunContext.for_date(day))
        landed.append((day, rows["orders"], rows["inventory"], mark))
    bronze = BronzeView(landing, wh)
    for stretch in steady_stretches(bronze, days):
        build_days(bronze, wh, spark.read.parquet(wh.gold("warehouse_dim")), stretch, first)
    arrived = spark.createDataFrame(
        landed, "load_date date, orders_landed bigint, stock_landed bigint, orders_mark timestamp_ntz")
    return (arrived.join(daily_totals(spark, wh, days), "load_date")
            .select("load_date", "orders_landed", "stock_landed", "sales_rows", "net_revenue_total",
                    "inventory_rows", "units_dispatched_total", "orders_mark"))
