"""Raw deliveries - order API pages and stock drop lines - landed as typed batches.

Every source and day has a folder of its own for its batch and another for what was set aside, so
landing one day never touches another, and landing it again gives the same folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import landed_on
from ledgerline.plans.common import fresh_warehouse
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.api_pages import PAGE_ROW_COLUMNS, parse_order_pages
from ledgerline.sources.drop_files import parse_drop_lines
from ledgerline.sources.landing import Landing
from ledgerline.sources.storage import append_partitions, overwrite_table

#: Raw feed of each source that arrives unparsed, and the column with its time of arrival.
RAW_FEEDS = {"orders": ("order_api_pages", "fetched_at"), "inventory": ("stock_drop_lines", "received_at")}


def pending_days(landing: Landing, source_system: str) -> list[dt.date]:
    """Days on which anything of a source arrived, readable or not."""
    feed, arrived = RAW_FEEDS[source_system]
    rows = landing.feed(feed).select(F.to_date(arrived).alias("day")).distinct().collect()
    return sorted(r.day for r in rows)


def parse_day(landing: Landing, source_system: str, day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Typed rows of one day with run id and landing time, and what could not be read.

    All stock files of a day are one run, as a full load; it lands with its last file.
    """
    feed, arrived = RAW_FEEDS[source_system]
    raw = landed_on(landing.feed(feed), day, arrived)
    if source_system == "orders":
        rows, rejects = parse_order_pages(raw, keep=[arrived])
        return rows.withColumnRenamed(arrived, "landed_at"), rejects
    rows, rejects = parse_drop_lines(raw)
    return rows.withColumns({"run_id": F.lit(f"stock-{day:%Y%m%d}"),
                             "landed_at": raw.agg(F.max(arrived)).scalar()}), rejects


def land_day(landing: Landing, warehouse: Warehouse, source_system: str, day: dt.date) -> DataFrame:
    """Write a day's batch and its rejects to their folders and return the batch as stored."""
    rows, rejects = parse_day(landing, source_system, day)
    overwrite_table(rejects, warehouse.landing_rejects(source_system, day))
    overwrite_table(rows, warehouse.landing(source_system, day))
    return landing.spark.read.schema(rows.schema).parquet(warehouse.landing(source_system, day))


def land_pending_files(spark: SparkSession, landing_root: str, warehouse: str | None = None) -> DataFrame:
    """Land every source and day that is still unparsed; one row for each with its row counts."""
    landing = Landing(spark, landing_root)
    wh = fresh_warehouse(spark, warehouse, "pending-files")
    landed = [(source, day) for source in RAW_FEEDS for day in pending_days(landing, source)]
    for source, day in landed:
        land_day(landing, wh, source, day)
    count = lambda path: spark.read.parquet(path).count()
    return spark.createDataFrame(
        [(source, day, f"{source}/{day:%Y/%m/%d}", count(wh.landing(source, day)),
          count(wh.landing_rejects(source, day))) for source, day in landed],
        "source_system string, landing_date date, folder string, rows_landed bigint, rejected bigint")


def land_order_api_pages(spark: SparkSession, landing_root: str,
                         warehouse: str | None = None) -> DataFrame:
    """Parse API pages; each run's rows and unparseable pages replace only those of that run."""
    landing = Landing(spark, landing_root)
    wh = fresh_warehouse(spark, warehouse, "api-pages")
    for part, table in zip(parse_order_pages(landing.order_api_pages), ("orders_api", "orders_api_rejects")):
        append_partitions(part.withColumn("batch_run_id", F.col("run_id")), f"{wh.root}/{table}", ["batch_run_id"])
    return spark.read.parquet(f"{wh.root}/orders_api").select(*PAGE_ROW_COLUMNS)


def land_stock_drop_files(spark: SparkSession, landing_root: str,
                          warehouse: str | None = None) -> DataFrame:
    """Parse CSV drop lines; each day's rows and rejected lines replace only those of that day."""
    landing = Landing(spark, landing_root)
    wh = fresh_warehouse(spark, warehouse, "stock-drops")
    rows, rejects = parse_drop_lines(landing.stock_drop_lines)
    for part, table in ((rows, "stock_drops"), (rejects, "stock_drop_rejects")):
        append_partitions(part.withColumn("batch_date", F.to_date("received_at")), f"{wh.root}/{table}",
                          ["batch_date"])
    return spark.read.parquet(f"{wh.root}/stock_drops").select(*rows.columns)
