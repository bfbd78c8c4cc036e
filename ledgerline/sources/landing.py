"""Scans of the landed feeds (one Parquet dataset per feed under a root folder)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources.schemas import FEED_SCHEMAS, LANDED_AS, feed_schema
from ledgerline.sources.storage import path_exists


def scan_landing(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read one feed with its declared schema; filters and projections reach the scan."""
    return spark.read.schema(feed_schema(feed)).parquet(path)


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a written table, discovering its partition columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


class Landing:
    """The landed feeds of one environment, each at ``<root>/<feed>.parquet``.

    ``tables`` holds feeds that come as DataFrames instead, such as a batch that is still to land.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables or {}

    def path(self, feed: str) -> str:
        return f"{self.root}/{feed}.parquet"

    def feed(self, feed: str) -> DataFrame:
        """A feed with its declared schema, or with its own where none is declared."""
        if feed in self.tables:
            return self.tables[feed]
        if feed in FEED_SCHEMAS:
            return scan_landing(self.spark, self.path(feed), feed)
        return self.spark.read.parquet(self.path(feed))

    def stored_schema(self, feed: str) -> StructType:
        """Columns and types that the landed files themselves have, merged over all files."""
        if feed in self.tables:
            return self.tables[feed].schema
        return self.spark.read.option("mergeSchema", "true").parquet(self.path(feed)).schema

    def has_feed(self, feed: str) -> bool:
        return feed in self.tables or path_exists(self.spark, self.path(feed))

    def feed_of(self, source: dict) -> str | None:
        """The feed with the batches of a control row, or None while the source has landed nothing."""
        feed = LANDED_AS.get(source["source_dataset"], source["source_dataset"])
        return feed if self.has_feed(feed) else None

    @cached_property
    def order_feed(self) -> DataFrame:
        return self.feed("order_feed")

    @cached_property
    def order_api_pages(self) -> DataFrame:
        return self.feed("order_api_pages")

    @cached_property
    def crm_extracts(self) -> DataFrame:
        return self.feed("crm_extracts")

    @cached_property
    def catalogue_snapshots(self) -> DataFrame:
        return self.feed("catalogue_snapshots")

    @cached_property
    def stock_snapshots(self) -> DataFrame:
        return self.feed("stock_snapshots")

    @cached_property
    def stock_drop_lines(self) -> DataFrame:
        return self.feed("stock_drop_lines")

    @cached_property
    def warehouse_sites(self) -> DataFrame:
        return self.feed("warehouse_sites")

    @cached_property
    def source_control(self) -> DataFrame:
        return self.feed("source_control")
