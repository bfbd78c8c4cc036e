"""Layout jobs over written Gold tables: compaction and Z-order clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import RunContext
from ledgerline.operators.dimensions import CUSTOMER_DIM_COLUMNS
from ledgerline.operators.facts import SALES_COLUMNS
from ledgerline.operators.layout import (DEFAULT_TARGET_BYTES, compact_table, sort_into_files,
                                         zorder)
from ledgerline.plans.common import builds, first_day, fresh_warehouse, resolve_day
from ledgerline.plans.dimensions import run_customer_day, run_product_dim
from ledgerline.plans.gold import run_gold_star_load
from ledgerline.sources.landing import Landing
from ledgerline.sources.storage import data_file_stats, is_complete, read_snapshot, snapshot_path

CLUSTERED_BYTES = 128 << 20


def _gold(spark: SparkSession, landing_root: str, load_date, warehouse, name):
    b = builds(spark, landing_root, load_date)
    wh = fresh_warehouse(spark, warehouse, name)
    run_gold_star_load(b, wh, RunContext.for_date(b.day))
    return wh


def compact_dimension_files(spark: SparkSession, landing_root: str, load_date=None,
                            target_bytes: int = DEFAULT_TARGET_BYTES,
                            warehouse: str | None = None) -> DataFrame:
    """Rewrite the stored customer and product dimensions into fewer files at a new location.

    Dimensions that the warehouse doesn't hold at the load date yet are built first.
    """
    landing, day = Landing(spark, landing_root), resolve_day(load_date)
    wh = fresh_warehouse(spark, warehouse, "compact")
    if not is_complete(spark, snapshot_path(wh.customer_dim, day)):
        run_customer_day(landing.crm_extracts, wh, day, first_day(landing))
    if not is_complete(spark, snapshot_path(wh.product_dim, day)):
        run_product_dim(landing.catalogue_snapshots, wh, day)
    for name, source in (("customer_dim", wh.customer_dim), ("product_dim", wh.product_dim)):
        compact_table(read_snapshot(spark, source, day), snapshot_path(source, day), f"{wh.root}/compacted/{name}",
                      target_bytes)
    return spark.read.parquet(f"{wh.root}/compacted/customer_dim").select(*CUSTOMER_DIM_COLUMNS)


def zorder_fact_tables(spark: SparkSession, landing_root: str, load_date=None,
                       files: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Cluster both facts on (date_key, product_sk) and customers on customer_sk.

    Only the facts of the load date are rewritten, into files of about 128 MB
    unless ``files`` is given.  File counts and bytes of each table are logged to
    ``<warehouse>/logs/layout``.
    """
    wh = _gold(spark, landing_root, load_date, warehouse, "zorder")
    stats = []
    day = F.col("load_date") == F.lit(resolve_day(load_date))
    count = lambda source: files or 1 + data_file_stats(spark, source).bytes // CLUSTERED_BYTES
    for table in ("fact_sales", "fact_inventory"):
        target = f"{wh.root}/clustered/{table}"
        clustered = zorder(spark.read.parquet(wh.gold(table)).filter(day),
                           ["date_key", "product_sk"], count(wh.gold(table)))
        clustered.write.mode("overwrite").parquet(target)
        stats.append((table, target))
    target = f"{wh.root}/clustered/customer_dim_history"
    sort_into_files(spark.read.parquet(wh.gold("customer_dim_history")), ["customer_sk"],
                    count(wh.gold("customer_dim_history"))).write.mode("overwrite").parquet(target)
    stats.append(("customer_dim_history", target))
    rows = []
    for table, path in stats:
        s = data_file_stats(spark, path)
        rows.append((table, path, s.files, s.bytes))
    spark.createDataFrame(rows, "table_name string, path string, files int, bytes bigint") \
         .write.mode("append").parquet(f"{wh.root}/logs/layout")
    return spark.read.parquet(f"{wh.root}/clustered/fact_sales").select(*SALES_COLUMNS)


def files_touched(spark: SparkSession, path: str, column: str, value) -> int:
    """Files whose rows include ``column = value`` (what min/max skipping must still read)."""
    return (spark.read.parquet(path).filter(F.col(column) == value)
                 .select(F.input_file_name().alias("f")).distinct().count())
