"""Jobs that hand Gold tables on: the published star schema and the change feed of the sales fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.operators.changes import changes_between
from ledgerline.operators.contracts import conform_to_contract, without_dimension_row
from ledgerline.operators.facts import SALES_COLUMNS
from ledgerline.plans.common import fresh_warehouse, resolve_day
from ledgerline.plans.gold import (fact_sales, gold_tables, read_gold, write_partition, write_whole)

#: Gold tables and their published names, dimensions first.
PUBLISHED_NAMES = {
    "date_dim": "dim_date", "customer_dim_history": "dim_customer",
    "product_dim_upsert": "dim_product", "warehouse_dim": "dim_warehouse",
    "fact_sales": "fact_sales", "fact_inventory": "fact_inventory",
    "kpi_monthly_revenue": "kpi_monthly_revenue_by_category",
    "kpi_customer_clv": "kpi_customer_clv", "kpi_inventory_turnover": "kpi_inventory_turnover"}
#: Keys of the facts and the published dimension that each must be found in.
FACT_KEYS = {"product_sk": "dim_product", "warehouse_sk": "dim_warehouse", "date_key": "dim_date",
             "customer_sk": "dim_customer"}


def sales_fact_changes(spark: SparkSession, landing_root: str, load_date=None, since=None,
                       warehouse: str | None = None) -> DataFrame:
    """Orders of the sales fact that differ between two load dates, by default a day apart."""
    day = resolve_day(load_date)
    earlier = day - dt.timedelta(days=1) if since is None else as_date(since)
    wh = fresh_warehouse(spark, warehouse, "sales-changes")
    before = fact_sales(spark, landing_root, earlier, wh.root)
    after = fact_sales(spark, landing_root, day, wh.root)
    compared = [c for c in SALES_COLUMNS if c not in ("order_id", "load_date")]
    return (changes_between(before, after, "order_id", compared)
            .select("change_type", "changed", "order_id", *compared, F.lit(day).alias("load_date")))


def publish_star_schema(spark: SparkSession, landing_root: str, load_date=None,
                        warehouse: str | None = None) -> DataFrame:
    """Publish the Gold tables of a load date, and set aside the rows that may not be.

    Rows that break their table's column contract are rejected first, then fact rows whose key has
    no published dimension row.  Rejects are written per table with their reason.  Dimensions and
    KPI tables are replaced whole, facts by load date.
    """
    wh, day = gold_tables(spark, landing_root, load_date, warehouse, "publish-star")
    summary = []
    for table, df in read_gold(spark, wh, day).items():
        name, is_fact = PUBLISHED_NAMES[table], table.startswith("fact_")
        accepted, rejects = conform_to_contract(df, table)
        broken = write_partition(rejects.withColumn("load_date", F.lit(day)),
                                 wh.published(f"rejects/{name}"), day, f"{name}-rejects")
        orphaned = 0
        if is_fact:
            dimensions = {key: spark.read.parquet(wh.published(dimension))
                          for key, dimension in FACT_KEYS.items() if key in df.columns}
            accepted, orphans = without_dimension_row(accepted, dimensions)
            orphaned = write_partition(orphans, wh.published(f"orphans/{name}"), day, f"{name}-orphans")
            kept = write_partition(accepted, wh.published(name), day, name)
        else:
            kept = write_whole(accepted, wh.published(name), name)
        summary.append((name, broken + orphaned + kept, broken, orphaned, kept))
    return spark.createDataFrame(summary, "table_name string, input_rows bigint, contract_rejects bigint, "
                                          "orphan_rejects bigint, published_rows bigint")
