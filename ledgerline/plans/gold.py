"""Gold jobs: calendar, dimensions, facts and KPI tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.context import RunContext
from ledgerline.operators import contracts, kpis
from ledgerline.operators.backfill import inventory_for_range, sales_for_range
from ledgerline.operators.dimensions import (CUSTOMER_DIM_COLUMNS, PRODUCT_DIM_COLUMNS,
                                             build_dim_date)
from ledgerline.operators.facts import (INVENTORY_COLUMNS, SALES_COLUMNS, build_fact_inventory,
                                        build_fact_sales, build_fact_sales_point_in_time)
from ledgerline.plans.common import Builds, builds, fresh_warehouse, replace_each_day, stored_warehouses
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import scratch_location
from ledgerline.sources.landing import Landing
from ledgerline.sources.storage import (append_partitions, observed, observed_count, overwrite_table,
                                        path_exists, replace_partition)

GOLD_TABLES = ["date_dim", "customer_dim_history", "product_dim_upsert", "warehouse_dim",
               "fact_sales", "fact_inventory", "kpi_monthly_revenue", "kpi_customer_clv",
               "kpi_inventory_turnover"]
DATE_RANGE = (dt.date(2020, 1, 1), dt.date(2030, 12, 31))


def write_whole(df: DataFrame, path: str, name: str) -> int:
    """Replace a whole table and return the rows written (counted during the write)."""
    df, rows = observed_count(df, name)
    overwrite_table(df, path)
    return observed(rows).get("rows", 0)


def write_partition(df: DataFrame, path: str, day: dt.date, name: str) -> int:
    """Replace one ``load_date`` partition and return the rows written."""
    df, rows = observed_count(df, name)
    replace_partition(df, path, "load_date", day)
    return observed(rows).get("rows", 0)


def read_fact(spark: SparkSession, path: str, day: dt.date, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("load_date") == F.lit(day)).select(*columns)


def gold_steps(b: Builds, warehouse: Warehouse, ctx: RunContext,
               customer_dim: DataFrame | None = None,
               product_dim: DataFrame | None = None) -> dict[str, Callable[[], int]]:
    """The writes of the nine Gold tables for ``ctx.load_date``, in order; each returns its rows.

    Dimensions are written first and read back, so the facts join the published rows and the type 2
    history is computed once.  KPI tables come from the facts as written, and are replaced whole.
    """
    spark, day = b.landing.spark, ctx.load_date

    def stored(table: str) -> DataFrame:
        return spark.read.parquet(warehouse.gold(table))

    def whole(table: str, build: Callable[[], DataFrame]) -> Callable[[], int]:
        return lambda: write_whole(build(), warehouse.gold(table), table)

    def partition(table: str, build: Callable[[], DataFrame]) -> Callable[[], int]:
        return lambda: write_partition(build(), warehouse.gold(table), day, table)

    def warehouses() -> DataFrame:
        b.known_warehouses = stored_warehouses(spark, warehouse)
        return b.warehouse_dim()

    sales = lambda: read_fact(spark, warehouse.gold("fact_sales"), day, SALES_COLUMNS)
    inventory = lambda: read_fact(spark, warehouse.gold("fact_inventory"), day, INVENTORY_COLUMNS)
    return {
        "date_dim": whole("date_dim", lambda: build_dim_date(spark, *DATE_RANGE)),
        "customer_dim_history": whole("customer_dim_history", lambda: (
            b.customer_dim() if customer_dim is None else customer_dim).select(*CUSTOMER_DIM_COLUMNS)),
        "product_dim_upsert": whole("product_dim_upsert", lambda: (
            b.product_dim() if product_dim is None else product_dim).select(*PRODUCT_DIM_COLUMNS)),
        "warehouse_dim": whole("warehouse_dim", warehouses),
        "fact_sales": partition("fact_sales", lambda: build_fact_sales(
            b.silver_orders(), stored("customer_dim_history"), stored("product_dim_upsert"),
            stored("warehouse_dim"), day)),
        "fact_inventory": partition("fact_inventory", lambda: build_fact_inventory(
            b.inventory(), stored("product_dim_upsert"), stored("warehouse_dim"), day)),
        "kpi_monthly_revenue": whole("kpi_monthly_revenue", lambda: kpis.kpi_monthly_revenue(
            sales(), stored("product_dim_upsert"), stored("date_dim"))),
        "kpi_customer_clv": whole("kpi_customer_clv", lambda: kpis.kpi_customer_clv(sales())),
        "kpi_inventory_turnover": whole("kpi_inventory_turnover", lambda: kpis.kpi_inventory_turnover(
            inventory(), stored("product_dim_upsert"))),
    }


def run_gold_star_load(b: Builds, warehouse: Warehouse, ctx: RunContext) -> dict[str, int]:
    """Write the nine Gold tables for ``ctx.load_date`` and return rows written per table."""
    return {table: write() for table, write in gold_steps(b, warehouse, ctx).items()}


def gold_star_load(spark: SparkSession, landing_root: str, load_date=None,
                   warehouse: str | None = None) -> DataFrame:
    """Run the Gold job for one load date; one row per table written with its row count."""
    b = builds(spark, landing_root, load_date)
    wh = fresh_warehouse(spark, warehouse, "gold")
    counts = run_gold_star_load(b, wh, RunContext.for_date(b.day))
    return spark.createDataFrame([(t, counts[t]) for t in GOLD_TABLES],
                                 "table_name string, row_count bigint")


def gold_tables(spark: SparkSession, landing_root: str, load_date, warehouse: str | None,
                 name: str) -> tuple[Warehouse, dt.date]:
    b = builds(spark, landing_root, load_date)
    wh = fresh_warehouse(spark, warehouse, name)
    run_gold_star_load(b, wh, RunContext.for_date(b.day))
    return wh, b.day


def fact_sales(spark: SparkSession, landing_root: str, load_date=None,
               warehouse: str | None = None) -> DataFrame:
    """Sales fact of one load date, written to its partition and read back."""
    b = builds(spark, landing_root, load_date)
    wh = fresh_warehouse(spark, warehouse, "fact-sales")
    write_partition(b.fact_sales(), wh.gold("fact_sales"), b.day, "fact_sales")
    return read_fact(spark, wh.gold("fact_sales"), b.day, SALES_COLUMNS)


def fact_inventory(spark: SparkSession, landing_root: str, load_date=None,
                   warehouse: str | None = None) -> DataFrame:
    """Inventory snapshot fact of one load date, written to its partition and read back."""
    b = builds(spark, landing_root, load_date)
    wh = fresh_warehouse(spark, warehouse, "fact-inventory")
    write_partition(b.fact_inventory(), wh.gold("fact_inventory"), b.day, "fact_inventory")
    return read_fact(spark, wh.gold("fact_inventory"), b.day, INVENTORY_COLUMNS)


def fact_sales_point_in_time(spark: SparkSession, landing_root: str,
                             load_date=None) -> DataFrame:
    b = builds(spark, landing_root, load_date)
    return build_fact_sales_point_in_time(b.silver_orders(), b.customer_dim(), b.product_dim(),
                                          b.warehouse_dim(), b.day)


def _kpi(spark, landing_root, load_date, warehouse, table, compute) -> DataFrame:
    b = builds(spark, landing_root, load_date)
    wh = fresh_warehouse(spark, warehouse, table.replace("_", "-"))
    write_whole(compute(b), wh.gold(table), table)
    return spark.read.parquet(wh.gold(table))


def kpi_monthly_revenue(spark: SparkSession, landing_root: str, load_date=None,
                        warehouse: str | None = None) -> DataFrame:
    return _kpi(spark, landing_root, load_date, warehouse, "kpi_monthly_revenue",
                lambda b: kpis.kpi_monthly_revenue(b.fact_sales(), b.product_dim(),
                                                   build_dim_date(spark, *DATE_RANGE)))


def kpi_customer_clv(spark: SparkSession, landing_root: str, load_date=None,
                     warehouse: str | None = None) -> DataFrame:
    return _kpi(spark, landing_root, load_date, warehouse, "kpi_customer_clv",
                lambda b: kpis.kpi_customer_clv(b.fact_sales()))


def kpi_inventory_turnover(spark: SparkSession, landing_root: str, load_date=None,
                           warehouse: str | None = None) -> DataFrame:
    return _kpi(spark, landing_root, load_date, warehouse, "kpi_inventory_turnover",
                lambda b: kpis.kpi_inventory_turnover(b.fact_inventory(), b.product_dim()))


def read_gold(spark: SparkSession, wh: Warehouse, day: dt.date) -> dict[str, DataFrame]:
    tables = {}
    for name in GOLD_TABLES:
        df = spark.read.parquet(wh.gold(name))
        if name.startswith("fact_"):
            df = df.filter(F.col("load_date") == F.lit(day))
            df = df.select(*(SALES_COLUMNS if name == "fact_sales" else INVENTORY_COLUMNS))
        tables[name] = df
    return tables


def kpi_reconciliation(spark: SparkSession, landing_root: str, load_date=None,
                       warehouse: str | None = None) -> DataFrame:
    """Compare KPI totals with the written facts they summarise; a false check fails the run."""
    wh, day = gold_tables(spark, landing_root, load_date, warehouse, "reconcile")
    t = read_gold(spark, wh, day)
    result = kpis.kpi_reconciliation(t["fact_sales"], t["fact_inventory"],
                                     t["kpi_monthly_revenue"], t["kpi_customer_clv"],
                                     t["kpi_inventory_turnover"])
    return passed_checks(result)


def passed_checks(result: DataFrame) -> DataFrame:
    """The few rows of ``result``, computed once; an error names the checks that aren't ok."""
    rows = result.collect()
    broken = [r.check_name for r in rows if not r.ok]
    if broken:
        raise AssertionError(f"KPI checks failed: {broken}")
    return result.sparkSession.createDataFrame(rows, result.schema)


def publish_fact_sales(spark: SparkSession, landing_root: str, load_date=None,
                       warehouse: str | None = None) -> DataFrame:
    """Rows of the sales fact that satisfy its published contract (defaults applied).

    The rejects, with their reason, are written beside the published rows.
    """
    wh = fresh_warehouse(spark, warehouse, "publish")
    sales = fact_sales(spark, landing_root, load_date, wh.root)
    ok, rejects = contracts.conform_to_contract(sales, "fact_sales")
    overwrite_table(rejects, wh.gold("fact_sales_rejects"))
    return ok


def gold_contract_rejects(spark: SparkSession, landing_root: str, load_date=None,
                          warehouse: str | None = None) -> DataFrame:
    wh, day = gold_tables(spark, landing_root, load_date, warehouse, "contract")
    return contracts.contract_reject_counts(read_gold(spark, wh, day))


def daily_totals(spark: SparkSession, warehouse: Warehouse, days: list[dt.date]) -> DataFrame:
    """Rows and totals of both stored facts, one row for each of ``days``."""
    totals = spark.createDataFrame([(day,) for day in days], "load_date date")
    for table, rows, value in (
            ("fact_sales", "sales_rows", F.sum("net_revenue").cast("decimal(24,2)").alias("net_revenue_total")),
            ("fact_inventory", "inventory_rows", F.sum("units_dispatched").cast("bigint").alias("units_dispatched_total"))):
        fact = spark.read.parquet(warehouse.gold(table)).filter(F.col("load_date").isin(days))
        totals = totals.join(fact.groupBy("load_date").agg(F.count(F.lit(1)).alias(rows), value), "load_date", "left")
    return totals.select("load_date", F.coalesce("sales_rows", F.lit(0)).alias("sales_rows"), "net_revenue_total",
                         F.coalesce("inventory_rows", F.lit(0)).alias("inventory_rows"), "units_dispatched_total")


def replace_days(fact: DataFrame, path: str, days: list[dt.date]) -> None:
    """Replace the partitions of ``days``, also those for which the fact has no rows any more."""
    written = Observation()
    append_partitions(fact.observe(written, F.collect_set("load_date").alias("days")), path, ["load_date"])
    for day in set(days) - set(observed(written).get("days", [])):
        if path_exists(fact.sparkSession, f"{path}/load_date={day}"):
            replace_partition(fact.limit(0), path, "load_date", day)


def write_days(ranges: DataFrame, path: str, days: list[dt.date]) -> None:
    """Replace the partitions of ``days`` by the ``ranges`` of orders that are valid on each.

    The ranges are stored once.  Every partition is then written straight from a scan: the copies of a row for
    its many days pass through no shuffle and no sort.
    """
    spark = ranges.sparkSession
    stored = scratch_location(spark, "fact-ranges")
    overwrite_table(ranges, stored)
    replace_each_day(spark.read.parquet(stored), path, days)


def backfill_daily_facts(spark: SparkSession, landing_root: str, start: str = "2024-01-01",
                         end: str = "2024-06-30", warehouse: str | None = None) -> DataFrame:
    """Write both facts for every load date of a range and summarise each date.

    All partitions of a fact come from one set-based computation; exactly the
    dates of the range are replaced.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    landing = Landing(spark, landing_root)
    b = Builds(landing, last)
    wh = fresh_warehouse(spark, warehouse, "backfill")
    customers, products, warehouses = b.customer_dim(), b.product_dim(), b.warehouse_dim()
    sales = sales_for_range(landing.order_feed, landing.catalogue_snapshots, customers, products, warehouses,
                            first, last)
    # In order of their ids the rows pack well, which counts where each is written for many days.
    write_days(sales.repartition("order_id").sortWithinPartitions("order_id"), wh.gold("fact_sales"), days)
    replace_days(inventory_for_range(landing.stock_snapshots, landing.catalogue_snapshots,
                                     products, warehouses, first, last), wh.gold("fact_inventory"), days)
    return daily_totals(spark, wh, days)
