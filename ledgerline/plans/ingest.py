"""Ingestion jobs: landed batches into Bronze, the run log and the high-water marks.

Bronze tables are partitioned by ``source_system`` and ``pipeline_run_id``.
Each run's batch replaces its own run partition, so appending a run twice
(or restarting a run that stopped midway) leaves exactly one copy, and
many runs are loaded in one distributed write instead of one job per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.context import RunContext
from ledgerline.operators import control as ctl
from ledgerline.plans.common import fresh_warehouse
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.api_pages import parse_order_pages
from ledgerline.sources.landing import Landing
from ledgerline.sources.schemas import FEED_SCHEMAS, ddl_columns, feed_schema
from ledgerline.sources.storage import (append_partitions, check_schema, newest_version, observed, path_exists,
                                        table_schema, write_partitions, write_version)

AUDIT_COLUMNS = ["source_system", "pipeline_run_id", "ingestion_timestamp"]
BRONZE_PARTITIONS = ["source_system", "pipeline_run_id"]
LOADED_MARKS = "source_system string, loaded_max timestamp_ntz"
RUN_LOG_COLUMNS = ["source_system", "pipeline_run_id", "records_written", "status"]
RUN_LOG_SCHEMA = ("source_system string, pipeline_run_id string, landed_at timestamp_ntz, "
                  "records_written bigint, status string, error string, logged_at timestamp_ntz")


@dataclass
class Loaded:
    """What became of one source: rows per run, the largest watermark value, or why it failed."""

    source_system: str
    rows: dict[str, int] = field(default_factory=dict)
    mark: dt.datetime | None = None
    error: str | None = None


class IngestionError(RuntimeError):
    """Some sources failed to load; ``loads`` says what became of every source."""

    def __init__(self, loads: list[Loaded]):
        super().__init__("; ".join(f"{x.source_system}: {x.error}" for x in loads if x.error))
        self.loads = loads


def add_audit_columns(batch: DataFrame, source_system: str, ctx: RunContext, run: Column | None = None) -> DataFrame:
    """Stamp source, run id and one ingestion time per run (never before its landing).

    ``run`` is the run's id where it isn't the ``run_id`` of the rows.
    """
    stamped = F.greatest(F.lit(ctx.started_at).cast("timestamp_ntz"), F.col("landed_at"))
    return batch.withColumns({"source_system": F.lit(source_system),
                              "pipeline_run_id": F.col("run_id") if run is None else run,
                              "ingestion_timestamp": stamped})


def append_bronze(batch: DataFrame, warehouse: Warehouse, source_system: str, ctx: RunContext,
                  run: Column | None = None) -> None:
    """Append one or more runs of a source to its Bronze table; the first batch creates the table.

    The batch must match the table's columns and types exactly; drift is
    refused before anything is written.  Rows are written from the tasks that read
    them, without a shuffle: a run gets at most one file from each task.
    """
    path = warehouse.bronze(source_system)
    stamped = add_audit_columns(batch, source_system, ctx, run)
    check_schema(stamped.drop(*BRONZE_PARTITIONS).schema,
                 table_schema(batch.sparkSession, path, exclude=BRONZE_PARTITIONS))
    write_partitions(stamped, path, BRONZE_PARTITIONS)


def bronze_row_counts(spark: SparkSession, warehouse: Warehouse, source_system: str,
                      runs: list[str] | None = None) -> dict[str, int]:
    """Rows of each run in a Bronze table.

    Runs are partitions and no column is read, so the numbers come from the file footers.
    """
    if not path_exists(spark, warehouse.bronze(source_system)):
        return {}
    table = spark.read.parquet(warehouse.bronze(source_system))
    if runs is not None:
        table = table.filter(F.col("pipeline_run_id").isin(runs))
    return {r.pipeline_run_id: r["count"] for r in table.groupBy("pipeline_run_id").count().collect()}


def log_runs(spark: SparkSession, warehouse: Warehouse, ctx: RunContext, runs: dict[str, dt.datetime],
             loads: list[Loaded]) -> None:
    """Add one row per source and run to the run log; a failed source wrote nothing."""
    rows = [(x.source_system, run, landed_at, x.rows.get(run, 0), "FAILED" if x.error else "SUCCESS",
             x.error, ctx.started_at) for x in loads for run, landed_at in runs.items()]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(warehouse.run_log)


def with_marks(control: DataFrame, left: DataFrame) -> DataFrame:
    """The control table with the marks of ``left``, a control snapshot of an earlier run."""
    marks = left.select("source_system", ctl.timestamp_as_mark(F.col("last_watermark")).alias("_mark"),
                        F.col("updated_at").alias("_moved"))
    return (control.join(marks, "source_system", "left")
                   .withColumn("last_watermark_value", F.coalesce("_mark", "last_watermark_value"))
                   .withColumn("updated_at", F.coalesce("_moved", "updated_at"))
                   .drop("_mark", "_moved"))


def current_control(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """The control table with the marks that the warehouse's last run left behind."""
    newest = newest_version(landing.spark, warehouse.control)
    control = landing.source_control
    return control if newest is None else with_marks(control, landing.spark.read.parquet(newest))


def read_bronze(spark: SparkSession, warehouse: Warehouse, source_system: str,
                feed: str) -> DataFrame:
    columns = ddl_columns(FEED_SCHEMAS[feed]) + AUDIT_COLUMNS
    return spark.read.parquet(warehouse.bronze(source_system)).select(*columns)


def landed_runs(landing: Landing) -> DataFrame:
    """Every run found in the landed feeds of any source, with its latest landing time."""
    feeds = {landing.feed_of(r.asDict()) for r in landing.source_control.collect()} - {None}
    runs = landing.spark.createDataFrame([], "run_id string, landed_at timestamp_ntz")
    for feed in sorted(feeds):
        runs = runs.unionByName(landing.feed(feed).groupBy("run_id").agg(F.max("landed_at").alias("landed_at")))
    return runs.groupBy("run_id").agg(F.max("landed_at").alias("landed_at"))


def active_sources(control: DataFrame) -> list[dict]:
    """Active control rows in execution order (a handful of rows, read to the driver)."""
    return [r.asDict() for r in ctl.active_source_plan(control).collect()]


def load_source(landing: Landing, warehouse: Warehouse, source: dict, runs: list[str],
                ctx: RunContext) -> Loaded:
    """Append the given runs of one source to Bronze in a single pass over its batches.

    Everything comes from the control row: the landed dataset, the Bronze table's name and the
    watermark column.  A declared feed must match its declaration, others the Bronze table.
    """
    name, mark = source["source_system"], source["watermark_column"]
    feed = landing.feed_of(source)
    if feed is None or not runs:
        return Loaded(name)
    try:
        stored = landing.stored_schema(feed)
        check_schema(stored, feed_schema(feed) if feed in FEED_SCHEMAS else None)
        batch = landing.feed(feed).filter(F.col("run_id").isin(runs))
        if batch.isEmpty():
            return Loaded(name)
        newest = Observation()
        batch = batch.observe(newest, F.max(mark if mark in stored.names else F.lit(None)).cast("timestamp_ntz")
                              .alias("mark"))
        append_bronze(batch, warehouse, name, ctx)
        return Loaded(name, bronze_row_counts(landing.spark, warehouse, name, runs), observed(newest).get("mark"))
    except Exception as failure:
        return Loaded(name, error=str(failure).splitlines()[0])


def ingest_runs(landing: Landing, warehouse: Warehouse, ctx: RunContext,
                run_filter=None, sources: list[dict] | None = None) -> DataFrame:
    """Load the landed batches of every active source into Bronze and log each run.

    ``run_filter`` restricts the runs (a Column over ``run_id``/``landed_at``); there is one run a
    night, so their ids are read to the driver.  Returns the run log: one row per active source and
    run.  A failing source doesn't keep the others from loading.  It is logged FAILED with the
    reason, its mark stays, and an ``IngestionError`` follows once all sources had their turn.
    """
    spark = landing.spark
    control = current_control(landing, warehouse)
    found = landed_runs(landing)
    runs = {r.run_id: r.landed_at for r in (found if run_filter is None else found.filter(run_filter)).collect()}
    loads = [load_source(landing, warehouse, source, list(runs), ctx)
             for source in (active_sources(control) if sources is None else sources)]
    log_runs(spark, warehouse, ctx, runs, loads)
    marks = spark.createDataFrame([(x.source_system, x.mark) for x in loads if x.mark], LOADED_MARKS)
    write_version(ctl.advance_watermarks(control, marks, ctx.started_at), warehouse.control)
    if any(x.error for x in loads):
        raise IngestionError(loads)
    return spark.read.parquet(warehouse.run_log).filter(
        F.col("logged_at") == F.lit(ctx.started_at).cast("timestamp_ntz"))


def nightly_ingest_all_sources(spark: SparkSession, landing_root: str,
                               warehouse: str | None = None) -> DataFrame:
    """Replay every landed run into Bronze; one log row per active source and run."""
    landing = Landing(spark, landing_root)
    wh = fresh_warehouse(spark, warehouse, "ingest")
    log = ingest_runs(landing, wh, RunContext.for_date(dt.date.today()))
    return log.select(*RUN_LOG_COLUMNS)


def _bronze_append(spark: SparkSession, landing_root: str, source_system: str, feed: str,
                   warehouse: str | None) -> DataFrame:
    landing = Landing(spark, landing_root)
    wh = fresh_warehouse(spark, warehouse, f"bronze-{source_system}")
    ctx = RunContext.for_date(dt.date.today())
    check_schema(landing.stored_schema(feed), feed_schema(feed))
    batch = landing.feed(feed)
    append_bronze(batch, wh, source_system, ctx)
    runs = {r.run_id: r.landed_at for r in batch.groupBy("run_id").agg(F.max("landed_at").alias("landed_at")).collect()}
    log_runs(spark, wh, ctx, runs, [Loaded(source_system, bronze_row_counts(spark, wh, source_system))])
    return read_bronze(spark, wh, source_system, feed)


def bronze_orders_append(spark: SparkSession, landing_root: str,
                         warehouse: str | None = None) -> DataFrame:
    return _bronze_append(spark, landing_root, "orders", "order_feed", warehouse)


def bronze_crm_append(spark: SparkSession, landing_root: str,
                      warehouse: str | None = None) -> DataFrame:
    return _bronze_append(spark, landing_root, "crm", "crm_extracts", warehouse)


def bronze_inventory_append(spark: SparkSession, landing_root: str,
                            warehouse: str | None = None) -> DataFrame:
    return _bronze_append(spark, landing_root, "inventory", "stock_snapshots", warehouse)


def bronze_catalogue_append(spark: SparkSession, landing_root: str,
                            warehouse: str | None = None) -> DataFrame:
    return _bronze_append(spark, landing_root, "product_catalogue", "catalogue_snapshots", warehouse)


def newest_values(landing: Landing) -> DataFrame:
    """Largest non-NULL watermark value of every active source and run, from the landed feeds."""
    values = landing.spark.createDataFrame([], f"{LOADED_MARKS}, run_id string")
    for source in active_sources(landing.source_control):
        feed, column = landing.feed_of(source), source["watermark_column"]
        if feed and column in landing.feed(feed).columns:
            values = values.unionByName(landing.feed(feed).groupBy("run_id").agg(
                F.max(column).cast("timestamp_ntz").alias("loaded_max"))
                .withColumn("source_system", F.lit(source["source_system"])))
    return values


def advance_watermarks(spark: SparkSession, landing_root: str, warehouse: str | None = None) -> DataFrame:
    """Control rows after all landed runs, marks moved to the newest loaded value; a new snapshot."""
    landing = Landing(spark, landing_root)
    wh = fresh_warehouse(spark, warehouse, "watermarks")
    newest = newest_values(landing).groupBy("source_system").agg(F.max("loaded_max").alias("loaded_max"))
    now = RunContext.for_date(dt.date.today()).started_at
    return spark.read.parquet(write_version(ctl.advance_watermarks(landing.source_control, newest, now), wh.control))


def control_snapshots_per_run(spark: SparkSession, landing_root: str, warehouse: str | None = None) -> DataFrame:
    """The marks before and after every landed run, each run's control table a snapshot of its own.

    A start goes on from the newest snapshot in the warehouse: only later runs are added.
    """
    landing = Landing(spark, landing_root)
    wh = fresh_warehouse(spark, warehouse, "control-runs")
    runs, earlier = landed_runs(landing), None
    if path_exists(spark, wh.control_runs):
        stored = spark.read.parquet(wh.control_runs)
        last = stored.orderBy(F.desc("run_no")).first()
        earlier = stored.filter(F.col("run_no") == last.run_no)
        runs = runs.filter(F.struct("landed_at", "run_id")
                           > F.struct(F.lit(last.landed_at).cast("timestamp_ntz"), F.lit(last.pipeline_run_id)))
    marks = ctl.marks_per_run(landing.source_control, runs, newest_values(landing), earlier)
    append_partitions(marks, wh.control_runs, ["run_no"])
    return spark.read.parquet(wh.control_runs).select("run_no", "pipeline_run_id", "control_id", "source_system",
                                                      "mark_before", "mark_after")


def watermark_report(spark: SparkSession, landing_root: str) -> DataFrame:
    return ctl.watermark_report(Landing(spark, landing_root).source_control)


def active_source_plan(spark: SparkSession, landing_root: str,
                       frequencies: list[str] | None = None) -> DataFrame:
    return ctl.active_source_plan(Landing(spark, landing_root).source_control, frequencies)


def recent_loads(spark: SparkSession, landing_root: str, source_system: str = "orders",
                 n: int = 5, warehouse: str | None = None) -> DataFrame:
    """The n latest run-log rows of one source, newest landing first."""
    landing = Landing(spark, landing_root)
    wh = fresh_warehouse(spark, warehouse, "recent-loads")
    log = ingest_runs(landing, wh, RunContext.for_date(dt.date.today()))
    latest = (log.filter(F.col("source_system") == source_system)
                 .orderBy(F.col("landed_at").desc(), F.col("pipeline_run_id").desc())
                 .limit(n))
    order = Window.orderBy(F.col("landed_at").desc(), F.col("pipeline_run_id").desc())
    return latest.select(F.row_number().over(order).cast("int").alias("position"),
                         "pipeline_run_id", "records_written", "status")


def extract_orders_past_mark(spark: SparkSession, landing_root: str) -> DataFrame:
    """Parsed API events newer than the orders mark left by the landed runs."""
    landing = Landing(spark, landing_root)
    rows, _ = parse_order_pages(landing.order_api_pages)
    mark = landing.order_feed.agg(F.max("order_updated_at")).scalar()
    return ctl.extract_past_mark(rows, mark)
