"""Ingestion: failures stop the night, drift is refused, marks never fall, keys stay."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.context import RunContext
from ledgerline.plans import ingest, nightly
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.landing import Landing
from ledgerline.sources.storage import SchemaDriftError, newest_version, path_exists

NIGHT = dt.date(2024, 6, 30)
ON_NIGHT = "to_date(landed_at) = date'2024-06-30'"


def copied(small, scratch, without=()):
    """A landing folder of links to the feeds, without those that a test replaces."""
    folder = f"{scratch}/landing"
    os.mkdir(folder)
    for name in os.listdir(small):
        if name.removesuffix(".parquet") not in without:
            os.symlink(f"{small}/{name}", f"{folder}/{name}")
    return folder


def marks(spark, warehouse):
    rows = spark.read.parquet(newest_version(spark, warehouse.control)).collect()
    return {r.source_system: r.last_watermark for r in rows}


@pytest.mark.parametrize("change", [lambda df: df.drop("discount"),
                                    lambda df: df.withColumn("currency", F.lit("EUR")),
                                    lambda df: df.withColumn("quantity", F.col("quantity").cast("string"))])
def test_drifted_batches_stop_the_night(spark, small, scratch, change):
    folder = copied(small, scratch, ["order_feed"])
    change(spark.read.parquet(f"{small}/order_feed.parquet")).write.parquet(f"{folder}/order_feed.parquet")
    warehouse = Warehouse(f"{scratch}/warehouse")
    log = nightly.run_nightly(Landing(spark, folder), warehouse, RunContext.for_date(NIGHT), dt.date(2024, 1, 1))
    assert {layer for layer, *_ in log} == {"bronze"}
    assert {table: (rows > 0, status) for _, table, rows, status, _ in log} == {
        "bronze_orders": (False, "FAILED"), "bronze_inventory": (True, "SUCCESS"), "bronze_crm": (False, "SUCCESS"),
        "bronze_product_catalogue": (False, "SUCCESS"), "bronze_promotions": (False, "SUCCESS")}
    assert not path_exists(spark, warehouse.bronze("orders"))
    assert not path_exists(spark, f"{warehouse.root}/silver") and not path_exists(spark, f"{warehouse.root}/gold")
    failed = spark.read.parquet(warehouse.run_log).filter("status = 'FAILED'").first()
    assert failed.source_system == "orders" and "differ" in failed.error
    with pytest.raises(SchemaDriftError):
        ingest.bronze_orders_append(spark, folder, f"{scratch}/other")


def test_marks_never_fall_and_match_all_runs(spark, small, scratch):
    landing, warehouse = Landing(spark, small), Warehouse(f"{scratch}/warehouse")
    ingest.ingest_runs(landing, warehouse, RunContext.for_date(NIGHT), ~F.expr(ON_NIGHT))
    before = marks(spark, warehouse)
    ingest.ingest_runs(landing, warehouse, RunContext.for_date(NIGHT), F.lit(False))
    assert marks(spark, warehouse) == before
    ingest.ingest_runs(landing, warehouse, RunContext.for_date(NIGHT), F.expr(ON_NIGHT))
    want = {r.source_system: r.last_watermark for r in ingest.advance_watermarks(spark, small).collect()}
    assert marks(spark, warehouse) == want


def test_marks_carried_from_run_to_run(spark, small, scratch):
    """The running marks equal a plain replay, and a later start goes on where the last one ended."""
    query = lambda folder, warehouse: sorted(map(tuple, ingest.control_snapshots_per_run(
        spark, folder, warehouse).collect()))
    got = query(small, f"{scratch}/whole")
    landing = Landing(spark, small)
    columns = {1: ("order_feed", "order_updated_at"), 3: ("crm_extracts", "updated_at")}
    newest = {key: {r.run_id: r.newest for r in landing.feed(feed).groupBy("run_id").agg(
        F.max(column).alias("newest")).collect()} for key, (feed, column) in columns.items()}
    current = {r.control_id: r.last_watermark_value and dt.datetime.fromisoformat(r.last_watermark_value[:-1])
               for r in landing.source_control.collect()}
    runs = sorted((r.landed_at, r.run_id) for r in ingest.landed_runs(landing).collect())
    want = []
    for number, (_, run) in enumerate(runs, 1):
        for key in current:
            before, loaded = current[key], newest.get(key, {}).get(run)
            current[key] = max(filter(None, (before, loaded)), default=None)
            want.append((number, run, key, before, current[key]))
    assert [(r[0], r[1], r[2], r[4], r[5]) for r in got] == sorted(want, key=lambda r: r[:3])

    feeds = ["order_feed", "crm_extracts", "stock_snapshots", "catalogue_snapshots"]
    folder = copied(small, scratch, feeds)
    for feed in feeds:
        landing.feed(feed).filter("landed_at < '2024-03-01'").write.parquet(f"{folder}/{feed}.parquet")
    first = query(folder, f"{scratch}/parts")
    assert first == got[:len(first)] and len(first) < len(got)
    assert query(small, f"{scratch}/parts") == got
    assert query(small, f"{scratch}/parts") == got


def test_a_sole_failing_source_keeps_its_mark(spark, small, scratch):
    landing, warehouse = Landing(spark, small), Warehouse(f"{scratch}/warehouse")
    ingest.ingest_runs(landing, warehouse, RunContext.for_date(NIGHT), ~F.expr(ON_NIGHT))
    before = marks(spark, warehouse)
    drifted = landing.order_feed.filter(ON_NIGHT).withColumnRenamed("discount", "rebate")  # made up
    with pytest.raises(ingest.IngestionError, match="orders: .*discount is missing; rebate is new"):
        ingest.ingest_runs(Landing(spark, small, {"order_feed": drifted}), warehouse, RunContext.for_date(NIGHT),
                           F.expr(ON_NIGHT))
    assert marks(spark, warehouse) == before
    log = spark.read.parquet(warehouse.run_log).filter(ON_NIGHT).collect()
    assert {r.source_system for r in log if r.status == "FAILED"} == {"orders"}
    assert sum(r.records_written for r in log if r.source_system == "inventory") > 0


def test_log_counts_equal_the_landed_rows(spark, small, scratch):
    log = {(r.source_system, r.pipeline_run_id): r.records_written
           for r in ingest.nightly_ingest_all_sources(spark, small, scratch).collect()}
    landing = Landing(spark, small)
    for source, feed in (("orders", "order_feed"), ("crm", "crm_extracts"), ("inventory", "stock_snapshots"),
                         ("product_catalogue", "catalogue_snapshots")):
        landed = {r.run_id: r["count"] for r in landing.feed(feed).groupBy("run_id").count().collect()}
        assert {run: n for (name, run), n in log.items() if name == source and n} == landed
    assert not any(n for (name, _), n in log.items() if name == "promotions")
