"""Raw files land by source and day, and caught-up nights equal full builds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.cleanse import build_silver_orders
from ledgerline.operators.snapshots import silver_catalogue_snapshot
from ledgerline.plans import catch_up, raw_files
from ledgerline.plans.common import Builds
from ledgerline.plans.silver import carry_silver_orders
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.api_pages import parse_order_pages
from ledgerline.sources.landing import Landing
from ledgerline.sources.storage import snapshot_dates

FIRST, SECOND, THIRD = (dt.date(2024, 7, day) for day in (1, 2, 3))


def files(folder):
    """Every file below a folder with its time of change."""
    paths = [os.path.join(where, name) for where, _, names in os.walk(folder) for name in names]
    return {path: os.stat(path).st_mtime_ns for path in paths}


def test_landing_a_day_leaves_the_others_alone(spark, data_root, scratch):
    folder, warehouse = f"{data_root}/sf0.1", Warehouse(scratch)
    report = raw_files.land_pending_files(spark, folder, scratch).collect()
    assert [r.folder for r in report] == [f"{source}/2024/07/0{day}" for source in ("orders", "inventory")
                                          for day in (1, 2, 3)]
    landed = {source: sum(r.rows_landed for r in report if r.source_system == source)
              for source in ("orders", "inventory")}
    assert landed == {"orders": raw_files.land_order_api_pages(spark, folder).count(),
                      "inventory": raw_files.land_stock_drop_files(spark, folder).count()}
    assert sum(r.rejected for r in report) > 0
    others = [warehouse.landing("orders", THIRD), warehouse.landing("inventory", SECOND)]
    before = [files(path) for path in others]
    rows = sorted(spark.read.parquet(warehouse.landing("orders", SECOND)).collect(), key=repr)
    again = raw_files.land_day(Landing(spark, folder), warehouse, "orders", SECOND)
    assert sorted(again.collect(), key=repr) == rows
    assert [files(path) for path in others] == before


def test_text_behind_a_body_is_rejected(spark):
    bodies = ['{"data": []}', ' {"data": [{"event_id": 1}]} \n', '{"data": []} xyz', '{"data": []}, {"data": []}',
              '{"data": []', "", "null", '{"items": []}']  # made up
    pages = spark.createDataFrame([(i, "r", 200, body) for i, body in enumerate(bodies)],
                                  "page_id bigint, run_id string, http_status int, body string")
    rows, rejects = parse_order_pages(pages)
    assert [(r.page_id, r.event_id) for r in rows.collect()] == [(1, 1)]
    assert {r.page_id: r.reason for r in rejects.collect()} == dict.fromkeys(range(2, 6), "invalid_json") | {
        6: "no_data_array", 7: "no_data_array"}


def test_carried_silver_equals_the_full_build(spark, small, scratch):
    """Days in a row, a gap and a rerun, each from the snapshot before it."""
    landing, warehouse = Landing(spark, small), Warehouse(scratch)
    for day in (dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 9), dt.date(2024, 3, 2),
                dt.date(2024, 6, 30)):
        catalogue = silver_catalogue_snapshot(landing.catalogue_snapshots, day)
        got = carry_silver_orders(landing.order_feed, catalogue, warehouse, day)
        want = build_silver_orders(landing.order_feed, catalogue, day)
        assert got.count() == want.count()
        assert got.select(*want.columns).exceptAll(want).isEmpty()


def test_silver_of_several_days_equals_full_builds(spark, small, scratch):
    """Days computed together, after an earlier day and with a gap, and the same days again."""
    landing, warehouse = Landing(spark, small), Warehouse(scratch)
    days = [dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 9)]
    catalogue = silver_catalogue_snapshot(landing.catalogue_snapshots, days[-1])
    carry_silver_orders(landing.order_feed, catalogue, warehouse, dt.date(2024, 3, 1))
    for _ in range(2):
        got = carry_silver_orders(landing.order_feed, catalogue, warehouse, *days)
        for day in days:
            want = build_silver_orders(landing.order_feed, catalogue, day)
            written = got.filter(F.col("load_date") == F.lit(day)).select(*want.columns)
            assert written.count() == want.count()
            assert written.exceptAll(want).isEmpty()


def test_days_are_cut_where_a_dimension_changes(spark, small):
    days = [dt.date(2024, 7, day) for day in (1, 2, 4, 5)]
    landed = lambda *stamps: spark.createDataFrame([(dt.datetime(*stamp),) for stamp in stamps],
                                                   "landed_at timestamp_ntz")
    landing = Landing(spark, small, {"crm_extracts": landed((2024, 6, 30, 2), (2024, 7, 1, 2), (2024, 7, 3, 2)),
                                     "catalogue_snapshots": landed((2024, 7, 5, 0), (2024, 7, 6, 0))})
    assert catch_up.steady_stretches(landing, days) == [days[:2], days[2:3], days[3:]]


@pytest.fixture(scope="module")
def caught_up(spark, data_root, tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("catch-up"))
    return warehouse, catch_up.catch_up_pending_days(spark, f"{data_root}/sf0.001", warehouse).collect()


def test_caught_up_days_equal_full_builds(spark, small, caught_up):
    landing = Landing(spark, small)
    orders, stock = landing.order_feed, landing.stock_snapshots
    mark = orders.agg(F.max("order_updated_at")).first()[0]
    for row, day in zip(sorted(caught_up[1]), (FIRST, SECOND, THIRD), strict=True):
        pages, _ = raw_files.parse_day(landing, "orders", day)
        drops, _ = raw_files.parse_day(landing, "inventory", day)
        orders = orders.unionByName(pages.select(*orders.columns))
        stock = stock.unionByName(drops.select(*stock.columns))
        b = Builds(Landing(spark, small, {"order_feed": orders, "stock_snapshots": stock}), day)
        sales = b.fact_sales().agg(F.count(F.lit(1)), F.sum("net_revenue")).first()
        units = b.fact_inventory().agg(F.count(F.lit(1)), F.sum("units_dispatched")).first()
        mark = max(mark, pages.agg(F.max("order_updated_at")).first()[0])
        assert tuple(row) == (day, pages.count(), drops.count(), *sales, *units, mark)


def test_orders_are_ranked_once_for_all_pending_days(spark, caught_up):
    assert snapshot_dates(spark, Warehouse(caught_up[0]).order_winners) == [THIRD]


def test_catching_up_again_changes_nothing(spark, small, caught_up):
    warehouse, before = caught_up
    bronze = spark.read.parquet(Warehouse(warehouse).bronze("orders")).count()
    assert sorted(catch_up.catch_up_pending_days(spark, small, warehouse).collect()) == sorted(before)
    assert spark.read.parquet(Warehouse(warehouse).bronze("orders")).count() == bronze
