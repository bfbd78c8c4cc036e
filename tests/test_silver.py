import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.cleanse import build_quarantine, build_silver_orders
from ledgerline.plans import silver
from ledgerline.plans.warehouse import Warehouse
from ledgerline.sources.landing import Landing
from ledgerline.sources.schemas import FEED_SCHEMAS

T0 = dt.datetime(2024, 1, 1, 2, 0)
T1 = dt.datetime(2024, 1, 2, 2, 0)


def _orders(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["order_feed"])


def _row(event_id, order_id="O1", order_date="2024-01-01", updated=None, landed=T0,
         customer="C1", quantity=1, price="10.00", discount=None, status="NEW", run="r1"):
    return (event_id, order_id, customer, "P1", "W1", order_date, None, quantity,
            Decimal(price) if price is not None else None,
            Decimal(discount) if discount is not None else None, status, updated, run, landed)


def _catalogue(spark):
    return spark.createDataFrame(
        [("P1", "Lamp", "Home", "Lights", Decimal("9.99"), True, "r1", dt.date(2024, 1, 2))],
        "product_id string, product_name string, category string, sub_category string, "
        "unit_price_standard decimal(10,2), is_active boolean, snapshot_run_id string, "
        "load_date date")


def test_latest_valid_event_wins_and_invalid_never_competes(spark):
    rows = [
        _row(1, updated=dt.datetime(2024, 1, 1, 5)),
        _row(2, updated=dt.datetime(2024, 1, 1, 9)),
        # A newer event with a badly written date must not beat the valid one.
        _row(3, order_date="2024-1-01", updated=dt.datetime(2024, 1, 1, 12)),
        # A NULL update time ranks lowest.
        _row(4, updated=None),
        _row(5, order_id="O2", order_date="2024-02-30"),
        _row(6, order_id="O3", customer=None),
        _row(7, order_id="O4", discount=None, status=None, quantity=-3),
        _row(8, order_id="O5", updated=dt.datetime(2024, 1, 2, 1), landed=T1),
    ]
    silver = build_silver_orders(_orders(spark, rows), _catalogue(spark), dt.date(2024, 1, 1))
    got = {r.order_id: r for r in silver.collect()}
    assert set(got) == {"O1", "O4"}
    assert got["O1"].event_id == 2
    assert got["O1"].unit_price_usd == Decimal("12.7000")
    assert got["O4"].discount == Decimal("0.00") and got["O4"].order_status == "UNKNOWN"
    assert got["O1"].category == "Home"


def test_quarantine_reasons_and_partition_law(spark):
    rows = [_row(1), _row(2, order_date=" 2024-01-01"), _row(3, order_date=None),
            _row(4, order_date="2024-01-01T00:00:00"), _row(5, order_date="N/A"),
            _row(6, price=None, order_date="bad"), _row(6, price=None, order_date="bad")]
    orders = _orders(spark, rows)
    run_time = dt.datetime(2024, 1, 1, 3)
    quarantine = build_quarantine(orders, dt.date(2024, 1, 1), run_time)
    reasons = sorted((r.event_id, r.quarantine_reason) for r in quarantine.collect())
    assert reasons == [(2, "invalid_order_date"), (3, "missing_mandatory_field"),
                       (4, "invalid_order_date"), (5, "invalid_order_date"),
                       (6, "missing_mandatory_field"), (6, "missing_mandatory_field")]
    valid = build_silver_orders(orders, _catalogue(spark), dt.date(2024, 1, 1))
    assert valid.count() + quarantine.count() == orders.count()


def test_late_landing_is_excluded_before_its_day(spark):
    rows = [_row(1, updated=dt.datetime(2024, 1, 1, 1)),
            _row(2, updated=dt.datetime(2024, 1, 1, 8), landed=T1)]
    day1 = build_silver_orders(_orders(spark, rows), _catalogue(spark), dt.date(2024, 1, 1))
    day2 = build_silver_orders(_orders(spark, rows), _catalogue(spark), dt.date(2024, 1, 2))
    assert [r.event_id for r in day1.collect()] == [1]
    assert [r.event_id for r in day2.collect()] == [2]


def test_latest_customers_log_their_rejects(spark, small, scratch):
    got = silver.latest_customer_snapshot(spark, small, "2024-03-31", scratch)
    crm = Landing(spark, small).crm_extracts.filter("landed_at < '2024-04-01'")
    assert got.count() == crm.filter("customer_id IS NOT NULL").select("customer_id").distinct().count()
    log = spark.read.parquet(Warehouse(scratch).customer_log).collect()
    assert [(r.load_date, r.rejected) for r in log] == [
        (dt.date(2024, 3, 31), crm.filter("customer_id IS NULL").count())]
