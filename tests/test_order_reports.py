"""Reports over small hand-worked tables; all rows are made up for the tests."""

import datetime as dt

from ledgerline.operators.changes import changes_between
from ledgerline.operators.cleanse import repaired_date
from ledgerline.operators.contracts import without_dimension_row
from ledgerline.operators.order_history import cohort_retention, order_lifecycle, stock_cover
from ledgerline.operators.punctuality import missed_loads

DAY = dt.date(2024, 6, 30)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_order_lifecycle_takes_first_times_and_ignores_repeats(spark):
    at = lambda day, hour=0, minute=0: dt.datetime(2024, 3, day, hour, minute)
    events = spark.createDataFrame(
        [("a", 1, "new", at(30, 20)), ("a", 1, "new", at(30, 20)), ("a", 2, " SHIPPED ", at(31, 21, 30)),
         ("a", 3, "Shipped", at(31, 23)), ("a", 4, None, at(31, 23, 59)),
         ("b", 5, "DELIVERED", at(1)), (None, 6, "NEW", at(1)), ("c", 7, "NEW", None)],
        "order_id string, event_id bigint, order_status string, order_updated_at timestamp_ntz")
    a, b = rows(order_lifecycle(events))
    assert a == ("a", at(30, 20), None, at(31, 21, 30), None, None, None, 4, at(31, 23, 59), 25.5, None)
    assert b == ("b", None, None, None, at(1), None, None, 1, at(1), None, None)


def test_cohorts_count_returning_customers(spark):
    orders = spark.createDataFrame(
        [("x", dt.date(2023, 12, 5)), ("x", dt.date(2024, 2, 1)), ("x", dt.date(2024, 2, 9)),
         ("y", dt.date(2023, 12, 31)), ("z", dt.date(2024, 2, 2))], "customer_id string, order_date date")
    assert rows(cohort_retention(orders)) == [
        (dt.date(2023, 12, 1), 0, 2, 2, 2, 1.0), (dt.date(2023, 12, 1), 2, 2, 1, 2, 0.5),
        (dt.date(2024, 2, 1), 0, 1, 1, 1, 1.0)]


def test_stock_cover_keeps_products_of_either_side(spark):
    orders = spark.createDataFrame(
        [("p", dt.date(2024, 6, 1), 6), ("p", DAY, 4), ("p", dt.date(2024, 5, 31), 100),
         ("p", dt.date(2024, 7, 1), 100), ("sold", DAY, 3), ("odd", DAY, -1)],
        "product_id string, order_date date, quantity int")
    stock = spark.createDataFrame([("p", 20), ("p", None), ("kept", 7), ("odd", 5), ("unknown", None)],
                                  "product_id string, stock_on_hand int")
    assert rows(stock_cover(orders, stock, DAY)) == [
        ("kept", 7, 0, None), ("odd", 5, -1, None), ("p", 20, 10, 60.0), ("sold", None, 3, None),
        ("unknown", None, 0, None)]


def test_changes_lead_from_one_state_to_the_other(spark):
    schema = "id string, a int, b string"
    before = spark.createDataFrame([("same", None, "x"), ("moved", 1, None), ("gone", 2, "y")], schema)
    after = spark.createDataFrame([("same", None, "x"), ("moved", 1, "z"), ("new", None, None)], schema)
    assert rows(changes_between(before, after, "id", ["a", "b"])) == [
        ("delete", None, "gone", 2, "y"), ("insert", None, "new", None, None),
        ("update", ["b"], "moved", 1, "z")]


def test_missed_loads_form_stretches(spark):
    start = dt.date(2024, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    control = spark.createDataFrame(
        [(1, "orders", "daily", True), (2, "catalogue", "weekly", True), (3, "never", "every_4_hours", True),
         (4, "idle", "daily", False)],
        "control_id int, source_system string, load_frequency string, is_active boolean")
    landed = [("orders", day(n)) for n in range(17) if n not in (3, 4, 9)] + [("catalogue", day(8))]
    landed = spark.createDataFrame(landed, "source_system string, day date")
    assert set(rows(missed_loads(control, landed))) == {
        (1, "orders", "daily", day(3), day(4), 2), (1, "orders", "daily", day(9), day(9), 1),
        (2, "catalogue", "weekly", day(0), day(6), 1), (3, "never", "every_4_hours", day(0), day(16), 17)}
    assert missed_loads(control, landed.limit(0)).count() == 0


def test_dates_in_other_forms_are_repaired(spark):
    forms = {"2024-6-8": "2024-06-08", " 2024/06/8 ": "2024-06-08", "9/6/2024": "2024-06-09",
             "2024-04-22T23:59:59": "2024-04-22", "2024-04-22T25:00:00": None, "2023-02-30": None,
             "2024-13-01": None, "2024-4/2": None, "24-4-2": None, "N/A": None, "": None}
    df = spark.createDataFrame([(text,) for text in forms], "order_date string")
    assert {r[0]: r[1] for r in df.select("order_date", repaired_date()).collect()} == forms


def test_fact_rows_without_dimension_are_set_aside_once(spark):
    fact = spark.createDataFrame([("ok", 1, 5), ("one", 2, 5), ("both", 2, 6)], "id string, p int, w int")
    dimensions = {"p": spark.createDataFrame([(1,)], "p int"), "w": spark.createDataFrame([(5,)], "w int")}
    kept, orphans = without_dimension_row(fact, dimensions)
    assert [r.id for r in kept.collect()] == ["ok"]
    assert {r.id: r.reason for r in orphans.collect()} == {"one": "orphan:p", "both": "orphan:p"}
