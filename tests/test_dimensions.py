import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import dimensions as dims
from ledgerline.sources.landing import Landing
from ledgerline.sources.schemas import FEED_SCHEMAS

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _at(day, hour=2):
    return dt.datetime(day.year, day.month, day.day, hour)


def _crm(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["crm_extracts"])


def test_type2_history_golden(spark):
    # Made-up customers for the test.
    rows = [
        ("C1", "Ann", "a@x", "Oslo", "BASIC", _at(D1, 1), "r1", _at(D1)),
        ("C2", "Bob", "b@x", None, "PLUS", _at(D1, 1), "r1", _at(D1)),
        ("C1", "Ann", "a2@x", "Oslo", "BASIC", _at(D2, 1), "r2", _at(D2)),   # email only
        ("C2", "Bob", "b@x", "Rome", "PLUS", _at(D2, 1), "r2", _at(D2)),     # NULL -> city
        ("C3", "Cy", None, "Bern", None, _at(D2, 1), "r2", _at(D2)),         # new
        (None, "Nobody", None, None, None, _at(D2, 1), "r2", _at(D2)),       # rejected
        ("C1", "Ann", "a2@x", "oslo", "BASIC", _at(D3, 1), "r3", _at(D3)),   # case counts
        # Landed later with an older update time: still the newer state.
        ("C3", "Cy", None, "Bern", "GOLD", dt.datetime(2023, 1, 1), "r3", _at(D3)),
    ]
    dim = dims.customer_dim_history(_crm(spark, rows), D3, D1)
    got = sorted((r.customer_sk, r.customer_id, r.city, r.loyalty_tier, r.start_date,
                  r.end_date, r.is_current) for r in dim.collect())
    assert got == [
        (1, "C1", "Oslo", "BASIC", D1, D3, False),
        (2, "C2", None, "PLUS", D1, D2, False),
        (3, "C2", "Rome", "PLUS", D2, None, True),
        (4, "C3", "Bern", None, D2, D3, False),
        (5, "C1", "oslo", "BASIC", D3, None, True),
        (6, "C3", "Bern", "GOLD", D3, None, True),
    ]
    # The version opened on D1 keeps the attributes of that day.
    first = [r for r in dim.collect() if r.customer_sk == 1][0]
    assert first.email == "a@x"


def test_day_by_day_equals_closed_form(spark, small):
    crm = Landing(spark, small).crm_extracts
    first, end = D1, dt.date(2024, 1, 12)
    dim = dims.customer_dim_history(crm, first, first).checkpoint()
    day = first
    while day < end:
        day += dt.timedelta(days=1)
        dim = dims.apply_customer_day(dim, crm, day, first).checkpoint()
    closed = dims.customer_dim_history(crm, end, first)
    assert sorted(map(tuple, dim.collect())) == sorted(map(tuple, closed.collect()))


def test_history_invariants(spark, small):
    dim = dims.customer_dim_history(Landing(spark, small).crm_extracts, dt.date(2024, 6, 30),
                                    D1).checkpoint()
    assert dim.filter("is_current").groupBy("customer_id").count().filter("count > 1").count() == 0
    assert dim.select("customer_sk").distinct().count() == dim.count()
    keys = dim.select("customer_sk", F.row_number().over(
        Window.orderBy("start_date", "customer_id")).alias("rn"))
    assert keys.filter(F.col("customer_sk") != F.col("rn")).count() == 0
    census = dims.scd2_census(dim).first()
    assert census.total_versions == census.current_versions + census.historical_versions
    assert census.current_versions == census.customers


def test_product_dim_keeps_keys_and_overwrites(spark):
    schema = FEED_SCHEMAS["catalogue_snapshots"]
    rows = [("P2", "Pen", "Office", "Desk", 1, None, "r1", _at(D1)),
            ("P1", "Ink", "Office", "Desk", 2, True, "r1", _at(D1)),
            ("P1", "Ink", "Office", "Desk", 3, True, "r1", _at(D1)),   # repeated row
            ("P1", None, "office ", "Desk", 4, False, "r2", _at(D2)),
            ("P0", "Cap", "Home", "Hats", 5, True, "r2", _at(D2))]
    from decimal import Decimal
    rows = [r[:4] + (Decimal(r[4]),) + r[5:] for r in rows]
    dim = dims.product_dim_upsert(spark.createDataFrame(rows, schema), D3)
    got = {r.product_id: r for r in dim.collect()}
    assert (got["P1"].product_sk, got["P2"].product_sk, got["P0"].product_sk) == (1, 2, 3)
    assert got["P1"].product_name is None and got["P1"].category == "office "
    assert got["P1"].last_updated == D2 and got["P2"].last_updated == D1
    assert got["P2"].is_active is True


def test_surrogate_keys_match_row_number(spark):
    from ledgerline.functions.keys import assign_surrogate_keys
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    keyed = assign_surrogate_keys(df, [F.col("k")], "sk", start=10, partitions=7)
    check = keyed.select("sk", (F.row_number().over(Window.orderBy("k")) + 9).alias("want"))
    assert check.filter(F.col("sk") != F.col("want")).count() == 0
