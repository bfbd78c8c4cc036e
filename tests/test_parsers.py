import datetime as dt
from decimal import Decimal

from ledgerline.sources.api_pages import parse_order_pages
from ledgerline.sources.drop_files import parse_drop_lines

PAGES = "page_id bigint, run_id string, endpoint string, page_no int, fetched_at timestamp_ntz, " \
        "http_status int, body string"
LINES = "file_name string, line_no int, line string, received_at timestamp_ntz"
T = dt.datetime(2024, 7, 1, 2)


def test_api_pages(spark):
    # Made-up API responses for the test, including a cut-short body and a retry.
    good = ('{"page":1,"data":[{"event_id":7,"order_id":"O7","quantity":2,"unit_price":65.99,'
            '"discount":null,"order_updated_at":"2024-06-30T10:11:12.500000Z"},'
            '{"event_id":"8","order_id":12,"quantity":"3","unit_price":5,"discount":0.1}]}')
    pages = spark.createDataFrame([
        (1, "r1", "/v2/orders?page=1", 1, T, 200, good),
        (2, "r1", "/v2/orders?page=2", 2, T, 200, '{"page":2,"data":[{"event_id":9'),
        (3, "r1", "/v2/orders?page=3", 3, T, 503, "Service Unavailable"),
        (4, "r1", "/v2/orders?page=3", 3, T, 200, '{"page":3,"has_more":false}'),
        (5, "r1", "/v2/orders?page=1", 1, T, 200, good),
    ], PAGES)
    rows, rejects = parse_order_pages(pages)
    got = sorted((r.page_id, r.item_no, r.event_id, r.order_id, r.quantity, r.unit_price,
                  r.discount, r.order_updated_at) for r in rows.collect())
    stamp = dt.datetime(2024, 6, 30, 10, 11, 12, 500000)
    assert got == [(1, 1, 7, "O7", 2, Decimal("65.99"), None, stamp),
                   (1, 2, None, None, None, Decimal("5.00"), Decimal("0.10"), None),
                   (5, 1, 7, "O7", 2, Decimal("65.99"), None, stamp),
                   (5, 2, None, None, None, Decimal("5.00"), Decimal("0.10"), None)]
    assert sorted((r.page_id, r.reason) for r in rejects.collect()) == [
        (2, "invalid_json"), (4, "no_data_array")]


def test_drop_lines(spark):
    header = "product_id,warehouse_id,snapshot_date,stock_on_hand,reorder_threshold," \
             "units_received,units_dispatched"
    lines = spark.createDataFrame([
        ("f1", 1, header, T),
        ("f1", 2, "P1,W1,2024-06-30,5,10,0,1", T),
        ("f1", 3, '"P2",W1,2024-06-30,-4,,0,2\r', T),
        ("f1", 4, "", T),
        ("f1", 5, "\r", T),
        ("f1", 6, "P3,W1,2024-06-30,12a,1,0,0", T),
        ("f1", 7, "P4,W1,2024-06-30,1,200,0", T),
        ("f1", 8, "P5,W1,2024-06-30,1,1,200,0,9", T),
        ("f1", 9, "P6,W1,2024-02-30,1,1,0,0", T),
        ("f1", 10, ",W1,2024-06-30,1,1,0,0", T),
        ("f1", 11, "P7,W1,2024-06-30,99999999999,1,0,0", T),
    ], LINES)
    rows, rejects = parse_drop_lines(lines)
    assert sorted((r.line_no, r.product_id, r.stock_on_hand, r.reorder_threshold)
                  for r in rows.collect()) == [(2, "P1", 5, 10), (3, "P2", -4, None)]
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [
        (6, "bad_value"), (7, "wrong_field_count"), (8, "wrong_field_count"),
        (9, "bad_value"), (10, "bad_value"), (11, "bad_value")]


def test_pii_scan_tags_names_and_emails(spark):
    from ledgerline.operators.privacy import pii_column_scan
    # Made-up customer records for the test.
    df = spark.createDataFrame(
        [("CU01", "Ann Berg", "ann@example.org", "2024-06-30", "+44 20 7946 0958"),
         ("CU02", "Bo Lind", "BO@EXAMPLE.ORG", "2024-1-2", "555-123-4567"),
         ("CU03", None, None, None, None)],
        "customer_id string, customer_name string, email string, order_date string, tel string")
    got = {r.column_name: r.pii_class for r in pii_column_scan({"t": df}).collect()}
    assert got == {"customer_id": "customer_identifier", "customer_name": "person_name",
                   "email": "email", "order_date": None, "tel": "phone"}
