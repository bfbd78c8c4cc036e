"""Explicit schemas of the landed feeds, so a scan never infers types."""

from __future__ import annotations

from pyspark.sql.types import StructType

FEED_SCHEMAS: dict[str, str] = {
    "order_feed": (
        "event_id bigint, order_id string, customer_id string, product_id string, "
        "warehouse_id string, order_date string, delivery_date string, quantity int, "
        "unit_price decimal(10,2), discount decimal(5,2), order_status string, "
        "order_updated_at timestamp_ntz, run_id string, landed_at timestamp_ntz"),
    "order_api_pages": (
        "page_id bigint, run_id string, endpoint string, page_no int, "
        "fetched_at timestamp_ntz, http_status int, body string"),
    "crm_extracts": (
        "customer_id string, customer_name string, email string, city string, "
        "loyalty_tier string, updated_at timestamp_ntz, run_id string, landed_at timestamp_ntz"),
    "catalogue_snapshots": (
        "product_id string, product_name string, category string, sub_category string, "
        "unit_price_standard decimal(10,2), is_active boolean, run_id string, "
        "landed_at timestamp_ntz"),
    "stock_snapshots": (
        "product_id string, warehouse_id string, snapshot_date date, stock_on_hand int, "
        "reorder_threshold int, units_received int, units_dispatched int, run_id string, "
        "landed_at timestamp_ntz"),
    "stock_drop_lines": (
        "file_name string, line_no int, line string, received_at timestamp_ntz"),
    "warehouse_sites": (
        "warehouse_id string, warehouse_name string, city string, region string, "
        "country string, is_active boolean, opened_on date"),
    "order_currencies": "order_id string, currency string",
    "exchange_rates": (
        "currency string, rate_date date, usd_rate decimal(12,6), published_at timestamp_ntz"),
    "source_control": (
        "control_id int, source_system string, source_type string, source_dataset string, "
        "watermark_column string, last_watermark_value string, load_frequency string, "
        "execution_order int, is_active boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"),
}

# Landed tables that go by another name than the dataset in the control table.
LANDED_AS: dict[str, str] = {
    "orders_api_v2": "order_feed",
    "crm_customer_extract": "crm_extracts",
    "stock_drop_csv": "stock_snapshots",
    "catalogue_full": "catalogue_snapshots",
}


def feed_schema(name: str) -> StructType:
    return StructType.fromDDL(FEED_SCHEMAS[name])


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL string such as ``"a bigint, b decimal(10,2)"``."""
    import re
    return re.findall(r"(?:^|,)\s*(\w+)\s", ddl)
