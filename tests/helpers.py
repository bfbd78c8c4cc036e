"""Comparison helpers shared by the tests."""

import duckdb

FEEDS = ["order_feed", "order_api_pages", "crm_extracts", "catalogue_snapshots",
         "stock_snapshots", "stock_drop_lines", "warehouse_sites", "source_control", "order_currencies", "exchange_rates"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')")
    return con.execute(sql).fetchall()


def normalise(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
