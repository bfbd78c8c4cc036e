"""Folder layout of one warehouse."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Warehouse:
    """Locations of every table under one root folder."""

    root: str

    def bronze(self, source_system: str) -> str:
        return f"{self.root}/bronze/{source_system}"

    @property
    def silver_orders(self) -> str:
        return f"{self.root}/silver/orders"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver/orders_quarantine"

    @property
    def repaired_orders(self) -> str:
        return f"{self.root}/silver/orders_repaired"

    @property
    def silver_catalogue(self) -> str:
        return f"{self.root}/silver/catalogue"

    @property
    def silver_inventory(self) -> str:
        return f"{self.root}/silver/inventory"

    @property
    def customer_dim(self) -> str:
        return f"{self.root}/silver/customer_dim"

    @property
    def product_dim(self) -> str:
        return f"{self.root}/silver/product_dim"

    @property
    def control(self) -> str:
        return f"{self.root}/control/source_control"

    @property
    def control_runs(self) -> str:
        return f"{self.root}/control/marks_per_run"

    @property
    def control_by_day(self) -> str:
        return f"{self.root}/control/marks_by_day"

    @property
    def order_winners(self) -> str:
        return f"{self.root}/silver/order_versions"

    def landing(self, source_system: str, day: dt.date) -> str:
        return f"{self.root}/landing/{source_system}/{day:%Y/%m/%d}"

    def landing_rejects(self, source_system: str, day: dt.date) -> str:
        return f"{self.root}/landing_rejects/{source_system}/{day:%Y/%m/%d}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def published(self, table: str) -> str:
        return f"{self.root}/published/{table}"

    @property
    def run_log(self) -> str:
        return f"{self.root}/logs/run_log"

    @property
    def customer_log(self) -> str:
        return f"{self.root}/logs/latest_customers"

    @property
    def customer_dim_log(self) -> str:
        return f"{self.root}/logs/customer_dim"

    @property
    def latest_customers(self) -> str:
        return f"{self.root}/silver/latest_customers"

    @property
    def repair_log(self) -> str:
        return f"{self.root}/logs/repairs"
