"""Reconciliation reports over the landed feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import reconciliation
from ledgerline.plans.common import builds
from ledgerline.sources.landing import Landing

#: Month ends at which closed months are looked at again.
MONTH_ENDS = [dt.date(2024, month, day) for month, day in enumerate((31, 29, 31, 30, 31, 30), 1)]


def stock_ledger_breaks(spark: SparkSession, landing_root: str) -> DataFrame:
    """Stock counts that don't follow from the count before."""
    return reconciliation.stock_ledger_breaks(Landing(spark, landing_root).stock_snapshots)


def shipped_vs_dispatched(spark: SparkSession, landing_root: str, load_date=None) -> DataFrame:
    """Units of shipped orders against units that the warehouses dispatched."""
    b = builds(spark, landing_root, load_date)
    return reconciliation.shipped_vs_dispatched(b.silver_orders(), b.landing.order_feed, b.landing.stock_snapshots)


def convert_order_currencies(spark: SparkSession, landing_root: str, load_date=None) -> DataFrame:
    """Revenue of every order in US dollars at the rate of its order date."""
    b = builds(spark, landing_root, load_date)
    return reconciliation.convert_order_currencies(b.silver_orders(), b.landing.feed("order_currencies"),
                                                   b.landing.feed("exchange_rates"))


def closed_month_restatements(spark: SparkSession, landing_root: str,
                              load_dates: list[dt.date] | None = None) -> DataFrame:
    """Each month's revenue at later month ends against the figure at its close."""
    return reconciliation.closed_month_restatements(Landing(spark, landing_root).order_feed, load_dates or MONTH_ENDS)
