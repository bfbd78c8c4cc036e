"""Published column contracts of the Gold tables and their enforcement.

Parquet does not enforce NOT NULL or text lengths, so a contract is
applied as a DataFrame step: defaults fill NULLs first, then each row's
first failing column (in table order) decides its reject rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    name: str
    nullable: bool = False
    max_length: int | None = None
    default: object = None


def _c(name, nullable=False, max_length=None, default=None) -> ColumnRule:
    return ColumnRule(name, nullable, max_length, default)


# Column rules of the published Gold tables, in table order.
GOLD_CONTRACTS: dict[str, tuple[ColumnRule, ...]] = {
    "date_dim": (
        _c("date_key"), _c("full_date"), _c("year"), _c("quarter"), _c("month"),
        _c("month_name", max_length=20), _c("week"), _c("day_of_week", max_length=15),
        _c("is_weekend")),
    "customer_dim_history": (
        _c("customer_sk"), _c("customer_id", max_length=50),
        _c("customer_name", True, 200), _c("email", True, 200), _c("city", True, 100),
        _c("loyalty_tier", True), _c("start_date"), _c("end_date", True),
        _c("is_current", default=True)),
    "product_dim_upsert": (
        _c("product_sk"), _c("product_id", max_length=50), _c("product_name", True, 300),
        _c("category", True, 100), _c("sub_category", True, 100),
        _c("unit_price_standard", True), _c("is_active", default=True),
        _c("last_updated", True)),
    "warehouse_dim": (
        _c("warehouse_sk"), _c("warehouse_id", max_length=50),
        _c("warehouse_name", True, 200), _c("city", True, 100), _c("region", True, 100),
        _c("country", True, 100), _c("is_active", default=True)),
    "fact_sales": (
        _c("order_id", max_length=50), _c("customer_sk"), _c("product_sk"),
        _c("warehouse_sk"), _c("date_key"), _c("quantity"), _c("unit_price_usd"),
        _c("discount", default=0), _c("gross_revenue"), _c("net_revenue"),
        _c("order_status", max_length=50), _c("load_date")),
    "fact_inventory": (
        _c("product_sk"), _c("warehouse_sk"), _c("date_key"), _c("stock_on_hand"),
        _c("reorder_threshold"), _c("units_received", default=0),
        _c("units_dispatched", default=0), _c("stock_vs_threshold"), _c("load_date")),
    "kpi_monthly_revenue": (
        _c("year"), _c("month"), _c("category", max_length=100), _c("total_net_revenue"),
        _c("total_units_sold"), _c("order_count")),
    "kpi_customer_clv": (
        _c("customer_sk"), _c("lifetime_value"), _c("clv_bucket", max_length=20)),
    "kpi_inventory_turnover": (
        _c("category", max_length=100), _c("total_dispatched"), _c("avg_stock"),
        _c("turnover_ratio")),
}


def apply_defaults(df: DataFrame, rules: tuple[ColumnRule, ...]) -> DataFrame:
    fills = {r.name: F.coalesce(F.col(r.name), F.lit(r.default).cast(df.schema[r.name].dataType))
             for r in rules if r.default is not None}
    return df.withColumns(fills) if fills else df


def first_broken_rule(rules: tuple[ColumnRule, ...]) -> Column:
    """'not_null:<col>' or 'too_long:<col>' for the first failing column, else NULL."""
    expr = None
    for rule in rules:
        checks = []
        if not rule.nullable:
            checks.append((F.col(rule.name).isNull(), f"not_null:{rule.name}"))
        if rule.max_length is not None:
            checks.append((F.char_length(F.col(rule.name)) > rule.max_length,
                           f"too_long:{rule.name}"))
        for cond, label in checks:
            expr = (F.when(cond, F.lit(label)) if expr is None
                    else expr.when(cond, F.lit(label)))
    return expr if expr is not None else F.lit(None).cast("string")


def conform_to_contract(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows that satisfy its contract and rejects with a ``reason``."""
    rules = GOLD_CONTRACTS[table]
    checked = apply_defaults(df, rules).withColumn("reason", first_broken_rule(rules))
    ok = checked.filter(F.col("reason").isNull()).drop("reason")
    rejects = checked.filter(F.col("reason").isNotNull())
    return ok, rejects


def without_dimension_row(fact: DataFrame,
                          dimensions: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split a fact into rows whose keys all have a dimension row, and orphans with a ``reason``.

    ``dimensions`` maps each key to a dimension in which it is unique.
    """
    reason = F.lit(None).cast("string")
    for key, dimension in dimensions.items():
        fact = fact.join(dimension.select(key, F.lit(True).alias(f"_{key}")), key, "left")
        reason = F.coalesce(reason, F.when(F.col(f"_{key}").isNull(), F.lit(f"orphan:{key}")))
    checked = fact.withColumn("reason", reason).drop(*[f"_{key}" for key in dimensions])
    return checked.where("reason is null").drop("reason"), checked.where("reason is not null")


def contract_reject_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per table and first broken rule."""
    out = None
    for name, df in tables.items():
        _, rejects = conform_to_contract(df, name)
        counts = (rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("failing_rows"))
                         .select(F.lit(name).alias("table_name"), F.col("reason").alias("rule"),
                                 "failing_rows"))
        out = counts if out is None else out.unionByName(counts)
    return out
