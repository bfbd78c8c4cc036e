"""Silver orders: validate, quarantine, keep the latest valid event per order,
standardise and enrich from the catalogue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.compare import greatest_first
from ledgerline.functions.dates import as_date, landed_on_or_before, strict_date
from ledgerline.functions.ranking import latest_per_key

# Columns every usable order event must carry.
MANDATORY_FIELDS = ("order_id", "customer_id", "order_date", "product_id", "quantity",
                    "unit_price")
MISSING_FIELD = "missing_mandatory_field"
INVALID_DATE = "invalid_order_date"
# Source currency to USD; one fixed rate for every row.
DEFAULT_RATE = Decimal("1.27")
# Newest event first: update time (NULL lowest), then event id, then landing time.
EVENT_ORDER = ("order_updated_at", "event_id", "landed_at")

FEED_COLUMNS = ["event_id", "order_id", "customer_id", "product_id", "warehouse_id",
                "order_date", "delivery_date", "quantity", "unit_price", "discount",
                "order_status", "order_updated_at", "run_id", "landed_at"]
SILVER_COLUMNS = ["order_id", "event_id", "customer_id", "product_id", "warehouse_id",
                  "order_date", "delivery_date", "quantity", "unit_price", "unit_price_usd",
                  "discount", "order_status", "order_updated_at", "category", "sub_category",
                  "unit_price_standard", "load_date"]


def rejection_reason(mandatory=MANDATORY_FIELDS, date_column: str = "order_date") -> Column:
    """Why an order event is rejected, or NULL when it is valid.

    A missing field takes precedence over a badly written date.
    """
    missing = None
    for name in mandatory:
        cond = F.col(name).isNull()
        missing = cond if missing is None else (missing | cond)
    return (F.when(missing, F.lit(MISSING_FIELD))
             .when(strict_date(date_column).isNull(), F.lit(INVALID_DATE)))


def classify_orders(orders: DataFrame) -> DataFrame:
    return orders.withColumn("quarantine_reason", rejection_reason())


def repaired_date(column: str = "order_date") -> Column:
    """An ISO date from text in another usual form, or NULL.

    Accepts yyyy-M-d, yyyy/M/d and d/M/yyyy, with spaces around and a time of day behind a ``T``,
    which is dropped.  Days that don't exist give NULL.
    """
    plain = F.regexp_replace(F.trim(column), r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d$", "")
    forms = {r"^\d{4}-\d{1,2}-\d{1,2}$": "yyyy-M-d", r"^\d{4}/\d{1,2}/\d{1,2}$": "yyyy/M/d",
             r"^\d{1,2}/\d{1,2}/\d{4}$": "d/M/yyyy"}
    dates = [strict_date(plain, pattern, fmt) for pattern, fmt in forms.items()]
    return F.date_format(F.coalesce(*dates), "yyyy-MM-dd")


def repair_orders(classified: DataFrame) -> DataFrame:
    """Make events valid that were rejected for the form of their date only, flagged ``repaired``."""
    fixed = F.when(F.col("quarantine_reason") == INVALID_DATE, repaired_date())
    return (classified.withColumn("_fixed", fixed)
            .withColumn("repaired", F.col("_fixed").isNotNull())
            .withColumn("order_date", F.coalesce("_fixed", "order_date"))
            .withColumn("quarantine_reason", F.when(~F.col("repaired"), F.col("quarantine_reason")))
            .drop("_fixed"))


def valid_orders(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("quarantine_reason").isNull()).drop("quarantine_reason")


def quarantine_rows(classified: DataFrame, load_date: dt.date,
                    run_time: dt.datetime) -> DataFrame:
    """Rejected rows with every input column, the reason, the load date and the run time."""
    return (classified.filter(F.col("quarantine_reason").isNotNull())
                      .select(*FEED_COLUMNS, "quarantine_reason",
                              F.lit(load_date).alias("load_date"),
                              F.lit(run_time).cast("timestamp_ntz").alias("quarantine_ts")))


def latest_order(valid: DataFrame) -> DataFrame:
    """The newest valid event of each order; invalid events never compete."""
    return latest_per_key(valid, ["order_id"], greatest_first(*EVENT_ORDER))


def standardise_orders(orders: DataFrame, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Typed dates, USD price (exact decimal), default discount and status."""
    rate_lit = F.lit(Decimal(str(rate)))
    return (orders
            .withColumn("order_date", strict_date("order_date"))
            .withColumn("delivery_date", strict_date("delivery_date"))
            .withColumn("unit_price_usd", (F.col("unit_price") * rate_lit).cast("decimal(14,4)"))
            .withColumn("discount", F.coalesce(F.col("discount"),
                                               F.lit(Decimal("0")).cast("decimal(5,2)")))
            .withColumn("order_status", F.coalesce(F.col("order_status"), F.lit("UNKNOWN"))))


def enrich_with_catalogue(orders: DataFrame, catalogue: DataFrame,
                          flag: str | None = None) -> DataFrame:
    """Left join the catalogue attributes by exact product id.

    The catalogue is one row per product, so the join keeps the row count.
    Catalyst picks a broadcast when the catalogue's measured size allows it
    and a shuffle join otherwise.  ``flag`` names an optional marker column
    that is NULL for orders without a catalogue row.
    """
    cols = [F.col("product_id"), F.col("category"), F.col("sub_category"),
            F.col("unit_price_standard")]
    if flag:
        cols.append(F.lit(True).alias(flag))
    return orders.join(catalogue.select(*cols), "product_id", "left")


def build_silver_orders(order_feed: DataFrame, catalogue_snapshot: DataFrame,
                        load_date: dt.date | str, rate: Decimal = DEFAULT_RATE,
                        matched_flag: str | None = None) -> DataFrame:
    """Silver orders at ``load_date`` from every event landed by then."""
    day = as_date(load_date)
    classified = classify_orders(landed_on_or_before(order_feed, day))
    return silver_from_classified(classified, catalogue_snapshot, day, rate, matched_flag)


def silver_from_classified(classified: DataFrame, catalogue_snapshot: DataFrame,
                           day: dt.date, rate: Decimal = DEFAULT_RATE,
                           matched_flag: str | None = None,
                           more: Sequence[str] = ()) -> DataFrame:
    """Silver orders from events already tagged by :func:`classify_orders`.

    ``more`` names further event columns to carry along.
    """
    return silver_from_latest(latest_order(valid_orders(classified)), catalogue_snapshot, day, rate,
                              matched_flag, more)


def silver_from_latest(latest: DataFrame, catalogue_snapshot: DataFrame, day: dt.date,
                       rate: Decimal = DEFAULT_RATE, matched_flag: str | None = None,
                       more: Sequence[str] = ()) -> DataFrame:
    """Silver orders from the newest valid event of every order."""
    silver = enrich_with_catalogue(standardise_orders(latest, rate), catalogue_snapshot,
                                   matched_flag)
    silver = silver.withColumn("load_date", F.lit(day))
    extra = [matched_flag] if matched_flag else []
    return silver.select(*SILVER_COLUMNS, *extra, *more)


def build_quarantine(order_feed: DataFrame, load_date: dt.date | str,
                     run_time: dt.datetime) -> DataFrame:
    day = as_date(load_date)
    return quarantine_rows(classify_orders(landed_on_or_before(order_feed, day)), day, run_time)
