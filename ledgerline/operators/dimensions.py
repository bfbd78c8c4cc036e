"""Dimensions: customer (type 2 history), product (type 1), warehouse and calendar.

Customer history is computed set-based rather than one load date at a
time.  The CRM rows are reduced to one *state* per customer and landing
day (the newest record landed that day).  A customer's open version after
a day always carries that day's state's city and loyalty tier, so a new
version starts exactly where a state's (city, tier) differs from the
previous state's.  ``apply_customer_states`` merges any run of days onto
an existing dimension in one pass: the whole history, one nightly load,
a rerun and a streaming micro-batch are all the same call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.schemas import ddl_columns

from ledgerline.functions.compare import differs, greatest_first
from ledgerline.functions.dates import (as_date, date_key, landed_on_or_before, next_midnight,
                                        timestamp_literal)
from ledgerline.functions.keys import assign_surrogate_keys
from ledgerline.functions.ranking import latest_per_key
from ledgerline.operators.snapshots import (CATALOGUE_TIE_ORDER, CUSTOMER_COLUMNS,
                                            CUSTOMER_ORDER, latest_customer_snapshot,
                                            valid_crm_rows)

FIRST_LOAD_DATE = dt.date(2024, 1, 1)
CUSTOMER_DIM_SCHEMA = (
    "customer_sk bigint, customer_id string, customer_name string, email string, city string, "
    "loyalty_tier string, start_date date, end_date date, is_current boolean")
CUSTOMER_DIM_COLUMNS = ddl_columns(CUSTOMER_DIM_SCHEMA)
# Attributes whose change opens a new customer version.
TRACKED = ("city", "loyalty_tier")

PRODUCT_DIM_SCHEMA = (
    "product_sk bigint, product_id string, product_name string, category string, "
    "sub_category string, unit_price_standard decimal(10,2), is_active boolean, "
    "last_updated date")
PRODUCT_DIM_COLUMNS = ddl_columns(PRODUCT_DIM_SCHEMA)
PRODUCT_ATTRIBUTES = ["product_name", "category", "sub_category", "unit_price_standard",
                      "is_active"]

WAREHOUSE_DIM_SCHEMA = (
    "warehouse_sk bigint, warehouse_id string, warehouse_name string, city string, "
    "region string, country string, is_active boolean")
WAREHOUSE_DIM_COLUMNS = ddl_columns(WAREHOUSE_DIM_SCHEMA)


def empty_customer_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CUSTOMER_DIM_SCHEMA)


def customer_states(crm: DataFrame, first_date: dt.date = FIRST_LOAD_DATE) -> DataFrame:
    """One state per (customer, load day): the newest record landed that day.

    Rows landed before the first load date count as landed on it.
    """
    rows = valid_crm_rows(crm).withColumn(
        "state_date", F.greatest(F.to_date("landed_at"), F.lit(first_date)))
    best = latest_per_key(rows, ["customer_id", "state_date"], greatest_first(*CUSTOMER_ORDER))
    return best.select(*CUSTOMER_COLUMNS, "state_date")


def apply_customer_states(dim: DataFrame, states: DataFrame) -> DataFrame:
    """Merge states dated after every version in ``dim`` into the type 2 dimension.

    Open versions and new states of each customer are ranked by date; a
    row opens a version when it is the customer's first or its tracked
    attributes differ (NULL-safely) from the row before.  Each version ends
    where the customer's next one starts.  New versions get keys after the
    current maximum, in (start_date, customer_id) order.  The window runs
    per customer over at most one row per load day, so a busy customer is
    bounded by the number of days, not by its record count.
    """
    prior = dim.filter(F.col("is_current")).select(
        "customer_sk", *CUSTOMER_COLUMNS, F.col("start_date").alias("state_date"),
        F.lit(True).alias("_prior"))
    incoming = states.select(F.lit(None).cast("bigint").alias("customer_sk"), *CUSTOMER_COLUMNS,
                             "state_date", F.lit(False).alias("_prior"))
    by_customer = Window.partitionBy("customer_id").orderBy("state_date")
    opens = F.lag("state_date").over(by_customer).isNull()
    for name in TRACKED:
        opens = opens | differs(F.col(name), F.lag(name).over(by_customer))
    ranked = prior.unionByName(incoming).withColumn("_opens", F.col("_prior") | opens)
    versions = (ranked.filter("_opens")
                      .withColumn("end_date", F.lead("state_date").over(by_customer))
                      .withColumn("is_current", F.col("end_date").isNull())
                      .withColumnRenamed("state_date", "start_date"))
    next_key = F.coalesce(dim.agg(F.max("customer_sk")).scalar(), F.lit(0)) + 1
    fresh = assign_surrogate_keys(
        versions.filter(~F.col("_prior")).drop("customer_sk"),
        [F.col("start_date"), F.col("customer_id")], "customer_sk", start=next_key)
    if dim.isEmpty():  # nothing to keep, so the versions aren't computed again for it
        return fresh.select(*CUSTOMER_DIM_COLUMNS)
    kept = versions.filter("_prior").select(*CUSTOMER_DIM_COLUMNS)
    history = dim.filter(~F.col("is_current")).select(*CUSTOMER_DIM_COLUMNS)
    return history.unionByName(kept).unionByName(fresh.select(*CUSTOMER_DIM_COLUMNS))


def customer_dim_history(crm: DataFrame, end_date: dt.date | str,
                         first_date: dt.date = FIRST_LOAD_DATE) -> DataFrame:
    """The customer dimension after applying every load date from ``first_date`` to ``end_date``."""
    end = as_date(end_date)
    if end < first_date:
        return empty_customer_dim(crm.sparkSession)
    states = customer_states(landed_on_or_before(crm, end), first_date)
    return apply_customer_states(empty_customer_dim(crm.sparkSession), states)


def customer_dim_initial_load(crm: DataFrame,
                              first_date: dt.date = FIRST_LOAD_DATE) -> DataFrame:
    """First load: one open version per customer of the CRM state at ``first_date``."""
    return customer_dim_history(crm, first_date, first_date)


def apply_customer_day(dim: DataFrame, crm: DataFrame, load_date: dt.date | str,
                       first_date: dt.date = FIRST_LOAD_DATE) -> DataFrame:
    """Apply one load date to the dimension built through the day before.

    Only customers with records landed that day can change, and their
    state is the newest of those records.
    """
    day = as_date(load_date)
    if day <= first_date:
        return customer_dim_history(crm, day, first_date)
    start = dt.datetime(day.year, day.month, day.day)
    todays = crm.filter((F.col("landed_at") >= timestamp_literal(start))
                        & (F.col("landed_at") < next_midnight(day)))
    return apply_customer_states(dim, customer_states(todays, first_date))


def customer_change_detection(crm: DataFrame, load_date: dt.date | str,
                              first_date: dt.date = FIRST_LOAD_DATE) -> DataFrame:
    """Customers whose tracked attributes differ between their open version and the CRM state."""
    day = as_date(load_date)
    dim = customer_dim_history(crm, day - dt.timedelta(days=1), first_date)
    current = dim.filter("is_current").select(
        "customer_id", F.col("city").alias("old_city"),
        F.col("loyalty_tier").alias("old_loyalty_tier"))
    state = latest_customer_snapshot(crm, day).select(
        "customer_id", F.col("city").alias("new_city"),
        F.col("loyalty_tier").alias("new_loyalty_tier"))
    joined = current.join(state, "customer_id")
    city_changed = differs(F.col("old_city"), F.col("new_city"))
    tier_changed = differs(F.col("old_loyalty_tier"), F.col("new_loyalty_tier"))
    changed = F.filter(F.array(F.when(city_changed, F.lit("city")),
                               F.when(tier_changed, F.lit("loyalty_tier"))),
                       lambda x: x.isNotNull())
    return (joined.filter(city_changed | tier_changed)
                  .select("customer_id", "old_city", "new_city", "old_loyalty_tier",
                          "new_loyalty_tier", changed.alias("changed")))


def new_customers(crm: DataFrame, load_date: dt.date | str,
                  first_date: dt.date = FIRST_LOAD_DATE) -> DataFrame:
    """Customers of the CRM state at ``load_date`` with no version built through the day before."""
    day = as_date(load_date)
    dim = customer_dim_history(crm, day - dt.timedelta(days=1), first_date)
    state = latest_customer_snapshot(crm, day)
    return (state.join(dim.select("customer_id"), "customer_id", "left_anti")
                 .select(*CUSTOMER_COLUMNS, "updated_at"))


def scd2_census(dim: DataFrame) -> DataFrame:
    """Total, current and historical version counts, and distinct customers."""
    return dim.agg(F.count(F.lit(1)).alias("total_versions"),
                   F.count_if(F.col("is_current")).alias("current_versions"),
                   F.count_if(~F.col("is_current")).alias("historical_versions"),
                   F.count_distinct("customer_id").alias("customers"))


def customer_loyalty_transitions(dim: DataFrame) -> DataFrame:
    """Monthly counts of tier moves between a version and its predecessor."""
    by_customer = Window.partitionBy("customer_id").orderBy("start_date")
    prev_end = F.lag("end_date").over(by_customer)
    prev_tier = F.lag("loyalty_tier").over(by_customer)
    moves = (dim.select("customer_id", "start_date", "loyalty_tier",
                        prev_end.alias("prev_end"), prev_tier.alias("from_tier"))
                .filter((F.col("prev_end") == F.col("start_date"))
                        & differs(F.col("from_tier"), F.col("loyalty_tier"))))
    return (moves.groupBy(F.trunc("start_date", "month").alias("month"), "from_tier",
                          F.col("loyalty_tier").alias("to_tier"))
                 .agg(F.count(F.lit(1)).alias("transitions")))


def catalogue_loads(catalogue: DataFrame, until: dt.date | str | None = None) -> DataFrame:
    """The Silver catalogue snapshot of every landing day, one row per (load_date, product).

    A day's snapshot is its newest run; the run list is one row per run,
    so broadcasting it is bounded by the number of runs, not by rows.
    """
    rows = catalogue if until is None else landed_on_or_before(catalogue, until)
    rows = rows.withColumn("load_date", F.to_date("landed_at"))
    runs = rows.groupBy("run_id", "load_date").agg(F.max("landed_at").alias("run_landed_at"))
    newest_runs = latest_per_key(runs, ["load_date"],
                                 [F.col("run_landed_at").desc(), F.col("run_id").desc()])
    loads = rows.join(F.broadcast(newest_runs.select("run_id")), "run_id", "left_semi")
    best = latest_per_key(loads, ["load_date", "product_id"],
                          greatest_first(*CATALOGUE_TIE_ORDER))
    return best.select("load_date", "product_id", *PRODUCT_ATTRIBUTES)


def apply_catalogue_loads(dim: DataFrame, loads: DataFrame) -> DataFrame:
    """Type 1 upsert of catalogue loads newer than ``dim``.

    Each product takes the attributes of its newest load (NULLs included)
    and ``last_updated`` = that load's date; NULL ``is_active`` means active.
    Products absent from the loads keep their row; new products get keys
    after the current maximum in (first load date, product_id) order.
    """
    newest = latest_per_key(loads, ["product_id"], [F.col("load_date").desc()])
    first_seen = loads.groupBy("product_id").agg(F.min("load_date").alias("first_load"))
    incoming = (newest.join(first_seen, "product_id")
                      .withColumn("is_active", F.coalesce(F.col("is_active"), F.lit(True)))
                      .withColumnRenamed("load_date", "last_updated"))
    updated = (dim.alias("d").join(incoming.alias("i"), "product_id", "left")
                  .select(F.col("d.product_sk"), F.col("product_id"),
                          *[F.when(F.col("i.last_updated").isNotNull(), F.col(f"i.{c}"))
                             .otherwise(F.col(f"d.{c}")).alias(c)
                            for c in PRODUCT_ATTRIBUTES + ["last_updated"]]))
    next_key = F.coalesce(dim.agg(F.max("product_sk")).scalar(), F.lit(0)) + 1
    fresh = assign_surrogate_keys(
        incoming.join(dim.select("product_id"), "product_id", "left_anti"),
        [F.col("first_load"), F.col("product_id")], "product_sk", start=next_key)
    return updated.select(*PRODUCT_DIM_COLUMNS).unionByName(fresh.select(*PRODUCT_DIM_COLUMNS))


def product_dim_upsert(catalogue: DataFrame, load_date: dt.date | str) -> DataFrame:
    """Product dimension after every catalogue load up to ``load_date``."""
    spark = catalogue.sparkSession
    return apply_catalogue_loads(spark.createDataFrame([], PRODUCT_DIM_SCHEMA),
                                 catalogue_loads(catalogue, load_date))


def warehouse_dim(sites: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One keyed row per warehouse; existing keys are kept, new ids get the next keys."""
    spark = sites.sparkSession
    if existing is None:
        existing = spark.createDataFrame([], WAREHOUSE_DIM_SCHEMA)
    rows = (sites.dropDuplicates(["warehouse_id"])
                 .filter(F.col("warehouse_id").isNotNull())
                 .select("warehouse_id", "warehouse_name", "city", "region", "country",
                         F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active")))
    kept = (rows.join(existing.select("warehouse_id", "warehouse_sk"), "warehouse_id")
                .select(*WAREHOUSE_DIM_COLUMNS))
    next_key = F.coalesce(existing.agg(F.max("warehouse_sk")).scalar(), F.lit(0)) + 1
    fresh = assign_surrogate_keys(rows.join(existing, "warehouse_id", "left_anti"),
                                  [F.col("warehouse_id")], "warehouse_sk", start=next_key)
    return kept.unionByName(fresh.select(*WAREHOUSE_DIM_COLUMNS))


def build_dim_date(spark: SparkSession, start: dt.date = dt.date(2020, 1, 1),
                   end: dt.date = dt.date(2030, 12, 31)) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    ``week`` is the ISO week while ``year`` is the calendar year.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_key"), "full_date",
        F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week"),
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"))


def catalogue_price_changes(catalogue: DataFrame) -> DataFrame:
    """Standard-price changes of products present in two consecutive catalogue loads."""
    loads = catalogue_loads(catalogue)
    order = loads.select("load_date").distinct().withColumn(
        "load_no", F.row_number().over(Window.orderBy("load_date")))
    numbered = loads.join(F.broadcast(order), "load_date")
    by_product = Window.partitionBy("product_id").orderBy("load_no")
    with_prev = numbered.select(
        "product_id", "load_date", "load_no", "unit_price_standard",
        F.lag("load_no").over(by_product).alias("prev_no"),
        F.lag("unit_price_standard").over(by_product).alias("old_price"))
    changes = with_prev.filter((F.col("prev_no") == F.col("load_no") - 1)
                               & differs(F.col("old_price"), F.col("unit_price_standard")))
    old = F.col("old_price").cast("double")
    new = F.col("new_price").cast("double")
    return (changes.select("product_id", "load_date", "old_price",
                           F.col("unit_price_standard").alias("new_price"))
                   .withColumn("change_pct",
                               F.when(F.col("old_price") != 0, (new - old) / old * 100.0)))
