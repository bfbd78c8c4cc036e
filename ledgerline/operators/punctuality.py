"""Scheduled loads that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missed_loads(control: DataFrame, landed_days: DataFrame) -> DataFrame:
    """Unbroken stretches of periods in which an active source landed nothing.

    ``landed_days`` holds the distinct (``source_system``, ``day``) pairs with landed rows.  Weekly
    sources owe one load for every whole week since the first day, all others one a day.  A source
    that never landed anything misses every period.  Everything here is bounded by sources times
    days.
    """
    first, last = (landed_days.agg(bound("day")).scalar() for bound in (F.min, F.max))
    length = F.when(F.col("load_frequency") == "weekly", 7).otherwise(1)
    sources = (control.where("is_active")
               .select("control_id", "source_system", "load_frequency", first.alias("first"),
                       length.alias("length"), last.alias("last"))
               .withColumn("periods", F.floor((F.date_diff("last", "first") + 1) / F.col("length"))
                           .cast("int")))
    due = (sources.where("periods > 0")
           .withColumn("period", F.explode(F.sequence(F.lit(0), F.col("periods") - 1))))
    arrived = (sources.join(landed_days, "source_system")
               .select("control_id", F.floor(F.date_diff("day", "first") / F.col("length"))
                       .cast("int").alias("period")).distinct())
    order = Window.partitionBy("control_id").orderBy("period")
    missed = (due.join(arrived, ["control_id", "period"], "left_anti")
              .withColumn("stretch", F.col("period") - F.row_number().over(order)))
    return (missed.groupBy("control_id", "source_system", "load_frequency", "first", "length", "stretch")
            .agg(F.min("period").alias("from"), F.max("period").alias("to"),
                 F.count(F.lit(1)).alias("missed_loads"))
            .select("control_id", "source_system", "load_frequency",
                    F.date_add("first", F.col("from") * F.col("length")).alias("first_day"),
                    F.date_add("first", (F.col("to") + 1) * F.col("length") - 1).alias("last_day"),
                    "missed_loads"))
