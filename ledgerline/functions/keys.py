"""Surrogate keys equal to ``start + row_number() OVER (ORDER BY ...)``.

A window without a partition would pull every row into one task.  Instead
the rows are range-partitioned on the order, checkpointed so the sampled
range bounds and the order inside each partition are fixed, and each row's
key is its position inside its partition plus the row count of all earlier
partitions.  Only one count per partition reaches the join, broadcast
because its size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_surrogate_keys(df: DataFrame, order: Sequence[Column | str], key: str,
                          start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order over the rows for the keys to be
    repeatable.  ``start`` may be a column (for example a scalar subquery
    over the existing maximum key).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(partitions, *order)
                 .sortWithinPartitions(*order)
                 .checkpoint(eager=True))
    tagged = (ordered.withColumn("__part", F.spark_partition_id())
                     .withColumn("__mono", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"),
                                         F.min("__mono").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", "__first",
                           F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    first = F.lit(start) if isinstance(start, int) else start
    keyed = tagged.join(F.broadcast(offsets), "__part")
    return (keyed.withColumn(key, (first + F.col("__offset") + F.col("__mono")
                                   - F.col("__first")).cast("bigint"))
                 .drop("__part", "__mono", "__first", "__offset"))
