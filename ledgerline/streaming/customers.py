"""Streaming form of the customer type 2 history.

CRM extracts arrive as one folder per landing day; a micro-batch holds
whole days: each start takes all files that are present.  A batch applies its
days, in order and in one set-based merge, to the newest dimension snapshot
before its first day, and writes the result as the snapshot of its last day.
A batch that is repeated after a restart so gives the same snapshot again.
A day that arrives after a later one was merged can't be applied in order
any more and is refused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dimensions import (CUSTOMER_DIM_COLUMNS, apply_customer_states,
                                             customer_states, empty_customer_dim)
from ledgerline.sources.schemas import FEED_SCHEMAS
from ledgerline.sources.storage import (latest_snapshot_before, read_snapshot, snapshot_dates,
                                        write_snapshot)


def stream_customer_history(spark: SparkSession, landing_path: str, dim_root: str,
                            checkpoint: str, first_date: dt.date) -> None:
    schema = FEED_SCHEMAS["crm_extracts"] + ", landed_day date"
    stream = spark.readStream.schema(schema).parquet(landing_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        oldest, newest = batch.agg(F.min("landed_day"), F.max("landed_day")).first()
        if newest is None:
            return
        merged = [day for day in snapshot_dates(spark, dim_root) if day >= oldest]
        if merged not in ([], [newest]):
            raise ValueError(f"landing day {oldest} arrived after {merged[-1]} was merged")
        last = latest_snapshot_before(spark, dim_root, oldest)
        base = read_snapshot(spark, dim_root, last) if last else empty_customer_dim(spark)
        result = apply_customer_states(base, customer_states(batch.drop("landed_day"), first_date))
        write_snapshot(result.select(*CUSTOMER_DIM_COLUMNS), dim_root, newest)

    query = (stream.writeStream.option("checkpointLocation", checkpoint)
                   .foreachBatch(merge).trigger(availableNow=True).start())
    query.awaitTermination()
