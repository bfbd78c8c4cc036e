"""Top row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    Written as ``row_number() == 1`` so that Catalyst plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most
    one row per key, which keeps a hot key from landing whole in one task.
    Callers pass a total order so the chosen row never depends on timing.
    """
    rank = "__rank"
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) == 1).drop(rank)
