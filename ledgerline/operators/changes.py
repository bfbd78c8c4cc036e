"""Changes between two states of a table, for copies that are kept up to date elsewhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.compare import differs


def changes_between(before: DataFrame, after: DataFrame, key: str,
                    compared: Sequence[str]) -> DataFrame:
    """Rows inserted, updated or deleted from ``before`` to ``after``.

    ``key`` is unique and never NULL in both.  Returns ``change_type``, ``changed`` (the names of
    the columns that differ, for an update) and the row as it is afterwards, or as it was if
    deleted.  NULL equals NULL.  Each side is shuffled once, on the key.
    """
    old = before.select(F.col(key), F.struct(*compared).alias("_old"))
    new = after.select(F.col(key), F.struct(*compared).alias("_new"))
    both = old.join(new, key, "full")
    names = F.array_compact(F.array(*[
        F.when(differs(F.col("_old")[name], F.col("_new")[name]), F.lit(name)) for name in compared]))
    kind = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
             .otherwise("update"))
    row = F.coalesce("_new", "_old")
    return (both.withColumn("change_type", kind)
            .withColumn("changed", F.when(F.col("change_type") == "update", names))
            .where("changed is null or size(changed) > 0")
            .select("change_type", "changed", key, *[row[name].alias(name) for name in compared]))
