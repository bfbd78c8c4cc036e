"""Weighted rendezvous sharding of records by a stable key.

Every (key, shard) pair gets a hash, turned into ``weight / -ln(u)``; the record goes to the
shard with the highest value.  A record's values for the old shards do not depend on how many
shards there are, so a new shard takes only the records for which it scores highest and no
record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of ``key`` among ``len(weights)`` shards.

    Shards receive records in proportion to their weights; a weight of 0 closes a shard.  Null
    is a key like any other.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    best = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), F.lit("shard"), key), 11)
            uniform = (bits.cast("double") + 0.5) / F.lit(float(2**53))
            best.append(F.struct((F.lit(float(weight)) / -F.ln(uniform)).alias("score"),
                                 F.lit(-shard).alias("shard")))
    chosen = F.greatest(*best) if len(best) > 1 else best[0]
    return (-chosen["shard"]).cast("int")


def number_within(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as ``name``.

    A group is dealt into hash buckets that are numbered side by side and then shifted by the
    size of the earlier buckets, so a large group is never sorted by one task.  Rows alike in
    all ``order`` columns are interchangeable.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int"))
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of")).count()
    earlier = (Window.partitionBy("_group").orderBy("_of")
               .rowsBetween(Window.unboundedPreceding, -1))
    shifts = sizes.select("_group", "_of",
                          F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (dealt.withColumn("_number", inside)
            .join(shifts, F.col(group).eqNullSafe(F.col("_group"))
                  & (F.col("_bucket") == F.col("_of")))
            .withColumn(name, F.col("_shift") + F.col("_number") - 1)
            .drop("_bucket", "_number", "_group", "_of", "_shift"))


def shard_documents(documents: DataFrame, weights: Sequence[float], key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Add ``shard`` to every document, from its key and the shard weights alone.

    Rows with equal keys share a shard; a null key is one more key.  An existing column named
    ``shard`` is replaced, all others stay as they are.
    """
    return documents.withColumn("shard", rendezvous_shard(F.col(key), weights))


def shard_report(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Placement of every document over equal shards, before and after adding one shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; null text has none),
    ``text_crc32``, ``law`` (always ``key``), ``shard``, ``slot`` (position in the shard, from 0
    without gaps) and ``grown_shard``.
    """
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    numbered = number_within(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard",
                           F.col("slot").cast("long").alias("slot"), "grown_shard")
