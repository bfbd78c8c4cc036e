"""Mixing sources to target weights by capped water-filling.

Every source should hold its share, by weight, of the words in the mix, but no document may be
repeated more than ``max_epochs`` times.  Water is poured over the sources in proportion to
their weights; one that reaches its cap stops there and the rest flows on to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.extra_columns import keeps_columns
from ledgerline.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096
ADDED = ("size", "source_size", "target", "copies", "part")


def source_targets(sizes: DataFrame, weight: Column, max_epochs: float = 3.0) -> DataFrame:
    """Words each source should give, from rows of ``source`` and ``source_size``.

    The targets add up to the total size.  With the sources ordered by the level at which they
    are full (cap over weight), the first whose level is above what is left for it and its
    followers sets the common level of all that are not full.  The table has one row for each
    source, so the windows over all of it stay small.
    """
    all_rows = Window.partitionBy()
    poured = (sizes.withColumn("_weight", weight.cast("double"))
              .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("_full_at", F.col("_cap") / F.col("_weight")))
    filled = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
    poured = poured.withColumn("_level", left / F.sum("_weight").over(after))
    poured = poured.withColumn("_rank", F.row_number().over(filled))
    first = F.min(F.when(F.col("_full_at") >= F.col("_level"), F.struct("_rank", "_level")))
    return (poured.withColumn("_common", first.over(all_rows)["_level"])
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_common"), F.col("_full_at"))
                                          * F.col("_weight")))
            .select("source", "source_size", "target"))


def cycling_weights(levels: int = 3) -> Column:
    """Weights 1, 2, ... ``levels`` in turn over the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return (rank - 1) % levels + 1


def mix_documents(documents: DataFrame, weight: Column | None = None, max_epochs: float = 3.0,
                  seed: int = 17) -> DataFrame:
    """Add how often each document enters the mix.

    Adds ``size`` (words; null text has none), ``source_size``, ``target``, ``copies`` (whole
    repetitions) and ``part`` (words of one more, partial repetition).  With a target of 2.4
    epochs every document of the source is taken twice, and those first in a seeded order once
    more until 0.4 of the source's words are reached; only the document at that point is taken
    in part.  ``size``, ``source_size``, ``target``, ``copies`` and ``part`` replace columns of
    those names.  Equal rows may swap places, so reruns give the same rows.  Null is a source.

    The seeded order is cut into slices by hash range.  Whole slices are decided from their sums,
    and only the slice in which a source's fraction ends is sorted.
    """
    rows = _measured(documents.drop(*ADDED), seed)
    return _decide(rows, weight, max_epochs)


def _measured(documents: DataFrame, seed: int) -> DataFrame:
    """Add the size in words, the seeded order and the slice of that order."""
    size = F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit(WORD)))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    return (documents.withColumn("size", size.cast("long")).withColumn("_order", order)
            .withColumn("_slice", F.shiftrightunsigned("_order", 52).cast("int")))


def _decide(rows: DataFrame, weight: Column | None, max_epochs: float) -> DataFrame:
    slices = rows.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    sizes = slices.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, cycling_weights() if weight is None else weight, max_epochs)
    # Rounded before it is divided, so that what is left over is always less than the source.
    goal, size = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    targets = (targets.withColumn("_extra", goal % size)
               .withColumn("_whole", ((goal - F.col("_extra")) / size).cast("long"))
               .withColumnRenamed("source", "_source"))
    up_to = (Window.partitionBy("source").orderBy("_slice")
             .rowsBetween(Window.unboundedPreceding, -1))
    cuts = (slices.withColumn("_before", F.coalesce(F.sum("_words").over(up_to), F.lit(0)))
            .join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("_before") <= F.col("_extra"))
                   & (F.col("_extra") < F.col("_before") + F.col("_words")))
            .select("_source", F.col("_slice").alias("_cut"), "_before"))
    plan = (targets.join(cuts.withColumnRenamed("_source", "_cut_source"),
                         F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
            .drop("_cut_source"))
    # Rows meet their plan by source and slice, so that a large source is spread over many tasks.
    plan = (slices.select("source", F.col("_slice").alias("_of"))
            .join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("source"))
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_of")))
    at_cut = F.col("_slice") == F.coalesce("_cut", F.lit(SLICES))
    running = F.sum("size").over(Window.partitionBy("source", "_slice")
                                 .orderBy("_order", "doc_id", "size")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    decided = joined.where(~at_cut).withColumn(
        "part", F.when(F.col("_slice") < F.coalesce("_cut", F.lit(0)), F.col("size")).otherwise(0))
    sorted_slice = joined.where(at_cut).withColumn(
        "part", F.least("size", F.greatest(
            F.lit(0), F.col("_extra") - F.col("_before") - F.coalesce(running, F.lit(0)))))
    whole = (F.col("part") == F.col("size")) & (F.col("size") > 0)
    return (decided.unionByName(sorted_slice)
            .withColumn("copies", F.col("_whole") + F.when(whole, 1).otherwise(0))
            .withColumn("part", F.when(whole, 0).otherwise(F.col("part")).cast("long"))
            .drop("_order", "_slice", "_of", "_source", "_whole", "_extra", "_cut", "_before"))


def mix_report(documents: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Words that the mix takes of every document, repeats counted, as ``taken``."""
    checkpoint_root(documents.sparkSession)
    rows = _measured(documents.select("doc_id", "text", "source"), seed).drop("text").checkpoint()
    mixed = _decide(rows, None, max_epochs)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


@keeps_columns
def materialise_mix(documents: DataFrame) -> DataFrame:
    """The mixed corpus: each document as many times as its whole repetitions.

    A partial repetition counts as a whole one from half of the document's words on, so texts
    are never cut.  Documents without words have no weight in a mix and stay once.
    """
    mixed = mix_documents(documents)
    copies = F.when(F.col("size") == 0, 1).otherwise(
        F.col("copies") + F.when(2 * F.col("part") >= F.col("size"), 1).otherwise(0))
    repeated = mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
    return repeated.select(*documents.columns)
