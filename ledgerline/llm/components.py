"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``) to the smallest node it is connected with.

    Returns ``node`` and ``component`` for all nodes but the smallest of each component.  Loops
    are allowed, nulls aren't.  Neighbours are hung on the smallest node around in turns (first
    larger neighbours, then smaller ones) until nothing changes, which takes about as many
    rounds as the longest path has binary digits.  Each round is kept in the checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("a != b").select(F.greatest("a", "b").alias("node"),
                                          F.least("a", "b").alias("to")).distinct().checkpoint())
    state = None
    while True:
        new = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % 2**31)).first()
        if new == state:
            return links.withColumnRenamed("to", "component")
        state = new
        around = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        links = _hang(around, around["to"] > around["node"])
        links = _hang(links, F.lit(True)).distinct().checkpoint()


def _hang(links: DataFrame, chosen) -> DataFrame:
    """Link the ``chosen`` neighbours of every node, and the node, with the smallest one around."""
    least = (links.groupBy(F.col("node").alias("_node"))
             .agg(F.least(F.col("_node"), F.min("to")).alias("_least")))
    hung = links.join(least, F.col("node") == F.col("_node"))
    return (hung.where(chosen).select(F.col("to").alias("node"), F.col("_least").alias("to"))
            .unionByName(least.select(F.col("_node").alias("node"), F.col("_least").alias("to")))
            .where("node != to"))
