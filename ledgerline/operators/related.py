"""Products that the same customers buy."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def related_products(silver_orders: DataFrame, shared_accounts: Collection[str] = (),
                     k: int = 10) -> DataFrame:
    """For each product the ``k`` others that most of its buyers bought too.

    A customer counts once for each product, however often they ordered it.  ``shared_accounts`` are
    left out: many people order through them, so their orders say nothing about one person's taste,
    and their baskets would pair nearly every product with every other.  Ties go to the lower
    product id.  Orders without a customer or product are ignored.

    Each pair of products is counted once, lower id first, and read in both directions afterwards.
    """
    bought = silver_orders.select("customer_id", "product_id").dropna()
    if shared_accounts:
        bought = bought.where(~F.col("customer_id").isin(*shared_accounts))
    bought = bought.distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    pairs = (bought.join(bought.withColumnRenamed("product_id", "related_product_id"), "customer_id")
             .where("product_id < related_product_id")
             .groupBy("product_id", "related_product_id").agg(F.count("*").alias("common_buyers")))
    both = F.array(F.struct("product_id", "related_product_id"),
                   F.struct(F.col("related_product_id").alias("product_id"),
                            F.col("product_id").alias("related_product_id")))
    best = Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "related_product_id")
    return (pairs.select(F.explode(both).alias("pair"), "common_buyers")
            .select("pair.*", "common_buyers")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(buyers, "product_id")
            .select("product_id", "rank", "related_product_id", "common_buyers", "buyers",
                    (F.col("common_buyers") / F.col("buyers")).alias("share")))
