"""Products bought together: pair counts over orders, with support and confidence.

Pairs are found with a self-join of distinct (order, product) rows on the order. Two measures
keep this safe at scale:

* products held by fewer than ``min_orders`` orders cannot be in a reported pair, so they are
  dropped before the join (the a-priori rule);
* an order with very many distinct products would put all its pairs into one task, so such
  orders are salted: the left side of the join is split across several salt values by product
  and the right side is copied to each salt, spreading that order's pairs over many tasks
  without dropping any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCTS_PER_SALT = 256


def frequently_bought_together(order_lines: DataFrame, min_orders: int = 3,
                               products_per_salt: int = PRODUCTS_PER_SALT) -> DataFrame:
    held = order_lines.select("order_id", "product_id").distinct()
    support = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    frequent = support.where(F.col("support") >= min_orders)
    kept = held.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    staged = kept.join(sizes, "order_id").withColumn(
        "_salts", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(products_per_salt))).cast("int"))
    left = staged.select("order_id", F.col("product_id").alias("product_a"),
                         F.pmod(F.xxhash64("product_id"), F.col("_salts")).cast("int").alias("_salt"))
    right = staged.select("order_id", F.col("product_id").alias("product_b"),
                          F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt"))
    pairs = (left.join(right, ["order_id", "_salt"])
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    return (pairs.join(support.select(F.col("product_id").alias("product_a"),
                                      F.col("support").alias("support_a")), "product_a")
            .select("product_a", "product_b", "orders", "support_a",
                    (F.col("orders") / F.col("support_a")).alias("confidence")))
