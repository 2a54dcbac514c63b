"""Integrity audit of the stored shop tables: every row that breaks a reference or value rule.

Each rule is an anti join or a filter producing (table, row_key, rule); the results are one
union, written as a quarantine table by :func:`marketlake.sources.sinks.write_snapshot`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_STATUSES = ("CREATED", "PENDING", "COMPLETE")


def _rows(df: DataFrame, table: str, key: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.col(key).cast("string").alias("row_key"),
                     F.lit(rule).alias("rule"))


def shop_integrity_check(products: DataFrame, categories: DataFrame, product_categories: DataFrame,
                         orders: DataFrame, order_lines: DataFrame, escrows: DataFrame) -> DataFrame:
    pid = products.select(F.col("id").alias("product_id"))
    cid = categories.select(F.col("id").alias("category_id"))
    oid = orders.select(F.col("id").alias("order_id"))
    order_contracts = orders.select(F.lower("contract").alias("_c"))
    escrow_contracts = escrows.select(F.lower("contract").alias("_c"))
    checks = [
        _rows(product_categories.join(pid, "product_id", "left_anti"), "product_categories", "id",
              "link_without_product"),
        _rows(product_categories.join(cid, "category_id", "left_anti"), "product_categories", "id",
              "link_without_category"),
        _rows(order_lines.join(oid, "order_id", "left_anti"), "order_lines", "id", "line_without_order"),
        _rows(order_lines.join(pid, "product_id", "left_anti"), "order_lines", "id", "line_without_product"),
        _rows(order_lines.where(~F.coalesce(F.col("quantity") > 0, F.lit(False))), "order_lines", "id",
              "bad_quantity"),
        _rows(products.where(~F.coalesce(F.col("price") > 0, F.lit(False))), "products", "id", "bad_price"),
        _rows(orders.where(~F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False))),
              "shop_orders", "id", "bad_status"),
        _rows(orders.withColumn("_c", F.lower("contract")).join(escrow_contracts, "_c", "left_anti"),
              "shop_orders", "id", "order_without_escrow"),
        _rows(escrows.withColumn("_c", F.lower("contract")).join(order_contracts, "_c", "left_anti"),
              "escrows", "contract", "escrow_without_order"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
