"""Audit and discovery jobs: integrity, late events, product pairs and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import basket, events, graphs, integrity
from marketlake.sources.tables import read_log, read_table


def shop_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return integrity.shop_integrity_check(*[read_table(spark, root, n) for n in (
        "products", "categories", "product_categories", "shop_orders", "order_lines", "escrows")])


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    return events.late_event_report(read_log(spark, root, "lifecycle_events"))


def frequently_bought_together(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    return basket.frequently_bought_together(read_table(spark, root, "order_lines"), min_orders)


def category_clusters(spark: SparkSession, root: str) -> DataFrame:
    return graphs.category_clusters(read_table(spark, root, "categories"),
                                    read_table(spark, root, "product_categories"))


def shared_wallet_groups(spark: SparkSession, root: str) -> DataFrame:
    return graphs.shared_wallet_groups(read_table(spark, root, "shop_orders"),
                                       read_table(spark, root, "escrows"))
