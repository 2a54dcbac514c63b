"""Order views: the nested order history, the couriers' queue and its JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.search import product_categories_named

TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def order_history(products: DataFrame, categories: DataFrame, product_categories: DataFrame,
                  orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every order with its lines nested in line-id order, each line with the product's name,
    current price, quantity and category names.

    Lines are grouped per order before the join to orders, so the orders table is joined once
    to one row per order; orders without lines get an empty list.
    """
    product_view = (products.select(F.col("id").alias("product_id"), "name", "price")
                    .join(product_categories_named(product_categories, categories), "product_id", "left"))
    lines = (order_lines.select("id", "order_id", "product_id", "quantity")
             .join(product_view, "product_id", "left")
             .select("order_id", F.struct(
                 F.col("id").alias("line_id"),
                 F.struct("name", "price", "quantity",
                          F.coalesce("categories", F.array().cast("array<string>")).alias("categories"))
                 .alias("item")).alias("line")))
    nested = lines.groupBy("order_id").agg(
        F.transform(F.array_sort(F.collect_list("line")), lambda s: s["item"]).alias("products"))
    return (orders.select(F.col("id").alias("order_id"), "email", "price", "status", "created_at")
            .join(nested, "order_id", "left")
            .select("order_id", "email", "price", "status",
                    F.left(F.col("created_at").cast("string"), F.lit(TIMESTAMP_LENGTH)).alias("timestamp"),
                    F.coalesce("products", F.array().cast(
                        "array<struct<name:string,price:double,quantity:int,categories:array<string>>>"))
                    .alias("products")))


def customer_view(history: DataFrame, email: str) -> DataFrame:
    """One customer's orders: rows whose email equals ``email`` ignoring case."""
    return history.where(F.lower("email") == F.lit(email.lower()))


def orders_to_deliver(orders: DataFrame) -> DataFrame:
    """Orders still CREATED, paid or not."""
    return orders.where(F.col("status") == F.lit("CREATED")).select("id", "email")


def json_list_report(df: DataFrame, key: str, order_col: str, fields: list[str],
                     chunk_width: int = 1 << 16) -> DataFrame:
    """One row holding ``{"<key>": [ {fields...}, ... ]}`` with elements in ``order_col`` order.

    The document is necessarily one value, but building it is distributed: rows are serialized
    and sorted in ranges of ``order_col`` in parallel, and only the finished fragments, one per
    range, are concatenated in the final step.
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_width))
    fragments = (df.select(chunk.alias("_chunk"), F.col(order_col).alias("_k"),
                           F.to_json(F.struct(*fields)).alias("_json"))
                 .groupBy("_chunk")
                 .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_k", "_json"))),
                                               lambda s: s["_json"]), ",").alias("_fragment")))
    body = fragments.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_fragment"))),
                                                  lambda s: s["_fragment"]), ",").alias("_body"))
    return body.select(F.concat(F.lit('{"' + key + '":['), F.coalesce("_body", F.lit("")), F.lit("]}"))
                       .alias("report"))


def deliver_queue_json(orders: DataFrame) -> DataFrame:
    """The couriers' queue as one JSON document ``{"orders": [{"id", "email"}, ...]}`` by id."""
    return json_list_report(orders_to_deliver(orders), "orders", "id", ["id", "email"])


# Reference SQL, over the stored tables as views under their own names.

ORDERS_TO_DELIVER_SQL = """
SELECT id, email FROM shop_orders WHERE status = 'CREATED'
"""
