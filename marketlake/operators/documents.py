"""The JSON documents that the shop serves: search answers and each buyer's order status.

A search answer may list the whole catalog. It is therefore kept as one row per list element, and
written as ordered part files that make one document together; no row or task holds all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.history import order_history
from marketlake.operators.search import category_search, product_search

SEARCH_SECTIONS = "categories", "products"
# Orders of one buyer whose texts are joined in one step.
CHUNK_WIDTH = 1 << 16


def _json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def search_document(products: DataFrame, categories: DataFrame, product_categories: DataFrame,
                    name_term: str = "", category_term: str = "") -> DataFrame:
    """(section, id, element): what a search finds, as the elements of the document's two lists."""
    tables = products, categories, product_categories
    # A single name as JSON is a list of one without its brackets.
    name = F.regexp_replace(F.to_json(F.array("name")), r"\A\[|\]\z", "")
    found = category_search(*tables, name_term, category_term).select(
        F.lit("categories").alias("section"), "id", name.alias("element"))
    return found.unionByName(product_search(*tables, name_term, category_term).select(
        F.lit("products").alias("section"), "id", _json(F.struct("categories", "id", "name", "price")).alias("element")))


def write_document(elements: DataFrame, sections: tuple[str, ...], target: str) -> None:
    """Write ``{"<section>": [elements by id], ...}`` as text files that form it in the order of their names."""
    spark = elements.sparkSession
    place = F.array_position(F.array(*map(F.lit, sections)), F.col("section")).cast("int")
    # Rows in document order: each section's opening (step 0), then its elements, then the end.
    opening = [(k, 0, None, f'{"{" if k == 1 else "],"}"{name}":[') for k, name in enumerate(sections, 1)]
    frame = spark.createDataFrame([*opening, (len(sections) + 1, 0, None, "]}")], "place int, step int, id bigint, text string")
    first = elements.groupBy("section").agg(F.min("id").alias("_first"))
    listed = elements.join(F.broadcast(first), "section").select(
        place.alias("place"), F.lit(1).alias("step"), "id",
        F.concat(F.when(F.col("id") == F.col("_first"), F.lit("")).otherwise(F.lit(",")), "element").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["place", "step", "id"]
    frame.unionByName(listed).repartitionByRange(parts, *order).sortWithinPartitions(*order).select("text").write.text(target)


def order_status_documents(products: DataFrame, categories: DataFrame, product_categories: DataFrame,
                           orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """(email, report): each buyer's orders by id as one JSON document; emails differing in case are one buyer.

    A buyer's orders are put together in ranges of ids first, so that one with very many isn't one task's work.
    """
    history = order_history(products, categories, product_categories, orders, order_lines)
    item = F.transform("products", lambda p: F.struct(p["categories"], p["name"], p["price"], p["quantity"]))
    texts = history.select(F.lower("email").alias("email"), F.floor(F.col("order_id") / F.lit(CHUNK_WIDTH)).alias("_chunk"),
                           F.struct("order_id", _json(F.struct(item.alias("products"), "price", "status", "timestamp"))
                                    .alias("text")).alias("_order"))

    def joined(texts_in_order: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(texts_in_order)), lambda x: x["text"]), ",")

    chunks = texts.groupBy("email", "_chunk").agg(joined("_order").alias("text"))
    whole = chunks.select("email", F.struct("_chunk", "text").alias("_part")).groupBy("email").agg(joined("_part").alias("text"))
    return whole.select("email", F.concat(F.lit('{"orders":['), "text", F.lit("]}")).alias("report"))
