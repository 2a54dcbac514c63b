"""Catalog search: products and categories whose names match search terms.

A term matches a name, ignoring case and accents, like the SQL pattern ``%term%`` with ``%`` and
``_`` as wildcards inside the term and ``\\`` escaping the next character. Names and terms are
folded to the same key (see :mod:`marketlake.functions.text`), so matching is a JVM regex on a
plain string. An empty term matches every name and is planned as no filter at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import matches_term


def _links(product_categories: DataFrame) -> DataFrame:
    return product_categories.select("product_id", "category_id")


def product_categories_named(product_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """(product_id, categories): each product's distinct category names ordered by category id.

    A product has at most as many categories as the category table holds, so the list is bounded.
    """
    named = _links(product_categories).join(
        categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")),
        "category_id")
    return named.groupBy("product_id").agg(
        F.transform(F.array_sort(F.collect_set(F.struct("category_id", "category"))),
                    lambda s: s["category"]).alias("categories"))


def product_search(products: DataFrame, categories: DataFrame, product_categories: DataFrame,
                   name_term: str = "", category_term: str = "") -> DataFrame:
    """Products matching ``name_term`` with a category matching ``category_term``, each with all
    its category names."""
    wanted = products.where(matches_term(F.col("name"), name_term))
    in_category = _links(product_categories).join(
        categories.where(matches_term(F.col("name"), category_term))
        .select(F.col("id").alias("category_id")), "category_id", "left_semi")
    found = wanted.join(in_category.select(F.col("product_id").alias("id")), "id", "left_semi")
    names = product_categories_named(product_categories, categories).withColumnRenamed("product_id", "id")
    return found.join(names, "id", "inner").select("id", "name", "price", "categories")


def category_search(products: DataFrame, categories: DataFrame, product_categories: DataFrame,
                    name_term: str = "", category_term: str = "") -> DataFrame:
    """Categories matching ``category_term`` linked to some product matching ``name_term``."""
    matching_products = products.where(matches_term(F.col("name"), name_term)).select(
        F.col("id").alias("product_id"))
    used = _links(product_categories).join(matching_products, "product_id", "left_semi")
    return (categories.where(matches_term(F.col("name"), category_term)).select("id", "name")
            .join(used.select(F.col("category_id").alias("id")), "id", "left_semi"))
